"""DuckDB reference SQL for the jobs whose results can be stated in SQL.

Each file is named for the result it computes and reads the landing tables
as views under their own names.  Timestamps are returned as naive UTC.  The
tests compare every job that has a file here with DuckDB's answer.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
