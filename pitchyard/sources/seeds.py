"""Seed CSV files: small lookups kept as CSV with a header.

Quotes inside values are doubled, NULL is an empty field and an empty string
is a quoted empty field, so values survive the round trip unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_seed_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``rows`` as seed CSV below ``path``, replacing what was there."""
    writer = rows.write.mode("overwrite").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_seed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read seed CSV with a fixed schema.

    An unquoted empty field reads as NULL and a quoted one as an empty string:
    the reader swaps unquoted empty fields for ``nullValue``, so that is a
    character that no text holds.
    """
    return (
        spark.read.schema(schema)
        .options(header="true", quote='"', escape='"', nullValue="\0", multiLine="true", mode="FAILFAST")
        .csv(path)
    )
