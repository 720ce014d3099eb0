"""Unnesting of envelope arrays into flat, typed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD = "_record"


# Up to this many fields, elements are unnested field by field so the scan
# reads only those leaves; beyond it, whole elements are exploded, which
# costs less CPU when a job reads most of an element anyway.
ZIP_MAX_FIELDS = 8


def explode_fields(
    rows: DataFrame,
    array_column: str,
    fields: Mapping[str, str],
    keep: Sequence[str | Column] = (),
    zip_max_fields: int = ZIP_MAX_FIELDS,
    place: str | None = None,
) -> DataFrame:
    """One row per element of ``array_column`` with only the named fields.

    ``fields`` maps output names to paths inside an element.  For a few
    fields each path is read as an array of that field
    (``matches.score.fullTime.home``) and the arrays are zipped and exploded,
    so the Parquet scan reads only those leaves of the nested array instead
    of whole elements (``explode`` of whole elements reads every leaf).  For
    many fields whole elements are exploded.  ``keep`` columns of the parent
    row stay in scope.  ``place`` names a column for the element's position in
    the array.  Empty or NULL arrays give no row.
    """
    parents = [F.col(c) if isinstance(c, str) else c for c in keep]

    def unnested(array: Column) -> Column:
        return F.posexplode(array).alias(place, RECORD) if place else F.explode(array).alias(RECORD)

    if len(fields) <= zip_max_fields:
        element = F.arrays_zip(*[F.col(f"{array_column}.{path}").alias(name) for name, path in fields.items()])
        exploded = rows.select(*parents, unnested(element))
        values = [F.col(f"{RECORD}.{name}").alias(name) for name in fields]
    else:
        exploded = rows.select(*parents, unnested(F.col(array_column)))
        values = [F.col(f"{RECORD}.{path}").alias(name) for name, path in fields.items()]
    names = [c if isinstance(c, str) else exploded.columns[i] for i, c in enumerate(keep)]
    return exploded.select(*names, *([place] if place else []), *values)
