"""Key-level helpers shared by the history and upsert operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Lookups with more rows are shuffled together with the rows that look them up.
LOOKUP_ROWS = 5_000_000


def as_lookup(rows: DataFrame, most: int = LOOKUP_ROWS) -> DataFrame:
    """Narrow ``rows`` to join with far more rows: sent to every executor if there are at most ``most``.

    Spark's own decision goes by file size, which for a few narrow columns
    sends every looking row through a shuffle much too early.
    """
    return F.broadcast(rows) if rows.count() <= most else rows


def single_row_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of every key that holds exactly one distinct row.

    Repeated identical rows count once; keys with two different rows are
    left out, and NULL keys are dropped.  One aggregation per key keeps the
    smallest and the largest row (compared field by field, NULLs equal) and
    keeps the key when they are equal, so duplicates need no separate
    ``distinct`` and the aggregation combines partially before the shuffle:
    a hot key costs one row per map partition, not all its rows in one task.
    """
    values = [c for c in rows.columns if c not in keys]
    non_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    if not values:
        return rows.where(non_null).select(*keys).distinct()
    row = F.struct(*values)
    grouped = rows.where(non_null).groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return grouped.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        *keys, *[F.col(f"_lo.{c}").alias(c) for c in values]
    )


def differs(old: Column, new: Column, null_safe: bool) -> Column:
    """True when two values differ.

    NULL-safe: NULL against a value differs, two NULLs are equal.  Otherwise
    only two non-NULL values can differ (SQL ``!=`` where NULL means no change).
    """
    if null_safe:
        return ~old.eqNullSafe(new)
    return F.coalesce(old != new, F.lit(False))


def any_differs(pairs: Iterable[tuple[Column, Column]], null_safe: bool) -> Column:
    """OR of :func:`differs` over (old, new) pairs; False for no pairs."""
    terms = [differs(o, n, null_safe) for o, n in pairs]
    return reduce(lambda a, b: a | b, terms) if terms else F.lit(False)
