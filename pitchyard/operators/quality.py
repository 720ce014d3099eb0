"""Data-quality checks: unique, not-null and relationship.

Each check returns a small DataFrame of failures or a failure count; a suite
combines many checks into one table of (table, column, check, failures).
A check passes when it finds no offending row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicated_values(rows: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Non-NULL values (per ``by`` group) that occur in more than one row,
    with their row count ``n``."""
    return (
        rows.where(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


@dataclass(frozen=True)
class Check:
    """One declared check: ``kind`` is ``unique``, ``not_null`` or
    ``relationships`` (then ``parent`` and ``parent_column`` name the target)."""

    table: str
    column: str
    kind: str
    parent: str | None = None
    parent_column: str | None = None


def tag_failures(rows: DataFrame, checks: Sequence[Check], parents: dict[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Add ``reasons``, the (column_name, check_name) of every check that a row breaks.

    All rows that share a value which should be unique break that check; none
    of them is preferred.  Values are compared within their ``by`` group, and so
    are parents.  Only the values that occur more than once and the parents' keys
    meet the rows in joins; every other check is decided where the row is.
    """
    tagged, broken = rows, []
    for number, check in enumerate(checks):
        reason = F.struct(F.lit(check.column).alias("column_name"), F.lit(check.kind).alias("check_name"))
        flag = f"_met_{number}"
        if check.kind == "not_null":
            broken.append(F.when(F.col(check.column).isNull(), reason))
        elif check.kind == "unique":
            repeated = duplicated_values(rows, check.column, by).select(*by, check.column, F.lit(True).alias(flag))
            tagged = tagged.join(repeated, [*by, check.column], "left")
            broken.append(F.when(F.col(flag), reason))
        else:
            keys = parents[check.parent].select(*by, F.col(check.parent_column).alias(check.column), F.lit(True).alias(flag)).distinct()
            tagged = tagged.join(keys, [*by, check.column], "left")
            broken.append(F.when(F.col(check.column).isNotNull() & F.col(flag).isNull(), reason))
    return tagged.select(*rows.columns, F.array_compact(F.array(*broken)).alias("reasons"))


def failure_counts(checks: Sequence[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check: table, column_name, check_name, failures.

    A unique check counts the values that occur more than once, the others
    count rows.  All checks share one aggregation: every row gives one (check,
    value) pair for each check of its table, and parents give the values that
    they know.  Pairs are counted before the shuffle, so frequent values cost no
    more than others.  The result is small and is what a gate acts on.
    """
    children: dict[str, dict[int, str]] = {}
    parents: dict[str, dict[int, str]] = {}
    for number, check in enumerate(checks):
        children.setdefault(check.table, {})[number] = check.column
        if check.kind == "relationships":
            parents.setdefault(check.parent, {})[number] = check.parent_column
    for_nulls = [number for number, check in enumerate(checks) if check.kind == "not_null"]

    def pairs(name: str, columns: dict[int, str], known: bool) -> DataFrame:
        each = [F.struct(F.lit(number).alias("check"), F.col(column).cast("string").alias("value")) for number, column in columns.items()]
        counted = F.col("value").isNull() == F.col("check").isin(for_nulls)
        return tables[name].select(F.inline(F.array(*each))).where(counted).withColumn("known", F.lit(known))

    parts = [pairs(name, columns, False) for name, columns in children.items()]
    parts += [pairs(name, columns, True) for name, columns in parents.items()]
    values = reduce(DataFrame.unionAll, parts).groupBy("check", "value").agg(
        F.count_if(~F.col("known")).alias("rows"), F.bool_or("known").alias("known")
    )
    failures = {"unique": (F.col("rows") > 1).cast("bigint"), "relationships": F.when(~F.col("known"), F.col("rows")), "not_null": F.col("rows")}
    totals = [F.sum(F.when(F.col("check") == number, failures[check.kind])) for number, check in enumerate(checks)]
    results = [
        F.struct(
            F.lit(check.table).alias("table"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.kind).alias("check_name"),
            F.coalesce(total, F.lit(0)).cast("bigint").alias("failures"),
        )
        for check, total in zip(checks, totals, strict=True)
    ]
    return values.agg(F.array(*results).alias("results")).select(F.inline("results"))
