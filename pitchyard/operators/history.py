"""Type-2 history (slowly changing dimension), keyed upserts and insert-only
accumulation, as pure functions from stored tables and a batch to new tables.

Nothing here writes; the jobs decide where results go.  All functions are
idempotent for a replayed batch: applying the batch that produced the current
state again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchyard.functions.keys import scd_id
from pitchyard.operators.keyed import any_differs, single_row_per_key


@dataclass(frozen=True)
class VersionColumns:
    """Names of the version metadata columns of a type-2 table."""

    scd_id: str = "scd_id"
    modified: str = "modified_date"
    valid_from: str = "start_date"
    valid_to: str = "end_date"

    def names(self) -> list[str]:
        return [self.scd_id, self.modified, self.valid_from, self.valid_to]


VERSION_COLUMNS = VersionColumns()


def _ts(value: datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def _new_version(key: str, values: Sequence[str], run: Column, meta: VersionColumns, prefix: str = "") -> Column:
    return F.struct(
        F.col(f"{prefix}{key}" if prefix else key).alias(key),
        *[F.col(f"{prefix}{c}").alias(c) for c in values],
        scd_id(F.col(f"{prefix}{key}" if prefix else key), run).alias(meta.scd_id),
        run.alias(meta.modified),
        run.alias(meta.valid_from),
        F.lit(None).cast("timestamp").alias(meta.valid_to),
    )


def scd2_initial_load(
    batch: DataFrame, key: str, run_ts: datetime | Column, meta: VersionColumns = VERSION_COLUMNS
) -> DataFrame:
    """First load: each key with exactly one batch row becomes an open version."""
    run = _ts(run_ts)
    rows = single_row_per_key(batch, [key])
    values = [c for c in rows.columns if c != key]
    return rows.select(F.inline(F.array(_new_version(key, values, run, meta))))


def scd2_merge(
    history: DataFrame | None,
    batch: DataFrame,
    key: str,
    check_cols: Sequence[str],
    run_ts: datetime | Column,
    meta: VersionColumns = VERSION_COLUMNS,
) -> DataFrame:
    """Apply one batch to a type-2 history with the *check* strategy.

    * a key without a version gets an open version;
    * a key whose checked columns differ from its open version (NULL against
      a value counts) has that version closed at ``run_ts`` and a new open
      version holding the batch row;
    * otherwise nothing changes: unchecked columns go stale, keys missing
      from the batch stay open, and keys with several batch rows are skipped.

    Only open versions meet the batch in a full outer join on the key; closed
    versions pass through untouched.  Each joined row emits one or two
    versions through ``inline``, so there is a single shuffle per side.
    """
    if history is None:
        return scd2_initial_load(batch, key, run_ts, meta)
    run = _ts(run_ts)
    rows = single_row_per_key(batch, [key]).withColumn("_in_batch", F.lit(True))
    values = [c for c in rows.columns if c not in (key, "_in_batch")]
    history_values = [c for c in history.columns if c not in (key, *meta.names())]
    closed = history.where(F.col(meta.valid_to).isNotNull())
    open_ = history.where(F.col(meta.valid_to).isNull())

    stored = open_.select(key, *[F.col(c).alias(f"_old_{c}") for c in history_values + meta.names()])
    joined = stored.join(rows.select(key, *[F.col(c).alias(f"_new_{c}") for c in values], "_in_batch"), key, "full_outer")
    has_old = F.col(f"_old_{meta.scd_id}").isNotNull()
    has_new = F.col("_in_batch").isNotNull()
    changed = has_old & has_new & any_differs([(F.col(f"_old_{c}"), F.col(f"_new_{c}")) for c in check_cols], True)

    old_version = F.struct(
        F.col(key).alias(key),
        *[F.col(f"_old_{c}").alias(c) for c in history_values],
        F.col(f"_old_{meta.scd_id}").alias(meta.scd_id),
        F.col(f"_old_{meta.modified}").alias(meta.modified),
        F.col(f"_old_{meta.valid_from}").alias(meta.valid_from),
        F.when(changed, run).otherwise(F.col(f"_old_{meta.valid_to}")).alias(meta.valid_to),
    )
    new_version = F.struct(
        F.col(key).alias(key),
        *[F.col(f"_new_{c}").alias(c) for c in history_values],
        scd_id(F.col(key), run).alias(meta.scd_id),
        run.alias(meta.modified),
        run.alias(meta.valid_from),
        F.lit(None).cast("timestamp").alias(meta.valid_to),
    )
    versions = F.array_compact(
        F.array(F.when(has_old, old_version), F.when(has_new & (~has_old | changed), new_version))
    )
    return closed.unionByName(joined.select(F.inline(versions)))


def scd2_from_batches(
    batches: DataFrame,
    key: str,
    check_cols: Sequence[str],
    run: str = "run_ts",
    meta: VersionColumns = VERSION_COLUMNS,
) -> DataFrame:
    """The history that applying every run's batch in order would build.

    Equivalent to folding :func:`scd2_merge` over the runs of ``batches``
    (rows keyed by ``run``), but computed in one pass: a version starts
    whenever a key's checked columns differ from its previous usable batch
    row, and ends where the key's next version starts.  The windows are
    partitioned by key and hold at most one row per run.
    """
    rows = single_row_per_key(batches, [key, run])
    values = [c for c in rows.columns if c not in (key, run)]
    w = Window.partitionBy(key).orderBy(run)
    first = F.row_number().over(w) == 1
    changed = any_differs([(F.lag(c).over(w), F.col(c)) for c in check_cols], True)
    starts = rows.withColumn("_starts", first | changed).where(F.col("_starts"))
    return starts.select(
        key,
        *values,
        scd_id(F.col(key), F.col(run)).alias(meta.scd_id),
        F.col(run).alias(meta.modified),
        F.col(run).alias(meta.valid_from),
        F.lead(run).over(w).alias(meta.valid_to),
    )


def open_versions(history: DataFrame, meta: VersionColumns = VERSION_COLUMNS) -> DataFrame:
    """The current (open) version of every key."""
    return history.where(F.col(meta.valid_to).isNull())


def valid_at(instant: Column, meta: VersionColumns = VERSION_COLUMNS) -> Column:
    """Predicate on a history row: the version is valid at ``instant``
    (start <= instant, and instant < end or the version is open)."""
    return (F.col(meta.valid_from) <= instant) & (F.col(meta.valid_to).isNull() | (instant < F.col(meta.valid_to)))


def upsert_delta(
    target: DataFrame | None,
    batch: DataFrame,
    key: str,
    tracked: Sequence[str],
    null_safe: bool = False,
    previous: Sequence[str] = (),
) -> DataFrame:
    """The rows an upsert of ``batch`` into ``target`` inserts or replaces.

    Each row carries ``change`` = ``insert`` (unseen key) or ``update`` (a
    tracked column changed), and ``previous_<c>``, the stored value, for the
    columns named in ``previous``.  Keys with several batch rows are skipped for
    this batch.  Without ``null_safe`` a change to or from NULL is not seen,
    as with SQL ``!=``.  Only these rows reach :func:`apply_delta`.
    """
    rows = single_row_per_key(batch, [key])
    before = [f"previous_{c}" for c in previous]
    if target is None:
        nothing = [F.lit(None).cast(rows.schema[c].dataType).alias(name) for c, name in zip(previous, before, strict=True)]
        return rows.select("*", F.lit("insert").alias("change"), *nothing)
    kept = [F.col(c).alias(name) for c, name in zip(previous, before, strict=True)]
    stored = target.select(key, *[F.col(c).alias(f"_old_{c}") for c in tracked], *kept, F.lit(True).alias("_stored"))
    joined = rows.join(stored, key, "left")
    change = F.when(F.col("_stored").isNull(), F.lit("insert")).when(
        any_differs([(F.col(f"_old_{c}"), F.col(c)) for c in tracked], null_safe), F.lit("update")
    )
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(*rows.columns, "change", *before)


def apply_delta(target: DataFrame | None, delta: DataFrame, key: str) -> DataFrame:
    """Replace the stored rows of the delta's keys and add its new keys;
    rows are never deleted."""
    rows = delta.drop("change")
    if target is None:
        return rows
    return target.join(delta.select(key), key, "left_anti").unionByName(rows)


def upsert(
    target: DataFrame | None,
    batch: DataFrame,
    key: str,
    tracked: Sequence[str],
    null_safe: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Insert unseen keys and replace stored rows whose tracked columns
    changed; returns ``(new_target, delta)`` (see :func:`upsert_delta`)."""
    delta = upsert_delta(target, batch, key, tracked, null_safe)
    return apply_delta(target, delta, key), delta


def insert_new(target: DataFrame | None, batch: DataFrame, key: str, earliest_by: str) -> tuple[DataFrame, DataFrame]:
    """Append batch rows whose key is not stored yet; stored rows never change.

    When the batch brings several new rows for one key, only the one with the
    smallest ``earliest_by`` is inserted.  Returns ``(new_target, inserted)``.
    """
    values = [c for c in batch.columns if c != key]
    first = (
        batch.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct(*values), F.col(earliest_by)).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in values])
    )
    if target is None:
        return first, first
    inserted = first.join(target.select(key), key, "left_anti")
    return target.unionByName(inserted), inserted
