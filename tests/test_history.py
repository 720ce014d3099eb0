"""Type-2 history, upserts and insert-only accumulation on small hand-made
rows (with NULLs and repeated keys) and on the sf0.001 tables."""

from __future__ import annotations
from datetime import datetime

from pyspark.sql import functions as F
from pitchyard.operators.history import insert_new, scd2_from_batches, scd2_merge, upsert
from pitchyard.sources import tables
from tests.conftest import spark_rows

R1, R2, R3 = datetime(2025, 1, 2), datetime(2025, 1, 6), datetime(2025, 1, 9)
DDL = "run_ts TIMESTAMP, k BIGINT, name STRING, venue STRING, founded BIGINT"


def batches(spark):
    rows = [
        (R1, 1, "Alder", "Oak", 1900),
        (R1, 2, "Birch", None, 1910),
        (R1, 3, "Cedar", "X", 1920),
        (R1, 3, "Cedar", "Y", 1920),  # two rows for one key: skipped in R1
        (R2, 1, "Alder", "New Oak", 1900),  # checked change: new version
        (R2, 2, "Birch", None, 1911),  # unchecked change only: nothing
        (R2, 3, "Cedar", "Y", 1920),  # first usable row of key 3
        (R2, None, "Nobody", None, None),  # NULL key: dropped
        (R3, 2, "Birch", "Field", 1911),  # NULL to value counts
        (R3, 1, "Alder", "New Oak", 1900),
    ]
    return spark.createDataFrame(rows, DDL)


def fold(spark, df, key, checked):
    history = None
    for run in sorted(r["run_ts"] for r in df.select("run_ts").distinct().collect()):
        batch = df.where(F.col("run_ts") == F.lit(run)).drop("run_ts").where(F.col(key).isNotNull())
        history = scd2_merge(history, batch, key, checked, run)
        history = spark.createDataFrame(history.collect(), history.schema)
    return history


def test_scd2_merge_versions(spark):
    history = fold(spark, batches(spark), "k", ["name", "venue"])
    got = {(r["k"], r["venue"], r["start_date"], r["end_date"]) for r in history.collect()}
    assert got == {
        (1, "Oak", R1, R2),
        (1, "New Oak", R2, None),
        (2, None, R1, R3),
        (2, "Field", R3, None),
        (3, "Y", R2, None),
    }
    birch = [r for r in history.collect() if r["k"] == 2 and r["end_date"] is not None][0]
    assert birch["founded"] == 1910  # unchecked column went stale


def test_window_history_equals_fold(spark):
    df = batches(spark)
    assert spark_rows(scd2_from_batches(df.where("k IS NOT NULL"), "k", ["name", "venue"])) == spark_rows(
        fold(spark, df, "k", ["name", "venue"])
    )


def test_replaying_last_batch_changes_nothing(spark):
    df = batches(spark)
    history = fold(spark, df, "k", ["name", "venue"])
    again = scd2_merge(history, df.where(F.col("run_ts") == F.lit(R3)).drop("run_ts"), "k", ["name", "venue"], R3)
    assert spark_rows(again) == spark_rows(history)


def test_scd_id_is_md5_of_key_and_start(spark):
    history = fold(spark, batches(spark), "k", ["name", "venue"])
    row = [r for r in history.collect() if r["k"] == 1 and r["start_date"] == R1][0]
    import hashlib

    assert row["scd_id"] == hashlib.md5(b"1|2025-01-02 00:00:00.000000").hexdigest()


def test_upsert_ignores_null_changes_unless_null_safe(spark):
    target = spark.createDataFrame([(1, "a", None), (2, "b", "x")], "id BIGINT, status STRING, team STRING")
    batch = spark.createDataFrame(
        [(1, "a", "t1"), (2, "c", "x"), (3, "d", None), (4, "e", None), (4, "f", None)],
        "id BIGINT, status STRING, team STRING",
    )
    new, delta = upsert(target, batch, "id", ["status", "team"], null_safe=False)
    assert {(r["id"], r["change"]) for r in delta.collect()} == {(2, "update"), (3, "insert")}
    assert {tuple(r) for r in new.collect()} == {(1, "a", None), (2, "c", "x"), (3, "d", None)}
    _, delta_ns = upsert(target, batch, "id", ["status", "team"], null_safe=True)
    assert {(r["id"], r["change"]) for r in delta_ns.collect()} == {(1, "update"), (2, "update"), (3, "insert")}


def test_insert_new_keeps_earliest_and_never_updates(spark):
    target = spark.createDataFrame([(10, datetime(2025, 1, 1, 0, 0, 0))], "key BIGINT, ts TIMESTAMP")
    batch = spark.createDataFrame(
        [(10, datetime(2025, 1, 1, 0, 0, 0, 500)), (11, datetime(2025, 1, 2, 0, 0, 0, 900)), (11, datetime(2025, 1, 2))],
        "key BIGINT, ts TIMESTAMP",
    )
    new, inserted = insert_new(target, batch, "key", "ts")
    assert {tuple(r) for r in new.collect()} == {(10, datetime(2025, 1, 1)), (11, datetime(2025, 1, 2))}
    assert inserted.count() == 1
