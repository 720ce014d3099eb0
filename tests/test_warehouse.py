"""The run-by-run warehouse job on the sf0.001 tables: agreement with the
one-pass histories, replay, restart after a stop, and the check gate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pitchyard.plans.warehouse import RefreshOptions, refresh_warehouse, run_timestamps
from pitchyard.session import new_work_dir
from pitchyard.sources import tables
from tests.conftest import spark_rows


@pytest.fixture(scope="module")
def built(spark, sf001):
    root = new_work_dir(spark, "test-warehouse")
    return refresh_warehouse(spark, sf001, root, RefreshOptions(check=True)), root


def test_fact_has_one_row_per_match_id(spark, sf001, built):
    warehouse, _ = built
    fact = warehouse.table("fact_matches")
    assert fact.count() == fact.select("match_id").distinct().count()
    ids = tables.match_envelopes(spark, sf001).select(F.explode("matches.id").alias("i")).where("i IS NOT NULL")
    assert fact.count() == ids.distinct().count()


def test_replaying_a_committed_run_changes_nothing(spark, sf001, built):
    warehouse, root = built
    before = {t: spark_rows(warehouse.table(t)) for t in ("dim_team", "fact_matches", "dim_season")}
    runs = run_timestamps(tables.match_envelopes(spark, sf001), tables.team_envelopes(spark, sf001))
    again = refresh_warehouse(spark, sf001, root, RefreshOptions(check=True), runs=[runs[-1], runs[0]])
    assert {t: spark_rows(again.table(t)) for t in before} == before


def test_thirty_three_checks_per_run(built):
    warehouse, _ = built
    checks = warehouse.report("checks")
    per_run = {r["run_ts"]: r["count"] for r in checks.groupBy("run_ts").count().collect()}
    assert per_run and all(n == 33 for n in per_run.values())


def test_gate_blocks_a_failing_table_and_its_dependents(spark, sf001, tmp_path):
    first = tables.match_envelopes(spark, sf001).agg(F.min("run_ts")).first()[0]
    for name in ("match_envelopes", "team_envelopes", "area_payloads"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name != "area_payloads":
            rows = rows.where(F.col("run_ts") == F.lit(first))
        if name == "match_envelopes":  # a made-up fault: competitions without a name
            rows = rows.withColumn("competition", F.col("competition").withField("name", F.lit(None).cast("string")))
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    warehouse = refresh_warehouse(spark, str(tmp_path), new_work_dir(spark, "test-gate"), RefreshOptions(gate=True))
    status = {r["table"]: r["status"] for r in warehouse.report("run_report").collect()}
    assert status["dim_competition"] == "blocked"
    assert {status[t] for t in ("dim_team", "dim_season", "fact_matches")} == {"skipped"}
    assert status["dim_datetime"] == "written"
    assert warehouse.table("dim_datetime") is not None and warehouse.table("fact_matches") is None
    checks = warehouse.report("checks").collect()
    without_area = [r for r in checks if r["table"] != "dim_area"]
    assert len(without_area) == 29
    assert {r["table"] for r in checks if r["failures"] is None} == {"stg_team", "stg_season", "stg_matches"}


def test_late_runs_and_lines_end_up_in_their_place(spark, sf001, built, tmp_path):
    full, _ = built
    matches, teams = tables.match_envelopes(spark, sf001), tables.team_envelopes(spark, sf001)
    runs = run_timestamps(matches, teams)
    in_time = (F.col("run_ts") != F.lit(runs[1])) & ((F.col("run_ts") != F.lit(runs[2])) | (F.col("envelope_id") % 3 > 0))
    for name in ("match_envelopes", "team_envelopes", "area_payloads"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        (rows if name == "area_payloads" else rows.where(in_time)).write.parquet(f"{tmp_path}/{name}.parquet")
    root = new_work_dir(spark, "test-late")
    early = refresh_warehouse(spark, str(tmp_path), root)
    names = ("dim_competition", "dim_team", "dim_datetime", "dim_season", "fact_matches")
    assert spark_rows(early.table("fact_matches")) != spark_rows(full.table("fact_matches"))
    late = refresh_warehouse(spark, sf001, root)
    assert {t: spark_rows(late.table(t)) for t in names} == {t: spark_rows(full.table(t)) for t in names}


def test_late_area_payloads_end_up_in_their_place(spark, sf001, built, tmp_path):
    full, _ = built
    for name in ("match_envelopes", "team_envelopes", "area_payloads"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        (rows.limit(0) if name == "area_payloads" else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    root = new_work_dir(spark, "test-late-areas")
    assert refresh_warehouse(spark, str(tmp_path), root).table("dim_area") is None
    late = refresh_warehouse(spark, sf001, root)
    for name in ("dim_area", "fact_matches"):
        assert spark_rows(late.table(name)) == spark_rows(full.table(name))


def test_a_run_writes_only_what_it_changes(spark, sf001, tmp_path):
    matches, teams = tables.match_envelopes(spark, sf001), tables.team_envelopes(spark, sf001)
    runs = run_timestamps(matches, teams)
    league = matches.where(F.size("matches") > 0).orderBy("source_name").first()["source_name"]
    later = F.lit(runs[-1]).cast("timestamp")
    # after the first run only one feed is fetched
    kept = (F.col("run_ts") == F.lit(runs[0])) | ((F.col("run_ts") == later) & (F.col("source_name") == league))
    for name, rows in {"match_envelopes": matches.where(kept), "team_envelopes": teams.where(F.col("run_ts") == F.lit(runs[0]))}.items():
        rows.drop("source_name").write.parquet(f"{tmp_path}/{name}.parquet")
    tables.area_payloads(spark, sf001).write.parquet(f"{tmp_path}/area_payloads.parquet")
    warehouse = refresh_warehouse(spark, str(tmp_path), new_work_dir(spark, "test-parts"))
    first, second = (r["locations"] for r in warehouse.log())
    untouched = set(first["fact_matches"]) & set(second["fact_matches"])
    changed = {r["season_id"] % 16 for r in warehouse.report("fact_delta").where(F.col("run_ts") == later).select("season_id").distinct().collect()}
    assert changed and len(untouched) == len(first["fact_matches"]) - len(changed) > 0
    assert set(first["dim_datetime"]) < set(second["dim_datetime"])


def test_closed_versions_are_never_written_again(built):
    warehouse, _ = built
    closed = [{f for f in r["locations"]["dim_team"] if f.endswith("closed")} for r in warehouse.log()]
    assert all(before <= after for before, after in zip(closed, closed[1:])) and len(closed[-1]) > 1
