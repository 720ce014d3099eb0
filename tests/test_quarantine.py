"""Failing rows are set aside with every reason, and only they."""

from collections import Counter

from pyspark.sql import functions as F

from pitchyard.operators.quality import Check, tag_failures
from pitchyard.plans.warehouse import RefreshOptions, refresh_warehouse
from pitchyard.session import new_work_dir
from pitchyard.sources import tables


def test_rows_carry_all_their_reasons(spark):
    # made-up rows: (run, id, name, area)
    rows = [(1, 1, "a", 10), (1, 1, "b", 10), (2, 1, "a", 10), (1, None, None, 99), (1, None, "c", None), (1, 5, "", 99), (2, 6, "d", 20)]
    areas = [(1, 10), (1, 10), (2, 20), (1, None)]
    checks = [Check("t", "id", "unique"), Check("t", "id", "not_null"), Check("t", "name", "not_null"), Check("t", "area", "relationship", "areas", "area_id")]
    table = spark.createDataFrame(rows, "run int, id int, name string, area int")
    tagged = tag_failures(table, checks, {"areas": spark.createDataFrame(areas, "run int, area_id int")}, ["run"]).collect()
    found = Counter((*row[:4], tuple(map(tuple, row["reasons"]))) for row in tagged)
    unique, orphan = ("id", "unique"), ("area", "relationship")
    reasons = [(unique,), (unique,), (orphan,), (("id", "not_null"), ("name", "not_null"), orphan), (("id", "not_null"),), (orphan,), ()]
    assert found == Counter((*row, why) for row, why in zip(rows, reasons, strict=True))


def test_the_tolerant_job_loads_all_other_rows(spark, sf001, tmp_path):
    matches = spark.read.parquet(f"{sf001}/match_envelopes.parquet")
    first = F.lit(matches.agg(F.min("run_ts")).first()[0])
    one = matches.where((F.col("run_ts") == first) & (F.size("matches") > 0)).agg(F.min("competition.id")).first()[0]
    # a made-up fault: one competition has no name
    name = F.when(F.col("competition.id") != one, F.col("competition.name"))
    matches.where(F.col("run_ts") == first).withColumn("competition", F.col("competition").withField("name", name)).write.parquet(f"{tmp_path}/match_envelopes.parquet")
    spark.read.parquet(f"{sf001}/team_envelopes.parquet").where(F.col("run_ts") == first).write.parquet(f"{tmp_path}/team_envelopes.parquet")
    tables.area_payloads(spark, sf001).write.parquet(f"{tmp_path}/area_payloads.parquet")
    warehouse = refresh_warehouse(spark, str(tmp_path), new_work_dir(spark, "test-tolerant"), RefreshOptions(tolerant=True, build=("dim_area", "dim_competition")))
    aside = warehouse.report("quarantine_stg_competition").collect()
    assert one in {r.competition_id for r in aside} and all(r.reasons for r in aside)
    loaded = {r.competition_id for r in warehouse.table("dim_competition").collect()}
    assert loaded and loaded.isdisjoint({r.competition_id for r in aside})
