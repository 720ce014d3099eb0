"""What moves when the records of a run look up their dimensions."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchyard.functions.keys import pack_keys, unpack_keys
from pitchyard.plans import models
from pitchyard.schemas import MATCH_ENVELOPE_DDL

TEAMS = "team_id BIGINT, scd_id STRING, end_date TIMESTAMP"


def test_records_are_shuffled_once_for_all_lookups(spark, capsys):
    """As with dimensions whose files are larger than Spark's own limit for a broadcast."""
    lines = spark.createDataFrame([], MATCH_ENVELOPE_DDL)
    competitions = spark.createDataFrame([(1, "a", "LEAGUE", None)], "competition_id BIGINT, scd_id STRING, type STRING, end_date TIMESTAMP")
    teams = spark.createDataFrame([(1, "b", None)], TEAMS)
    seasons = spark.createDataFrame([(1,)], "season_id BIGINT")
    calendar = spark.createDataFrame([], "utc_timestamp TIMESTAMP, datetime_id BIGINT")
    areas = spark.createDataFrame([(1,)], "area_id BIGINT")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        models.match_batch(lines, competitions, teams, seasons, calendar, areas).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(match_id") == 1
    assert plan.count("SortMergeJoin") <= 1  # the few areas, whose size decides


def test_packed_keys_come_back_as_they_were(spark):
    rows = spark.range(3).select(
        F.col("id").alias("competition_id"), F.when(F.col("id") > 0, F.md5(F.col("id").cast("string"))).alias("home_team_id"), F.lit("x").alias("status")
    )
    packed = pack_keys(rows)
    assert dict(packed.dtypes) == {"competition_id": "bigint", "home_team_id": "binary", "status": "string"}
    assert unpack_keys(packed).collect() == rows.collect()
