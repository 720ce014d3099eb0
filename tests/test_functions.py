"""Column functions on hand-made edge cases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from pitchyard.functions.calendar import calendar_columns
from pitchyard.functions.cleansing import clean_null_tokens
from pitchyard.functions.keys import source_name_from_path
from pitchyard.functions.masks import mask_by_category, mask_by_source, season_progress, winner_name


def test_calendar_edge_days(spark):
    instants = [
        datetime(2023, 12, 31, 23, 59, 59, 900000),
        datetime(2024, 2, 29, 0, 0, 0),
        datetime(2024, 8, 16, 19, 0, 0),
        datetime(2025, 1, 1, 17, 30, 0),
        datetime(2025, 1, 5, 14, 0, 0),
    ]
    df = spark.createDataFrame([(t,) for t in instants], "ts TIMESTAMP").select(*calendar_columns(F.col("ts")))
    got = {r["utc_timestamp"]: (r["datetime_id"], r["quarter"], r["week"], r["weekday"], r["weekday_name"], r["seconds"])
           for r in df.collect()}
    assert got[instants[0]] == (20231231235959, 4, 53, 1, "Sunday", 59)
    assert got[instants[1]] == (20240229000000, 1, 8, 5, "Thursday", 0)
    assert got[instants[2]] == (20240816190000, 3, 32, 6, "Friday", 0)
    assert got[instants[3]] == (20250101173000, 1, 0, 4, "Wednesday", 0)
    assert got[instants[4]] == (20250105140000, 1, 1, 1, "Sunday", 0)
    assert {r["utc_time"] for r in df.collect()} >= {"23:59:59", "17:30:00"}


def test_week_matches_python_strftime_over_many_days(spark):
    days = spark.range(0, 4000).select(F.timestamp_seconds(F.col("id") * 86400 + 1_500_000_000).alias("ts"))
    rows = days.select("ts", *calendar_columns(F.col("ts"))[8:10]).collect()
    for r in rows:
        assert r["week"] == int(r["ts"].strftime("%U"))
        assert r["weekday"] == (int(r["ts"].strftime("%w")) + 1)


def test_cleansing_examples(spark):
    cases = {
        None: None,
        "": None,
        "null": None,
        "null null null": None,
        "\tnull\n": None,
        " 1 Oak Rd null ": "1 Oak Rd",
        "A null B": "A  B",
        "Annullata 3": "Anata 3",
        "NULL": "NULL",
        "nunullll": "null",
        " 302 Market Square\t": "302 Market Square",
        "　Null Street ": "Null Street",
    }
    df = spark.createDataFrame([(k,) for k in cases], "a STRING").select("a", clean_null_tokens(F.col("a")).alias("c"))
    assert {r["a"]: r["c"] for r in df.collect()} == cases


def test_masks_and_progress(spark):
    rows = [("LEAGUE", 5, "REGULAR", "G"), ("CUP", 5, "FINAL", "G"), (None, 5, "X", "Y"), ("league", 5, "X", "Y")]
    df = spark.createDataFrame(rows, "t STRING, md BIGINT, st STRING, gr STRING")
    md, st, gr = mask_by_category(F.col("t"), F.col("md"), F.col("st"), F.col("gr"))
    got = [tuple(r) for r in df.select(md, st, gr).collect()]
    assert got == [(5, None, None), (None, "FINAL", "G"), (5, "X", "Y"), (None, "X", "Y")]
    totals = spark.createDataFrame([(3, 3), (3, 4), (3, None), (0, 0)], "c BIGINT, p BIGINT")
    remaining, status = season_progress(F.col("c"), F.col("p"))
    assert [tuple(r) for r in totals.select(remaining, status).collect()] == [
        (0, "FINISHED"), (-1, "ONGOING"), (None, "ONGOING"), (0, "FINISHED")
    ]
    feeds = spark.createDataFrame([("CL_matches", 7), ("cl_matches", 7), ("PL_matches", 7)], "s STRING, v BIGINT")
    assert [r[0] for r in feeds.select(mask_by_source(F.col("v"), F.col("s"))).collect()] == [None, 7, 7]


def test_winner_name_and_source_name(spark):
    # Made-up winner values: plain names, a JSON object and NULL.
    df = spark.createDataFrame(
        [('{"id": 1, "name": "Alder FC"}', "landing/2025-01-02/CL_matches.json"), ("Birch FC", "x/PL_teams.json"), (None, "a.json")],
        "w STRING, p STRING",
    )
    got = [tuple(r) for r in df.select(winner_name(F.col("w")), source_name_from_path(F.col("p"))).collect()]
    assert got == [("Alder FC", "CL_matches"), ("Birch FC", "PL_teams"), (None, "a")]
