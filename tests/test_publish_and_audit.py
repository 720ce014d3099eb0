"""What readers get of the warehouse: published seasons, and the audit of stored values."""

import os
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pitchyard.plans.publish import PublishedMatches, publish_runs
from pitchyard.plans.warehouse import RefreshOptions, refresh_warehouse, run_timestamps
from pitchyard.session import new_work_dir
from pitchyard.sources import tables
from tests.conftest import spark_rows


def test_only_changed_seasons_are_written(spark, tmp_path):
    schema = "match_id bigint, season_id bigint, status string"
    # made-up states of the fact after each run, in the files that the warehouse would keep for them
    files = {
        "a": [(1, 10, "TIMED"), (2, 10, None), (3, 26, "TIMED")],
        "b": [(4, 11, "TIMED"), (5, None, "TIMED")],
        "c": [(1, 10, "TIMED"), (2, 10, "TIMED"), (3, 26, "TIMED")],
        "d": [(5, None, "TIMED"), (4, None, "TIMED")],
    }
    for name, rows in files.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}")
    states = ["ab", "ab", "cb", "cd", ""]
    published, before, folders = PublishedMatches(spark, f"{tmp_path}/published"), [], {}
    for day, state in enumerate(states, 1):
        commit = Row(run_ts=f"2024-01-0{day}", attempt=str(day), locations={"fact_matches": [f"{tmp_path}/{name}" for name in state]})
        assert published.publish(commit, spark.read.parquet(f"{tmp_path}/a").schema)
        assert not published.publish(commit, spark.read.parquet(f"{tmp_path}/a").schema)
        rows = [row for name in state for row in files[name]]
        seasons = {row.season_id: row for row in published.seasons(published.log()[-1:]).collect()}
        assert set(seasons) == {row[1] for row in before + rows}
        for season, row in seasons.items():
            old, new = (Counter(r for r in side if r[1] == season) for side in (before, rows))
            assert (row.matches, row.rewritten) == (new.total(), old != new)
            assert row.rewritten or row.folder == folders[season]
        folders = {season: row.folder for season, row in seasons.items()}
        if rows:
            assert spark_rows(published.matches()) == Counter(rows)
        before = rows


def test_a_season_is_published_as_one_file(spark, tmp_path):
    # made-up matches, two of them without a season
    rows = [(own, own % 7 if own % 7 else None, "TIMED") for own in range(1, 15)]
    spark.createDataFrame(rows, "match_id bigint, season_id bigint, status string").write.parquet(f"{tmp_path}/fact")
    published = PublishedMatches(spark, f"{tmp_path}/published")
    commit = Row(run_ts="2024-01-01", attempt="1", locations={"fact_matches": [f"{tmp_path}/fact"]})
    published.publish(commit, spark.read.parquet(f"{tmp_path}/fact").schema)
    folders = [row.folder for row in published.seasons(published.log()).collect()]
    assert len(folders) == 7 and all(len(os.listdir(folder)) == 1 for folder in folders)
    assert spark_rows(published.matches()) == Counter(rows)


@pytest.fixture(scope="module")
def two_runs(spark, sf001, tmp_path_factory):
    """A warehouse of the first two runs that keeps its staged batches."""
    runs = run_timestamps(tables.match_envelopes(spark, sf001), tables.team_envelopes(spark, sf001))[:2]
    options = RefreshOptions(build=("fact_matches",), keep_staged=True)
    return refresh_warehouse(spark, sf001, new_work_dir(spark, "test-readers"), options, runs)


def test_published_matches_equal_the_fact(spark, two_runs):
    published = PublishedMatches(spark, new_work_dir(spark, "test-published"))
    assert publish_runs(two_runs, published) == 2
    assert publish_runs(two_runs, published) == 0
    assert spark_rows(published.matches()) == spark_rows(two_runs.table("fact_matches"))
    totals = published.seasons(published.log()).groupBy("run_ts").agg(F.sum("matches")).orderBy("run_ts").collect()
    assert totals[-1][1] == two_runs.table("fact_matches").count()
