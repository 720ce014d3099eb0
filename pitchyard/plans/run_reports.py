"""Reports that compare runs: which match ids are new, which come back, and
which values moved between a run and the previous run of the same match.

They are audits of what the fact upsert sees and what it misses (scores and
team draws are not tracked by default).  Every job covers all runs at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchyard.operators.compare import key_runs, with_previous_records
from pitchyard.plans.records import match_records
from pitchyard.session import tune_for_warehouse
from pitchyard.sources import tables


def _match_rows(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """(run_ts, match_id, fields...) of every match record, unnesting only
    those fields."""
    return match_records(tables.match_envelopes(spark, folder), ["run_ts", "match_id", *fields])


def new_match_keys_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """(run_ts, match_id) for ids that no earlier run reported."""
    tune_for_warehouse(spark)
    runs = key_runs(_match_rows(spark, folder), "match_id")
    return runs.where(F.col("previous_run_ts").isNull()).select("run_ts", "match_id")


def existing_match_keys_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """(run_ts, match_id, previous_run_ts) for ids an earlier run reported."""
    tune_for_warehouse(spark)
    runs = key_runs(_match_rows(spark, folder), "match_id")
    return runs.where(F.col("previous_run_ts").isNotNull()).select("run_ts", "match_id", "previous_run_ts")


def score_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Finished matches whose full-time score differs from the previous run."""
    tune_for_warehouse(spark)
    rows = _match_rows(spark, folder, "status", "full_time_home_goals", "full_time_away_goals")
    pairs = with_previous_records(rows, "match_id")
    changed = (
        (F.col("old_status") == "FINISHED")
        & (F.col("new_status") == "FINISHED")
        & (
            ~F.col("old_full_time_home_goals").eqNullSafe(F.col("new_full_time_home_goals"))
            | ~F.col("old_full_time_away_goals").eqNullSafe(F.col("new_full_time_away_goals"))
        )
    )
    return (
        pairs.where(changed)
        .select(
            "match_id",
            "previous_run_ts",
            "run_ts",
            F.col("old_full_time_home_goals").alias("old_home_goals"),
            F.col("old_full_time_away_goals").alias("old_away_goals"),
            F.col("new_full_time_home_goals").alias("new_home_goals"),
            F.col("new_full_time_away_goals").alias("new_away_goals"),
        )
        .distinct()
    )


def rescheduled_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Matches whose non-NULL kickoff moved since the previous run."""
    tune_for_warehouse(spark)
    pairs = with_previous_records(_match_rows(spark, folder, "utc_timestamp"), "match_id")
    moved = pairs.where(
        F.col("old_utc_timestamp").isNotNull()
        & F.col("new_utc_timestamp").isNotNull()
        & (F.col("old_utc_timestamp") != F.col("new_utc_timestamp"))
    )
    shift = (F.unix_micros(F.col("new_utc_timestamp")) - F.unix_micros(F.col("old_utc_timestamp"))) / F.lit(3.6e9)
    return moved.select(
        "match_id",
        "previous_run_ts",
        "run_ts",
        F.col("old_utc_timestamp").alias("old_kickoff"),
        F.col("new_utc_timestamp").alias("new_kickoff"),
        shift.alias("shift_hours"),
    ).distinct()


def undrawn_team_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Matches whose home or away team went from NULL to known since the
    previous run (a change the default fact upsert does not see)."""
    tune_for_warehouse(spark)
    pairs = with_previous_records(_match_rows(spark, folder, "home_team_id", "away_team_id"), "match_id")
    sides = []
    for side in ("home", "away"):
        filled = F.col(f"old_{side}_team_id").isNull() & F.col(f"new_{side}_team_id").isNotNull()
        sides.append(
            pairs.where(filled).select(
                "match_id", "previous_run_ts", "run_ts", F.lit(side).alias("side"), F.col(f"new_{side}_team_id").alias("team_id")
            )
        )
    return sides[0].unionByName(sides[1]).distinct()
