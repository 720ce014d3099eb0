"""What was known of both teams before each match kicked off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchyard.plans.history_reports import latest_match_state
from pitchyard.plans.match_reports import DECIDED
from pitchyard.session import tune_for_warehouse
from pitchyard.sources import tables

#: Number of latest matches whose points make up a team's form.
FORM_MATCHES = 5
MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def _points(scored: Column, conceded: Column) -> Column:
    return F.when(scored > conceded, 3).when(scored == conceded, 1).otherwise(0)


def previews(matches: DataFrame) -> DataFrame:
    """Rest, form and earlier meetings for every match of ``matches``.

    Needs match_id, kickoff, home_team_id, away_team_id, home_goals,
    away_goals and played.  Only played matches with a smaller kickoff count.
    The windows hold one team's or one pair's matches.
    """
    home, away = F.col("home_team_id"), F.col("away_team_id")
    won_by = F.when(F.col("home_goals") > F.col("away_goals"), home).when(F.col("home_goals") < F.col("away_goals"), away)
    at = F.unix_micros("kickoff")
    met = Window.partitionBy(F.least(home, away), F.greatest(home, away)).orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    winners = F.collect_list(F.when(F.col("played"), F.struct(won_by.alias("team_id")))).over(met)
    sides = F.array(
        F.struct(F.lit("home").alias("side"), home.alias("team_id"), _points(F.col("home_goals"), F.col("away_goals")).alias("points")),
        F.struct(F.lit("away").alias("side"), away.alias("team_id"), _points(F.col("away_goals"), F.col("home_goals")).alias("points")),
    )
    with_meetings = matches.withColumn("winners", winners).select(
        "match_id",
        "kickoff",
        "played",
        F.size("winners").cast("long").alias("meetings"),
        F.size(F.filter("winners", lambda winner: winner["team_id"] == home)).cast("long").alias("home_team_wins"),
        F.inline(sides),
    )
    recent = Window.partitionBy("team_id", "played").orderBy("kickoff", "match_id").rowsBetween(1 - FORM_MATCHES, 0)
    earlier = Window.partitionBy("team_id").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    state = F.struct("kickoff", "match_id", F.col("form").alias("form"))
    per_team = with_meetings.withColumn("form", F.sum("points").over(recent)).withColumn("last", F.max(F.when(F.col("played"), state)).over(earlier))
    rest = (at - F.unix_micros("last.kickoff")) / F.lit(float(MICROS_PER_DAY))

    def of(side: str, value: Column) -> Column:
        return F.max(F.when(F.col("side") == side, value))

    return per_team.groupBy("match_id", "kickoff", "meetings", "home_team_wins").agg(
        of("home", rest).alias("home_rest_days"),
        of("away", rest).alias("away_rest_days"),
        of("home", F.col("last.form")).alias("home_form"),
        of("away", F.col("last.form")).alias("away_form"),
    ).select("match_id", "kickoff", "home_rest_days", "away_rest_days", "home_form", "away_form", "meetings", "home_team_wins")


def match_previews(spark: SparkSession, folder: str) -> DataFrame:
    """A preview of every match with a kickoff and two different teams, of any competition and status."""
    tune_for_warehouse(spark)
    needed = ["utc_timestamp", "status", "home_team_id", "away_team_id", "full_time_home_goals", "full_time_away_goals"]
    goals = [F.col("full_time_home_goals").alias("home_goals"), F.col("full_time_away_goals").alias("away_goals")]
    decided = F.coalesce(F.col("status").isin(*DECIDED), F.lit(False))
    played = decided & F.col("full_time_home_goals").isNotNull() & F.col("full_time_away_goals").isNotNull()
    latest = latest_match_state(tables.match_envelopes(spark, folder), needed).dropna(subset=["utc_timestamp", "home_team_id", "away_team_id"])
    return previews(
        latest.where("home_team_id <> away_team_id").select(
            "match_id", F.col("utc_timestamp").alias("kickoff"), "home_team_id", "away_team_id", *goals, played.alias("played")
        )
    )
