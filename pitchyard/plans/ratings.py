"""Ratings of all teams on one scale, by least squares over their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchyard.plans.history_reports import latest_match_state
from pitchyard.session import new_work_dir, tune_for_warehouse
from pitchyard.sources import tables

#: No rating is farther from its exact value than this.
TOLERANCE = 1e-4


def goal_ratings(games: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Rate the teams of ``games`` (home_team_id, away_team_id, margin in goals).

    The ratings r and the home advantage h minimise the squared errors of
    ``margin = h + r[home] - r[away]`` plus the sum of r squared.  With h
    eliminated this is one equation per team, solved by conjugate gradients:
    a step is a join of the pairs of opponents with the teams, and only six
    sums reach the driver.  Every eigenvalue is at least 1, so no rating errs
    by more than the length of the residual.
    """
    spark, root = games.sparkSession, new_work_dir(games.sparkSession, "ratings")
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("other"), F.lit(1).alias("at_home"), F.col("margin").alias("ahead")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("other"), F.lit(-1).alias("at_home"), (-F.col("margin")).alias("ahead")),
    )
    pairs = games.select(F.inline(sides)).groupBy("team_id", "other").agg(
        F.count("*").alias("games"),
        F.sum("at_home").alias("balance"),
        F.sum("ahead").alias("ahead"),
        F.sum(F.col("at_home") * F.col("ahead")).alias("margins"),
    )
    pairs.write.parquet(f"{root}/pairs")
    pairs = spark.read.schema(pairs.schema).parquet(f"{root}/pairs")
    total = pairs.agg(F.sum("games") / 2, F.sum("margins") / 2).first()
    count, margins = total[0] or 1.0, total[1] or 0.0  # no games, no teams
    residual = F.col("ahead") - F.col("balance") * F.lit(margins / count)
    teams = (
        pairs.groupBy("team_id")
        .agg(F.sum("games").alias("games"), F.sum("balance").alias("balance"), F.sum("ahead").alias("ahead"))
        .select("team_id", "games", "balance", F.lit(0.0).alias("rating"), residual.alias("residual"), residual.alias("direction"))
    )
    start = teams.agg(F.sum(F.col("residual") ** 2), F.sum(F.col("balance") * F.col("direction"))).first()
    error, lean, rated_lean, step = start[0] or 0.0, start[1] or 0.0, 0.0, 0
    while error > tolerance**2:
        others = pairs.select("team_id", "other", F.col("games").alias("met")).join(teams.select(F.col("team_id").alias("other"), "direction"), "other")
        pull = others.groupBy("team_id").agg(F.sum(F.col("met") * F.col("direction")).alias("pull"))
        image = (F.col("games") + 1) * F.col("direction") - F.col("pull") - F.col("balance") * F.lit(lean / count)
        moved = teams.join(pull, "team_id").withColumn("image", image).drop("pull")
        moved.write.parquet(f"{root}/steps/{step}")
        moved = spark.read.schema(moved.schema).parquet(f"{root}/steps/{step}")
        products = [("residual", "residual"), ("direction", "image"), ("residual", "image"), ("image", "image"), ("balance", "residual"), ("balance", "image")]
        rr, di, ri, ii, br, bi = moved.agg(*[F.sum(F.col(a) * F.col(b)) for a, b in products]).first()
        length = rr / di
        error = rr - 2 * length * ri + length**2 * ii
        turn = error / rr
        rated_lean += length * lean
        lean = br - length * bi + turn * lean
        left = F.col("residual") - F.lit(length) * F.col("image")
        teams = moved.select(
            "team_id",
            "games",
            "balance",
            (F.col("rating") + F.lit(length) * F.col("direction")).alias("rating"),
            left.alias("residual"),
            (left + F.lit(turn) * F.col("direction")).alias("direction"),
        )
        step += 1
    return teams.select("team_id", F.col("games").alias("matches"), "rating", F.lit((margins - rated_lean) / count).alias("home_advantage"))


def team_goal_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings from each finished match's latest result; cup matches link the leagues."""
    tune_for_warehouse(spark)
    needed = ["home_team_id", "away_team_id", "full_time_home_goals", "full_time_away_goals"]
    latest = latest_match_state(tables.match_envelopes(spark, folder), ["status", *needed]).where("status = 'FINISHED'").dropna(subset=needed)
    margin = F.col("full_time_home_goals") - F.col("full_time_away_goals")
    return goal_ratings(latest.where("home_team_id <> away_team_id").select("home_team_id", "away_team_id", margin.alias("margin")))
