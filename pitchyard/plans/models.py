"""Warehouse model batches: what one run contributes to each table.

These are pure DataFrame functions; the daily job in ``warehouse`` decides
which stored tables they see and where results are written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchyard.functions.masks import DEFAULT_MASKED_FEEDS, mask_by_category
from pitchyard.operators.history import open_versions
from pitchyard.operators.keyed import as_lookup
from pitchyard.plans import staging
from pitchyard.plans.records import MATCH_FIELD_NAMES, match_records

# Checked columns of the type-2 dimensions (foundation year and competition
# type are deliberately not checked: their changes do not open a version).
TEAM_CHECKED = ("name", "emblem", "colors", "website", "address", "stadion", "area_id")
COMPETITION_CHECKED = ("name", "emblem", "area_id")

# Tracked columns of the upserted tables (a change elsewhere is not loaded).
SEASON_TRACKED = ("current_matchday", "start_date", "end_date", "winner_id", "matches_played", "status")
FACT_TRACKED = ("datetime_id", "home_team_id", "away_team_id", "area_id", "status", "competition_group")

SEASON_COLUMNS = [
    "season_id",
    "competition_id",
    "winner_id",
    "start_date",
    "end_date",
    "current_matchday",
    "matches_played",
    "matches_remaining",
    "matches_total",
    "status",
]

FACT_COLUMNS = [
    "match_id",
    "competition_id",
    "season_id",
    "datetime_id",
    "home_team_id",
    "away_team_id",
    "area_id",
    "half_time_home_goals",
    "half_time_away_goals",
    "full_time_home_goals",
    "full_time_away_goals",
    "winner",
    "duration",
    "status",
    "season_matchday",
    "competition_stage",
    "competition_group",
]

FACT_ALL_COLUMNS = tuple(c for c in FACT_COLUMNS if c != "match_id")


# Most batches below may repeat identical rows: the merges keep the one row
# of each key (see ``single_row_per_key``) and a stored staged table is made
# distinct when it is written, so few batches pay for their own ``distinct``.


def competition_batch(match_envelopes: DataFrame) -> DataFrame:
    """Competitions of a run's match lines, without ``run_ts``."""
    return staging.competition_staging(match_envelopes, distinct=False).drop("run_ts")


def team_batch(team_envelopes: DataFrame, known: DataFrame) -> DataFrame:
    """Teams of the run's team lines, without ``run_ts``."""
    return staging.team_staging(team_envelopes, known, distinct=False).drop("run_ts")


def calendar_batch(match_envelopes: DataFrame) -> DataFrame:
    """One calendar row per different kickoff of a run's match lines.

    Many matches kick off together, so their instants are made distinct while
    they are single numbers: merging whole calendar rows would sort one for every record.
    """
    return staging.kickoff_calendar(match_envelopes)


def winner_lookup(seasons: DataFrame, teams: DataFrame) -> DataFrame:
    """Resolve ``winner_name`` to ``winner_id``: the scd_id of every open team
    version with exactly that name (several rows when the name is shared,
    NULL when no open version has it)."""
    names = open_versions(teams).select(F.col("name").alias("_team_name"), F.col("scd_id").alias("winner_id"))
    return seasons.join(names, seasons["winner_name"] == names["_team_name"], "left").drop("_team_name")


def season_batch(
    match_envelopes: DataFrame,
    competitions: DataFrame,
    teams: DataFrame,
    masked: Sequence[str] = DEFAULT_MASKED_FEEDS,
) -> DataFrame:
    """Seasons of a run's match lines with surrogate keys of the open
    competition and winner versions, in the season table's layout."""
    staged = staging.season_staging(match_envelopes, masked).drop("run_ts")
    comp = open_versions(competitions).select(
        F.col("competition_id").alias("_competition_id"), F.col("scd_id").alias("_competition_key")
    )
    with_comp = staged.join(comp, staged["competition_id"] == comp["_competition_id"], "left")
    with_comp = with_comp.drop("competition_id", "_competition_id").withColumnRenamed("_competition_key", "competition_id")
    return winner_lookup(with_comp, teams).select(*SEASON_COLUMNS)


def match_batch(
    match_envelopes: DataFrame,
    competitions: DataFrame,
    teams: DataFrame,
    seasons: DataFrame,
    calendar: DataFrame,
    areas: DataFrame,
) -> DataFrame:
    """Match records of the run with six dimension lookups.

    Competition and teams resolve to the scd_id of their open versions;
    season, kickoff and area resolve only when the dimension holds them
    (a miss gives NULL, not an orphan).  Matchday, stage and group are masked
    by the resolved competition version's type.

    Records are brought together by match first, while they are narrow:
    lookups that fit on every executor do not move them again, nor does the
    merge.  Few records of a run share a match, so combining them before the
    shuffle would only sort them.
    """
    records = match_records(match_envelopes, MATCH_FIELD_NAMES).repartition("match_id")
    comp = as_lookup(
        open_versions(competitions).select(F.col("competition_id").alias("_c_id"), F.col("scd_id").alias("_c_key"), F.col("type").alias("_c_type"))
    )
    team = as_lookup(open_versions(teams).select(F.col("team_id").alias("_t_id"), F.col("scd_id").alias("_t_key")))
    home = team.select(F.col("_t_id").alias("_h_id"), F.col("_t_key").alias("_h_key"))
    away = team.select(F.col("_t_id").alias("_a_id"), F.col("_t_key").alias("_a_key"))
    season_ids = as_lookup(seasons.select(F.col("season_id").alias("_s_id")))
    kickoffs = as_lookup(calendar.select(F.col("utc_timestamp").alias("_k_ts"), F.col("datetime_id").alias("_k_id")))
    area_ids = areas.select(F.col("area_id").alias("_ar_id")).distinct()

    rows = (
        records.join(comp, records["competition_id"] == comp["_c_id"], "left")
        .join(home, F.col("home_team_id") == F.col("_h_id"), "left")
        .join(away, F.col("away_team_id") == F.col("_a_id"), "left")
        .join(season_ids, F.col("season_id") == F.col("_s_id"), "left")
        .join(kickoffs, F.col("utc_timestamp") == F.col("_k_ts"), "left")
        .join(area_ids, F.col("area_id") == F.col("_ar_id"), "left")
    )
    matchday, stage, group = mask_by_category(F.col("_c_type"), F.col("matchday"), F.col("stage"), F.col("match_group"))
    return rows.select(
        "match_id",
        F.col("_c_key").alias("competition_id"),
        F.col("_s_id").alias("season_id"),
        F.col("_k_id").alias("datetime_id"),
        F.col("_h_key").alias("home_team_id"),
        F.col("_a_key").alias("away_team_id"),
        F.col("_ar_id").alias("area_id"),
        "half_time_home_goals",
        "half_time_away_goals",
        "full_time_home_goals",
        "full_time_away_goals",
        "winner",
        "duration",
        "status",
        matchday.alias("season_matchday"),
        stage.alias("competition_stage"),
        group.alias("competition_group"),
    )
