"""Staging models: per-run batches of competitions, teams, seasons, kickoffs
and match records, derived from the landed envelopes.

Each model exists in two forms: from envelopes (one pass over all runs, with
``run_ts`` as a column, unnesting only the fields it needs) and from flat
match records (what the daily job unnests once per run and shares between
its models).  Staged rows are distinct whole rows: NULLs compare equal, and
two different rows for one key both stay, which is what the uniqueness
checks are there to catch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchyard.functions.calendar import calendar_columns
from pitchyard.functions.cleansing import clean_null_tokens
from pitchyard.functions.masks import DEFAULT_MASKED_FEEDS, mask_by_category, mask_by_source, season_progress, winner_name
from pitchyard.plans.records import MATCH_FIELD_NAMES, TEAM_FIELD_NAMES, match_records, team_records

STAGED_TEAM_COLUMNS = ["run_ts", *TEAM_FIELD_NAMES]

STAGED_SEASON_COLUMNS = [
    "run_ts",
    "season_id",
    "competition_id",
    "winner_name",
    "start_date",
    "end_date",
    "current_matchday",
    "matches_played",
    "matches_remaining",
    "matches_total",
    "status",
]

# Record fields the season model reads.
SEASON_FIELDS = [
    "run_ts",
    "source_name",
    "season_id",
    "record_competition_id",
    "season_winner",
    "start_date",
    "end_date",
    "current_matchday",
    "matches_played",
    "matches_total",
]

def dedupe_records(records: DataFrame) -> DataFrame:
    """Distinct (run_ts, source_name, match fields) of flat records."""
    return records.select("run_ts", "source_name", *MATCH_FIELD_NAMES).distinct()


def dedupe_match_records(match_envelopes: DataFrame) -> DataFrame:
    """Distinct (run_ts, source_name, match fields) over all match records.

    Repeated lines and page overlaps collapse; two different records of one
    match in one run both stay.  Envelope ids and landing times play no part.
    """
    return dedupe_records(match_records(match_envelopes, ["run_ts", "source_name", *MATCH_FIELD_NAMES]))


def kickoff_calendar(match_envelopes: DataFrame) -> DataFrame:
    """One calendar row per distinct non-NULL kickoff instant of any record.

    Fractions of a second stay in ``utc_timestamp``, so two kickoffs within
    one second give two rows that share a ``datetime_id``.
    """
    kickoffs = (
        match_envelopes.select(F.explode("matches.utcDate").alias("ts")).where(F.col("ts").isNotNull()).distinct()
    )
    return kickoffs.select(*calendar_columns(F.col("ts")))


def competition_staging(match_envelopes: DataFrame, distinct: bool = True) -> DataFrame:
    """Per run, distinct competitions of the match feeds.

    Identity (id, name, type, emblem) comes from the envelope, the area from
    each record; a line without records contributes nothing, and a feed
    whose records name two areas gives two rows.  ``distinct=False`` leaves
    one row per line and area for a consumer that deduplicates anyway.
    """
    rows = match_envelopes.select(
        "run_ts",
        F.col("competition.id").alias("competition_id"),
        F.explode(F.array_distinct("matches.area.id")).alias("area_id"),
        F.col("competition.name").alias("name"),
        F.col("competition.type").alias("type"),
        F.col("competition.emblem").alias("emblem"),
    )
    return rows.distinct() if distinct else rows


def known_competitions(match_envelopes: DataFrame) -> DataFrame:
    """(competition_id, first_run_ts): the first run in which a match line of
    the competition carried at least one record."""
    return (
        match_envelopes.where(F.size("matches.id") > 0)
        .where(F.col("competition.id").isNotNull())
        .groupBy(F.col("competition.id").alias("competition_id"))
        .agg(F.min("run_ts").alias("first_run_ts"))
    )


def team_staging(team_envelopes: DataFrame, known: DataFrame, distinct: bool = True) -> DataFrame:
    """Per run, distinct teams of competitions known by that run.

    ``known`` is (competition_id, first_run_ts) as from
    :func:`known_competitions`; a team line counts when its competition had a
    match record in that run or earlier.  Teams of a competition that never
    had a match are dropped.  A team listed by two feeds collapses to one row
    only when every column agrees.  ``distinct=False`` leaves repeated rows
    for a consumer that deduplicates anyway.
    """
    teams = team_records(team_envelopes)
    cond = (teams["competition_id"] == known["competition_id"]) & (known["first_run_ts"] <= teams["run_ts"])
    rows = teams.join(known, cond, "left_semi").select(*STAGED_TEAM_COLUMNS)
    return rows.distinct() if distinct else rows


def seasons_from_records(records: DataFrame, masked: Sequence[str] = DEFAULT_MASKED_FEEDS) -> DataFrame:
    """Per run, distinct seasons from flat records with feed totals."""
    remaining, status = season_progress(F.col("matches_total"), F.col("matches_played"))
    return records.select(
        "run_ts",
        "season_id",
        F.col("record_competition_id").alias("competition_id"),
        winner_name(F.col("season_winner")).alias("winner_name"),
        "start_date",
        "end_date",
        mask_by_source(F.col("current_matchday"), F.col("source_name"), masked).alias("current_matchday"),
        "matches_played",
        remaining.alias("matches_remaining"),
        "matches_total",
        status.alias("status"),
    ).distinct()


def season_staging(match_envelopes: DataFrame, masked: Sequence[str] = DEFAULT_MASKED_FEEDS) -> DataFrame:
    """Per run, distinct seasons from each match record with feed totals.

    The competition comes from the record; the winner is the reported name
    (or the ``name`` member of a JSON object); the current matchday is blanked
    for the ``masked`` feeds; remaining and status derive from the feed's
    ``resultSet``.
    """
    return seasons_from_records(match_records(match_envelopes, SEASON_FIELDS), masked)


def masked_matchdays(match_envelopes: DataFrame, masked: Sequence[str] = DEFAULT_MASKED_FEEDS) -> DataFrame:
    """Distinct (run_ts, source_name, season_id, current_matchday) with the
    matchday blanked for the ``masked`` feeds (exact names)."""
    rows = match_records(match_envelopes, ["run_ts", "source_name", "season_id", "current_matchday"])
    return rows.select(
        "run_ts",
        "source_name",
        "season_id",
        mask_by_source(F.col("current_matchday"), F.col("source_name"), masked).alias("current_matchday"),
    ).distinct()


def masked_by_competition_type(match_envelopes: DataFrame) -> DataFrame:
    """Distinct (run_ts, match_id, competition_type, season_matchday,
    competition_stage, competition_group), masked by the line's type."""
    rows = match_records(match_envelopes, ["run_ts", "competition_type", "match_id", "matchday", "stage", "match_group"])
    matchday, stage, group = mask_by_category(F.col("competition_type"), F.col("matchday"), F.col("stage"), F.col("match_group"))
    return rows.select(
        "run_ts",
        "match_id",
        "competition_type",
        matchday.alias("season_matchday"),
        stage.alias("competition_stage"),
        group.alias("competition_group"),
    ).distinct()


def feed_progress(match_envelopes: DataFrame) -> DataFrame:
    """Distinct (run_ts, source_name, totals) over all lines, empty ones
    included, with remaining matches and season status."""
    rows = match_envelopes.select(
        "run_ts",
        "source_name",
        F.col("resultSet.count").alias("matches_total"),
        F.col("resultSet.played").alias("matches_played"),
    ).distinct()
    remaining, status = season_progress(F.col("matches_total"), F.col("matches_played"))
    return rows.select(
        "run_ts", "source_name", "matches_total", "matches_played", remaining.alias("matches_remaining"), status.alias("status")
    )


def address_cleaning(team_envelopes: DataFrame) -> DataFrame:
    """Distinct non-NULL raw addresses with their cleaned form."""
    raw = team_envelopes.select(F.explode("teams.address").alias("raw_address")).where(F.col("raw_address").isNotNull())
    return raw.distinct().select("raw_address", clean_null_tokens(F.col("raw_address")).alias("clean_address"))
