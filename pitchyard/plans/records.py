"""Flat match, team and area records from the landed envelopes.

These are the shared first step of every model: one row per array element,
typed and renamed, with the envelope's run, source and competition in scope.
Only the requested fields are unnested, so scans read only the nested leaves
a job uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchyard.functions.cleansing import clean_null_tokens
from pitchyard.operators.flatten import explode_fields

# Fields of a match record: output name -> path inside the record.
RECORD_PATHS = {
    "match_id": "id",
    "utc_timestamp": "utcDate",
    "status": "status",
    "matchday": "matchday",
    "stage": "stage",
    "match_group": "group",
    "area_id": "area.id",
    "season_id": "season.id",
    "home_team_id": "homeTeam.id",
    "away_team_id": "awayTeam.id",
    "half_time_home_goals": "score.halfTime.home",
    "half_time_away_goals": "score.halfTime.away",
    "full_time_home_goals": "score.fullTime.home",
    "full_time_away_goals": "score.fullTime.away",
    "winner": "score.winner",
    "duration": "score.duration",
    "record_competition_id": "competition.id",
    "season_winner": "season.winner",
    "start_date": "season.startDate",
    "end_date": "season.endDate",
    "current_matchday": "season.currentMatchday",
}

# Fields of the line (envelope) a record inherits: output name -> column path.
LINE_PATHS = {
    "envelope_id": "envelope_id",
    "run_ts": "run_ts",
    "landed_at": "landed_at",
    "source_name": "source_name",
    "competition_id": "competition.id",
    "competition_name": "competition.name",
    "competition_type": "competition.type",
    "competition_emblem": "competition.emblem",
    "matches_total": "resultSet.count",
    "matches_played": "resultSet.played",
}

# A record's position in its line.
PLACE = "place_in_line"

# The match fields of a flat record, in output order (``competition_id`` is
# the line's competition, not the record's).
MATCH_FIELD_NAMES = [
    "match_id",
    "utc_timestamp",
    "status",
    "matchday",
    "stage",
    "match_group",
    "area_id",
    "competition_id",
    "season_id",
    "home_team_id",
    "away_team_id",
    "half_time_home_goals",
    "half_time_away_goals",
    "full_time_home_goals",
    "full_time_away_goals",
    "winner",
    "duration",
]

# Team fields renamed to the team dimension's columns: name -> record path.
TEAM_FIELDS = {
    "team_id": "id",
    "area_id": "area.id",
    "name": "name",
    "emblem": "crest",
    "colors": "clubColors",
    "foundation_year": "founded",
    "website": "website",
    "address": "address",
    "stadion": "venue",
}

TEAM_FIELD_NAMES = list(TEAM_FIELDS)

AREA_FIELDS = {"area_id": "id", "name": "name", "flag": "flag", "location": "parentArea"}


def match_records(envelopes: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """One row per match record with the requested ``fields`` in order.

    Field names come from :data:`LINE_PATHS` (inherited from the line) and
    :data:`RECORD_PATHS` (from the record), or are :data:`PLACE`.  The default is envelope_id,
    run_ts, source_name and the match fields.
    """
    wanted = list(fields) if fields is not None else ["envelope_id", "run_ts", "source_name", *MATCH_FIELD_NAMES]
    line = [n for n in wanted if n in LINE_PATHS]
    rec = {n: RECORD_PATHS[n] for n in wanted if n not in LINE_PATHS and n != PLACE}
    unknown = [n for n in wanted if n not in LINE_PATHS and n not in RECORD_PATHS and n != PLACE]
    if unknown:
        raise ValueError(f"unknown record fields: {unknown}")
    if not rec:
        rec = {"match_id": "id"}
    keep = [F.col(LINE_PATHS[n]).alias(n) for n in line]
    rows = explode_fields(envelopes, "matches", rec, keep, place=PLACE if PLACE in wanted else None)
    return rows.select(*wanted)


def team_records(envelopes: DataFrame) -> DataFrame:
    """One row per team record: envelope_id, run_ts, source_name,
    competition_id and the team fields with the address cleaned."""
    keep = [
        F.col("envelope_id"),
        F.col("run_ts"),
        F.col("source_name"),
        F.col("competition.id").alias("competition_id"),
    ]
    rows = explode_fields(envelopes, "teams", TEAM_FIELDS, keep)
    return rows.withColumn("address", clean_null_tokens(F.col("address")))


def area_records(payloads: DataFrame) -> DataFrame:
    """One row per element of each payload's ``areas``, with payload_id and
    fetched_at, renamed to the area dimension's columns."""
    return explode_fields(payloads, "areas", AREA_FIELDS, ["payload_id", "fetched_at"])
