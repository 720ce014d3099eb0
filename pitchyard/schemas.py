"""Explicit schemas of the landed feeds.

Landed JSON is read with these schemas instead of inference: inference makes
an all-NULL field a string, keeps timestamps as strings and lets two files of
the same feed disagree, after which a union fails.  ``season.winner`` is
declared a string so that a winner sent as a JSON object survives as its text.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MATCH_RECORD_DDL = (
    "id BIGINT, utcDate TIMESTAMP, status STRING, matchday BIGINT, stage STRING, `group` STRING, "
    "area STRUCT<id: BIGINT>, competition STRUCT<id: BIGINT>, "
    "season STRUCT<id: BIGINT, startDate: DATE, endDate: DATE, currentMatchday: BIGINT, winner: STRING>, "
    "homeTeam STRUCT<id: BIGINT>, awayTeam STRUCT<id: BIGINT>, "
    "score STRUCT<winner: STRING, duration: STRING, halfTime: STRUCT<home: BIGINT, away: BIGINT>, "
    "fullTime: STRUCT<home: BIGINT, away: BIGINT>>"
)

TEAM_RECORD_DDL = (
    "id BIGINT, area STRUCT<id: BIGINT>, name STRING, crest STRING, clubColors STRING, "
    "founded BIGINT, website STRING, address STRING, venue STRING"
)

AREA_RECORD_DDL = "id BIGINT, name STRING, flag STRING, parentArea STRING"

ENVELOPE_META_DDL = (
    "envelope_id BIGINT, run_ts TIMESTAMP, fetched_at TIMESTAMP, landed_at TIMESTAMP, object_path STRING"
)

MATCH_PAYLOAD_DDL = (
    "resultSet STRUCT<count: BIGINT, played: BIGINT>, "
    "competition STRUCT<id: BIGINT, name: STRING, type: STRING, emblem: STRING>, "
    f"matches ARRAY<STRUCT<{MATCH_RECORD_DDL}>>"
)

TEAM_PAYLOAD_DDL = f"competition STRUCT<id: BIGINT>, teams ARRAY<STRUCT<{TEAM_RECORD_DDL}>>"

AREA_PAYLOAD_DDL = f"areas ARRAY<STRUCT<{AREA_RECORD_DDL}>>"

MATCH_ENVELOPE_DDL = f"{ENVELOPE_META_DDL}, {MATCH_PAYLOAD_DDL}"
TEAM_ENVELOPE_DDL = f"{ENVELOPE_META_DDL}, {TEAM_PAYLOAD_DDL}"

# Columns of the seed CSV of the area dimension, in file order.
AREA_SEED_DDL = "area_id BIGINT, name STRING, flag STRING, location STRING"


def schema(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType (needs an active session)."""
    return StructType.fromDDL(ddl)
