"""Jobs over the landed feeds that need no warehouse state.

Every function takes ``(spark, folder)``, where ``folder`` holds the landing
tables, and returns a lazy DataFrame covering all runs at once: runs are a
column, not a loop, so the work is one set of scans and shuffles however many
runs the tables hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchyard.plans import records, staging
from pitchyard.session import tune_for_warehouse
from pitchyard.sources import tables


def flatten_match_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every match record of every landed line as one flat, typed row.

    Nothing is deduplicated: a repeated line gives repeated rows.
    """
    tune_for_warehouse(spark)
    return records.match_records(tables.match_envelopes(spark, folder))


def flatten_team_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every team record as one flat row named like the team dimension,
    with the address cleaned of ``null`` tokens."""
    tune_for_warehouse(spark)
    return records.team_records(tables.team_envelopes(spark, folder))


def flatten_area_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Every area of every payload row (repeated payloads included)."""
    tune_for_warehouse(spark)
    return records.area_records(tables.area_payloads(spark, folder))


def dedupe_match_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct match records per run and source."""
    tune_for_warehouse(spark)
    return staging.dedupe_match_records(tables.match_envelopes(spark, folder))


def kickoff_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """One calendar row per distinct kickoff instant reported in any run."""
    tune_for_warehouse(spark)
    return staging.kickoff_calendar(tables.match_envelopes(spark, folder))


def kickoff_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar keys shared by different kickoff instants within one second."""
    calendar = kickoff_calendar(spark, folder)
    return (
        calendar.groupBy("datetime_id")
        .agg(
            F.count("*").alias("instants"),
            F.min("utc_timestamp").alias("first_instant"),
            F.max("utc_timestamp").alias("last_instant"),
        )
        .where(F.col("instants") > 1)
    )


def competition_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the competitions of the match feeds."""
    tune_for_warehouse(spark)
    return staging.competition_staging(tables.match_envelopes(spark, folder))


def team_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the teams of competitions known by then."""
    tune_for_warehouse(spark)
    known = staging.known_competitions(tables.match_envelopes(spark, folder))
    return staging.team_staging(tables.team_envelopes(spark, folder), known)


def season_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the seasons of the match records with feed-wide totals."""
    tune_for_warehouse(spark)
    return staging.season_staging(tables.match_envelopes(spark, folder))


def mask_matchday_for_masked_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Season matchdays per run and source, blanked for the cup feed."""
    tune_for_warehouse(spark)
    return staging.masked_matchdays(tables.match_envelopes(spark, folder))


def mask_by_competition_type(spark: SparkSession, folder: str) -> DataFrame:
    """Matchday, stage and group of each match masked by competition type."""
    tune_for_warehouse(spark)
    return staging.masked_by_competition_type(tables.match_envelopes(spark, folder))


def season_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Remaining matches and season status of every feed and run."""
    tune_for_warehouse(spark)
    return staging.feed_progress(tables.match_envelopes(spark, folder))


def clean_address_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw team address with its cleaned form."""
    tune_for_warehouse(spark)
    return staging.address_cleaning(tables.team_envelopes(spark, folder))
