"""Readers of the raw landing tables.

Each reader takes the folder that holds the tables as an argument and returns
a lazy DataFrame; Catalyst prunes the nested columns a query does not use and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchyard.functions.keys import source_name_from_path

MATCH_ENVELOPES = "match_envelopes"
TEAM_ENVELOPES = "team_envelopes"
AREA_PAYLOADS = "area_payloads"
API_RESPONSES = "api_responses"
FEED_CONFIG = "feed_config"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_source_name(envelopes: DataFrame) -> DataFrame:
    """Add ``source_name``: the landed file name without ``.json``."""
    return envelopes.withColumn("source_name", source_name_from_path(F.col("object_path")))


def match_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines of the ``<league>_matches`` feeds, with ``source_name``."""
    return with_source_name(read_table(spark, folder, MATCH_ENVELOPES))


def team_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines of the ``<league>_teams`` feeds, with ``source_name``."""
    return with_source_name(read_table(spark, folder, TEAM_ENVELOPES))


def area_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly fetches of the area list."""
    return read_table(spark, folder, AREA_PAYLOADS)


def api_responses(spark: SparkSession, folder: str) -> DataFrame:
    """HTTP responses logged by the feed fetcher."""
    return read_table(spark, folder, API_RESPONSES)


def feed_config(spark: SparkSession, folder: str) -> DataFrame:
    """Configured lists of resources, leagues, endpoints and seed resources."""
    return read_table(spark, folder, FEED_CONFIG)


def distinct_lines(envelopes: DataFrame, key: str = "envelope_id") -> DataFrame:
    """Drop repeated landings of one line.

    Rows that share an envelope id are identical copies, so keeping one per id
    loses nothing; the aggregation is partial per partition before the shuffle.
    """
    return envelopes.dropDuplicates([key])
