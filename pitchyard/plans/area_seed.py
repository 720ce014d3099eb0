"""The monthly area job: flatten each areas payload, round-trip it through
the seed CSV, check it, and replace the area dimension only when it passes.

All pending payloads are handled by one set of Spark jobs: candidates are
written as one CSV folder partitioned by payload, read back with a fixed
schema, and checked with one grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchyard.plans.records import area_records
from pitchyard.schemas import AREA_SEED_DDL
from pitchyard.session import new_work_dir, tune_for_warehouse
from pitchyard.sources import tables
from pitchyard.sources.seeds import read_seed_csv, write_seed_csv

AREA_COLUMNS = ["area_id", "name", "flag", "location"]

# The four area checks: (column, check).
AREA_CHECKS = [("area_id", "not_null"), ("area_id", "unique"), ("name", "not_null"), ("name", "unique")]


def area_candidates(payloads: DataFrame) -> DataFrame:
    """(payload_id, fetched_at, area_id, name, flag, location), one row per
    area of each distinct payload."""
    return area_records(tables.distinct_lines(payloads, "payload_id"))


def payload_heads(payloads: DataFrame) -> DataFrame:
    """(payload_id, fetched_at) of every distinct payload, empty ones included."""
    return tables.distinct_lines(payloads, "payload_id").select("payload_id", "fetched_at")


def check_areas(candidates: DataFrame, heads: DataFrame) -> DataFrame:
    """The four area checks per payload: payload_id, column_name, check_name,
    failures.  Every payload of ``heads`` gets all four rows (0 when passing)."""
    per_value = []
    for column in ("area_id", "name"):
        per_value.append(
            candidates.where(F.col(column).isNotNull())
            .groupBy("payload_id", F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("payload_id")
            .agg(F.count_if(F.col("n") > 1).alias(f"dup_{column}"))
        )
    nulls = candidates.groupBy("payload_id").agg(
        F.count_if(F.col("area_id").isNull()).alias("null_area_id"),
        F.count_if(F.col("name").isNull()).alias("null_name"),
    )
    wide = heads.select("payload_id").join(nulls, "payload_id", "left")
    for part in per_value:
        wide = wide.join(part, "payload_id", "left")
    rows = F.array(
        *[
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(check).alias("check_name"),
                F.coalesce(F.col(("dup_" if check == "unique" else "null_") + column), F.lit(0)).cast("long").alias("failures"),
            )
            for column, check in AREA_CHECKS
        ]
    )
    return wide.select("payload_id", F.inline(rows))


def latest_passing(candidates: DataFrame, heads: DataFrame, checks: DataFrame) -> DataFrame:
    """Area rows of the most recently fetched payload that passed all checks
    (empty when none passed)."""
    failed = checks.where(F.col("failures") > 0).select("payload_id").distinct()
    passing = heads.join(failed, "payload_id", "left_anti")
    rank = F.row_number().over(Window.orderBy(F.col("fetched_at").desc(), F.col("payload_id").desc()))
    # One row per monthly fetch: the unpartitioned window orders those few
    # payload heads only, never the area rows.
    chosen = passing.withColumn("_rank", rank).where(F.col("_rank") == 1).select("payload_id")
    return candidates.join(chosen, "payload_id", "inner").select(*AREA_COLUMNS)


def refresh_areas(spark: SparkSession, payloads: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run the monthly job over ``payloads``.

    Writes the seed CSV of every candidate below ``work_dir/seed``, reads it
    back typed, checks each payload, and returns ``(dim_area, checks)`` where
    ``dim_area`` holds the latest passing payload's rows (empty if none
    passed; a caller keeps its previous dimension then).
    """
    heads = payload_heads(payloads)
    candidates = area_candidates(payloads)
    seed_dir = f"{work_dir}/seed"
    write_seed_csv(candidates.select(*AREA_COLUMNS, "payload_id"), seed_dir, partition_by=["payload_id"])
    typed = read_seed_csv(spark, seed_dir, f"{AREA_SEED_DDL}, payload_id BIGINT")
    checks = check_areas(typed, heads)
    return latest_passing(typed, heads, checks), checks


def area_payload_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The four area checks on every monthly payload."""
    tune_for_warehouse(spark)
    payloads = tables.area_payloads(spark, folder)
    return check_areas(area_candidates(payloads), payload_heads(payloads))


def refresh_area_seed(spark: SparkSession, folder: str) -> DataFrame:
    """The area dimension after processing every payload in fetch order.

    The checks of all payloads are written beside it, so that a payload which
    was passed over can be explained.
    """
    tune_for_warehouse(spark)
    work_dir = new_work_dir(spark, "area-seed")
    dim_area, checks = refresh_areas(spark, tables.area_payloads(spark, folder), work_dir)
    checks.write.parquet(f"{work_dir}/checks")
    dim_area.write.parquet(f"{work_dir}/dim_area")
    return spark.read.parquet(f"{work_dir}/dim_area")
