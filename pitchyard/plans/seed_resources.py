"""The monthly job from configuration: fetch each seed resource, check it and replace its dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchyard.plans.area_seed import payload_heads, refresh_areas
from pitchyard.plans.extract import judged_requests
from pitchyard.session import new_work_dir, tune_for_warehouse
from pitchyard.sources import tables

AREAS = "areas"

RESULT = "run_ts timestamp, outcome string, payload_id bigint, failed_checks bigint, replaced boolean, areas bigint"


def configured_seeds(config: DataFrame) -> set[str]:
    """The configured seed resources (a short list); raises if one has no handler, before anything is changed."""
    rows = config.where("list_name = 'seed_resources'").select("value").distinct().collect()
    names = {row["value"] for row in rows}
    if unknown := sorted(names - {AREAS}, key=str):
        raise ValueError(f"no handler for the seed resources {', '.join(map(str, unknown))}")
    return names


def fetched_payloads(responses: DataFrame, payloads: DataFrame) -> DataFrame:
    """``run_ts``, ``outcome`` and ``payload_id`` of every run that requested the areas.

    A successful run brings the first payload fetched from its start until the
    next run; a run that failed brings none.
    """
    runs = judged_requests(responses).where(F.col("path") == f"/{AREAS}")
    runs = runs.withColumn("until", F.lead("run_ts").over(Window.orderBy("run_ts")))  # one row per monthly run
    within = (F.col("fetched_at") >= F.col("run_ts")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    met = runs.join(payload_heads(payloads), within & (F.col("outcome") == "ok"), "left")
    return met.groupBy("run_ts", "outcome").agg(F.min(F.struct("fetched_at", "payload_id"))["payload_id"].alias("payload_id"))


def refresh_configured_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the area dimension by each month's payload if all its checks pass, and report every run.

    The dimension and the seed CSV lie in a work folder of the job.
    """
    tune_for_warehouse(spark)
    if AREAS not in configured_seeds(tables.feed_config(spark, folder)):
        return spark.createDataFrame([], RESULT)
    payloads = tables.area_payloads(spark, folder)
    root = new_work_dir(spark, "seeds")
    fetched_payloads(tables.api_responses(spark, folder), payloads).write.parquet(f"{root}/runs")
    runs = spark.read.parquet(f"{root}/runs")
    brought = payloads.join(runs.select("payload_id"), "payload_id", "left_semi").select(*payloads.columns)
    dim_area, checks = refresh_areas(spark, brought, root)
    dim_area.write.parquet(f"{root}/dim_area")
    failed = checks.groupBy("payload_id").agg(F.count_if(F.col("failures") > 0).alias("failed_checks"))
    sizes = tables.distinct_lines(payloads, "payload_id").select("payload_id", F.size("areas").cast("long").alias("size"))
    judged = runs.join(failed, "payload_id", "left").join(sizes, "payload_id", "left")
    judged = judged.withColumn("replaced", F.coalesce(F.col("failed_checks") == 0, F.lit(False)))
    held = F.last(F.when(F.col("replaced"), F.col("size")), ignorenulls=True).over(Window.orderBy("run_ts"))
    return judged.select("run_ts", "outcome", "payload_id", "failed_checks", "replaced", F.coalesce(held, F.lit(0)).cast("long").alias("areas"))
