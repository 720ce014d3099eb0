"""Session settings and the shared work folder.

Every job keys calendars and surrogate keys on UTC wall time, so the session
time zone is pinned to UTC before any timestamp is formatted.  Intermediate
and persistent tables go below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never below a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"
LISTING_TASKS = 64


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (calendar keys depend on it)."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def tune_for_warehouse(spark: SparkSession) -> None:
    """Runtime settings the jobs rely on: UTC, AQE with skew splitting.

    Adaptive execution re-plans joins from real shuffle sizes, coalesces small
    partitions and splits a hot key (one cup feed can hold a large share of all
    match rows) across several tasks.  A landing folder has a folder for each
    feed: they are listed by few tasks, not by one task each.
    """
    use_utc(spark)
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(LISTING_TASKS))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the session is configured with.

    Reads ``spark.checkpoint.dir`` from the session and falls back to the
    folder set with ``SparkContext.setCheckpointDir``.  Raises when neither is
    set: jobs must not fall back to a folder only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running warehouse jobs"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/pitchyard/{name}-{uuid.uuid4().hex[:12]}"
