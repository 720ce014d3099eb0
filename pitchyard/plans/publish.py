"""The match fact as its readers get it: a folder for each season, written anew only when a run changed its matches.

A publication names the folders of all seasons, and readers see it when its
row is appended to the log: all changes of a run, or none.  Folders of seasons
that did not change are named again, not written again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchyard.operators.compare import changed_records
from pitchyard.plans.repairs import FACT_JOB
from pitchyard.plans.warehouse import Warehouse, refresh_warehouse
from pitchyard.session import new_work_dir, tune_for_warehouse
from pitchyard.sources.folders import FOLDER, local_path, write_folders
from pitchyard.sources.versions import PART, read_folders, write_parts

LOG_DDL = "number INT, attempt STRING, path STRING, source ARRAY<STRING>"
SEASONS_DDL = "run_ts TIMESTAMP, season STRING, season_id BIGINT, matches BIGINT, rewritten BOOLEAN, folder STRING"


def season_part() -> Column:
    """The season id of a match as text, or ``none``, which matches without a season share."""
    return F.coalesce(F.col("season_id").cast("string"), F.lit("none"))


@dataclass
class PublishedMatches:
    """The published table below ``root``."""

    spark: SparkSession
    root: str

    def log(self) -> list[Row]:
        """The publications so far, one for each run."""
        try:
            return self.spark.read.schema(LOG_DDL).parquet(f"{self.root}/log").orderBy("number").collect()
        except AnalysisException:
            return []

    def seasons(self, publications: list[Row]) -> DataFrame:
        """What each of ``publications`` says of every season: its matches, whether it was rewritten, and its folder."""
        return read_folders(self.spark, [f"{row['path']}/seasons" for row in publications], StructType.fromDDL(SEASONS_DDL))

    def matches(self) -> DataFrame:
        """The published matches as of the last publication."""
        folders = self.seasons(self.log()[-1:]).where("folder IS NOT NULL").select("folder").collect()
        return self.spark.read.parquet(*[row["folder"] for row in folders])

    def _write_seasons(self, rows: DataFrame, path: str) -> None:
        """Write the matches of each ``season`` to a folder of its own below ``path``."""
        folder = local_path(self.spark, path)
        if folder is None:
            write_parts(rows.drop("season"), path, season_part())
            return
        placed = rows.withColumn(FOLDER, F.concat(F.lit(f"{folder}/{PART}="), "season")).drop("season")
        # the hint splits a season with very many matches over several tasks
        together = placed.hint("rebalance", F.col(FOLDER)).sortWithinPartitions(FOLDER)
        write_folders(together).write.format("noop").mode("overwrite").save()

    def publish(self, commit: Row, schema: StructType) -> bool:
        """Publish the fact as it stood after a committed run of the warehouse; False if that was done before.

        Files that the warehouse kept since the last publication hold no
        change, so only those that it replaced are compared.
        """
        log = self.log()
        if any(row["attempt"] == commit["attempt"] for row in log):
            return False
        source = commit["locations"].get("fact_matches", [])
        published = log[-1]["source"] if log else []
        before = read_folders(self.spark, [f for f in published if f not in source], schema).withColumn("season", season_part())
        after = read_folders(self.spark, [f for f in source if f not in published], schema).withColumn("season", season_part())
        path = f"{self.root}/publications/{uuid.uuid4().hex[:12]}"

        known = self.seasons(log[-1:]).where("matches > 0").select("season", F.col("matches").alias("_matches"), F.col("folder").alias("_folder"))
        counts = after.groupBy("season").agg(F.count("*").alias("_now"))
        changed = F.col("change").isNotNull()
        written = F.when(F.col("change") != "delete", F.concat(F.lit(f"{path}/matches/{PART}="), "season"))
        seasons = known.join(changed_records(before, after, "season"), "season", "full_outer").join(counts, "season", "left")
        seasons.select(
            F.lit(commit["run_ts"]).cast("timestamp").alias("run_ts"),
            "season",
            F.when(F.col("season") != "none", F.col("season")).cast("bigint").alias("season_id"),
            F.when(changed, F.coalesce("_now", F.lit(0))).otherwise(F.col("_matches")).alias("matches"),
            changed.alias("rewritten"),
            F.when(changed, written).otherwise(F.col("_folder")).alias("folder"),
        ).write.parquet(f"{path}/seasons")

        entry = Row(number=len(log), attempt=commit["attempt"], path=path, source=source)
        rewritten = self.seasons([entry]).where("rewritten AND folder IS NOT NULL").select("season")
        if not rewritten.isEmpty():
            self._write_seasons(after.join(rewritten, "season", "left_semi"), f"{path}/matches")
        self.spark.createDataFrame([entry], LOG_DDL).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return True


def publish_runs(warehouse: Warehouse, published: PublishedMatches) -> int:
    """Publish every committed run that is not published yet, in order, and return their number."""
    fact = warehouse.table("fact_matches")
    return 0 if fact is None else sum(published.publish(commit, fact.schema) for commit in warehouse.log())


def publish_changed_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Load all runs, publish the fact after each, and report which seasons that rewrote."""
    tune_for_warehouse(spark)
    published = PublishedMatches(spark, new_work_dir(spark, "published"))
    publish_runs(refresh_warehouse(spark, folder, new_work_dir(spark, "publish"), FACT_JOB), published)
    return published.seasons(published.log()).select("run_ts", "season_id", "matches", "rewritten")
