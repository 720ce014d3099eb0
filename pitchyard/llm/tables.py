"""Shared table helpers: written intermediate tables and class-wise samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchyard.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it as read from there.

    Cuts the lineage: a lost executor costs at most the tasks that read the
    table, never the work that made it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_per_class(rows: DataFrame, id_col: str, class_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every value of ``class_col``, all if there are fewer.

    A row is taken if the hash of its id falls into the share its class may
    fill, so the choice needs no sort and is the same on every run.  The sample
    is written, so that Spark knows its size and can fetch the sampled texts
    without shuffling all others.  Rows without an id or class are never taken.
    """
    rows = rows.where(F.col(id_col).isNotNull() & F.col(class_col).isNotNull())
    sizes = rows.groupBy(F.col(class_col).alias("_class")).agg(F.count("*").alias("_size"))
    drawn = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.join(sizes, rows[class_col] == sizes["_class"]).where(drawn * F.col("_size") < per_class)
    return written(sample.drop("_class", "_size"), "sample")
