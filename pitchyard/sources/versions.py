"""Tables kept as lists of immutable folders.

A version of a table is the list of folders that hold its rows.  A job that
changes a table writes new folders only for the rows it adds or the parts it
touches, and names them together with the folders it leaves alone.  Nothing is
ever overwritten, so older versions stay readable and a stopped job leaves no
trace.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "_part"


def read_folders(spark: SparkSession, folders: Sequence[str], schema: StructType) -> DataFrame:
    """The rows of a table version; none for a version without folders."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def write_parts(rows: DataFrame, path: str, part: Column, together: bool = True) -> list[str]:
    """Write ``rows`` below ``path``, a folder for each value of ``part``, and return these folders.

    Adaptive execution gives small parts one file and splits large ones.  Where
    there are few parts, ``together=False`` saves this shuffle of all rows: each
    task then writes a file to every part that it has rows of.
    """
    keyed = rows.withColumn(PART, part)
    if together:
        keyed = keyed.hint("rebalance", F.col(PART))
    keyed.write.partitionBy(PART).parquet(path)
    files = rows.sparkSession.read.schema(keyed.schema).parquet(path).inputFiles()
    return sorted({f"{path}/{file.rsplit('/', 2)[1]}" for file in files})


def part_of(folder: str) -> str | None:
    """The value of ``part`` that :func:`write_parts` wrote to ``folder``."""
    name = folder.rsplit("/", 1)[1]
    return name.removeprefix(f"{PART}=") if name.startswith(f"{PART}=") else None


def in_parts(folders: Iterable[str], parts: set[str]) -> list[str]:
    """The folders that hold one of ``parts``."""
    return [folder for folder in folders if part_of(folder) in parts]
