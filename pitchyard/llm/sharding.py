"""Deal a corpus into contiguous shards of equal size in bytes.

Documents are put in one global order, in which equal texts are neighbours.
Each partition of that order counts its own bytes; the totals of all
partitions, one row each, give every partition its place in the corpus, and
the corpus is cut where equal shares end.  Only ids and sizes are shuffled,
never texts, and a text with very many copies spreads over as many tasks and
shards as it fills.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchyard.llm.tables import read_table, written

SHARDS = 40
#: Bytes that a document takes in a shard besides its text.
ROW_BYTES = 16


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the bytes and rows that come before each row of the partition behind its columns."""
    size_before = rows_before = 0
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        ends = size_before + np.cumsum(sizes)
        ranks = rows_before + np.arange(len(sizes))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends - sizes), pa.array(ranks)], names=[*batch.schema.names, "start", "rank"])
        size_before, rows_before = size_before + int(sizes.sum()), rows_before + len(sizes)


def _in_order(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, size, CRC-32 and text hash of every document with its global ``start`` in bytes and ``rank``.

    Rows that agree in text and id are told apart by where they were read, so
    that no number of them is bound to one task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sizes = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"),
        F.xxhash64(text).alias("content"),
        F.monotonically_increasing_id().alias("place"),
    )
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["content", "id", "place"]
    ranged = written(sizes, "sizes").repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    ranged = ranged.drop("place").withColumn("part", F.spark_partition_id())
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in ranged.schema)
    counted = written(ranged.mapInArrow(_running_totals, f"{fields}, start long, rank long"), "running-totals")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = counted.groupBy("part").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("size_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
    )
    placed = counted.join(F.broadcast(offsets), "part")  # one row for each partition
    return placed.select("id", "size", "crc", "content", (F.col("start") + F.col("size_before")).alias("start"), (F.col("rank") + F.col("rows_before")).alias("rank"))


def _cuts(placed: DataFrame, shards: int) -> list[int]:
    """Where each shard but the first begins, in bytes.

    A cut moves from its target to the nearest edge of a document, or to an
    edge of the copies around it if that is no farther than the longest
    document reaches; so copies stay together where this costs no balance.
    """
    total, longest = placed.agg(F.sum("size"), F.max("size")).first()
    if total is None:
        return []
    targets = [total * shard // shards for shard in range(1, shards)]
    share = F.lit(shards) / F.lit(total)
    crossing = F.floor(F.col("start") * share) != F.floor((F.col("start") + F.col("size")) * share)
    cut_docs = placed.where(crossing).select("start", "size", "content").collect()  # one for each cut, some more by rounding
    edges = {edge for doc in cut_docs for edge in (doc["start"], doc["start"] + doc["size"])}
    copies = placed.where(F.col("content").isin([doc["content"] for doc in cut_docs])).groupBy("content")
    outer = {edge for group in copies.agg(F.min("start"), F.max(F.col("start") + F.col("size"))).collect() for edge in group[1:]}
    cuts = []
    for target in targets:
        near = [edge for edge in outer if abs(edge - target) <= longest]
        cuts.append(min(near or edges, key=lambda edge: (abs(edge - target), edge)))
    return sorted(cuts)


def balanced_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the place in the shard, for every row.

    No shard's size is farther from its share than two of the longest document.
    Null texts count as empty, rows without an id and repeated rows are rows
    like any other, further columns are ignored, and an empty table has no
    rows.  A shard stays empty if there are too few documents.
    """
    placed = _in_order(docs, id_col, text_col)
    cuts = np.array(_cuts(placed, shards), dtype=np.int64)

    @F.arrow_udf("int")
    def shard_at(starts: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, starts.to_numpy(), "right").astype(np.int32))

    dealt = placed.withColumn("shard", shard_at("start"))
    firsts = dealt.groupBy("shard").agg(F.min("rank").alias("first"))
    slot: Column = F.col("rank") - F.col("first")
    return dealt.join(F.broadcast(firsts), "shard").select(  # one row for each shard
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", slot.alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents of ``folder`` into 40 shards of nearly equal size in bytes, copies side by side.

    The balance is kept by bytes alone, so there is no stable shard for a
    grown number of shards and ``grown_shard`` is null.
    """
    shards = balanced_shards(read_table(spark, folder, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
