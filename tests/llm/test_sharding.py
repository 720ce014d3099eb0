"""Shards of equal size against their definition."""

import zlib
from collections import defaultdict

import pytest

from pitchyard.llm.sharding import balanced_shards, document_shards

SCHEMA = "doc_id long, text string, size string, shard string, part string"


def check(rows, texts, shards):
    """Every row is in one shard, slots have no gaps, and sizes are near their share."""
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text_crc32) for r in rows) == sorted(
        (i is None, i or 0, zlib.crc32((t or "").encode())) for i, t in texts
    )
    sizes = [len((t or "").encode()) + 16 for _, t in texts]
    assert sum(r.size for r in rows) == sum(sizes)
    slots, filled = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        filled[r.shard] += r.size
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    for shard in range(shards):
        assert abs(filled[shard] - sum(sizes) / shards) <= 2 * max(sizes) + 1


def test_sizes_are_balanced_with_copies_nulls_and_long_texts(spark):
    texts = [(i, "x" * (i * 37 % 500)) for i in range(900)]
    texts += [(2000 + i, "a copy that a third of all rows hold, é") for i in range(600)]
    texts += [(None, None)] * 40 + [(7, "same row")] * 40 + [(5000, ""), (5001, "y" * 3000)]
    docs = spark.createDataFrame([(i, t, "other", "other", "other") for i, t in texts], SCHEMA).repartition(5)
    rows = balanced_shards(docs, 7).collect()
    check(rows, texts, 7)


def test_copies_stay_together_where_balance_allows(spark):
    texts = [(10 * n + copy, f"text {n:04}" + "z" * 300) for n in range(400) for copy in range(2)]
    rows = balanced_shards(spark.createDataFrame(texts, "doc_id long, text string"), 8).collect()
    check(rows, texts, 8)
    homes = defaultdict(set)
    for r in rows:
        homes[r.text_crc32].add(r.shard)
    assert all(len(own) == 1 for own in homes.values())


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_documents_than_shards(spark, count):
    docs = spark.createDataFrame([(i, "text") for i in range(count)], "doc_id long, text string")
    rows = balanced_shards(docs, 5).collect()
    assert len(rows) == count and all(0 <= r.shard < 5 for r in rows)


def test_documents_of_a_folder(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    rows = document_shards(spark, odd).collect()
    check(rows, [(r.doc_id, r.text) for r in docs], 40)
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
