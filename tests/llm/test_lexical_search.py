"""Ranked search against scores of every query with every document."""

import math
import random
import re
from collections import Counter

import pytest

from pitchyard.llm import lexical_search
from pitchyard.llm.lexical_search import benchmark_matches, ranked_documents


def words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranking(docs, queries, count=50):
    counts = [(own, Counter(words(text))) for own, text in docs]
    counts = [(own, tf) for own, tf in counts if tf]
    n_docs, n_terms = len(counts), sum(tf.total() for _, tf in counts)
    df = Counter(term for _, tf in counts for term in tf)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(words(text))
    rows = set()
    for item, terms in wanted.items():
        scores = []
        for own, tf in counts:
            norm = 50 + 50 * tf.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 20 * norm)) for t in terms
            )
            if score > 0:
                scores.append((-score, own is None, own or 0))
        rows |= {(item, rank, None if no_id else own, -score) for rank, (score, no_id, own) in enumerate(sorted(scores)[:count], 1)}
    return rows


@pytest.mark.parametrize("block_terms", [1 << 18, 5])
def test_ranking_equals_all_scores(spark, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "LEAF", 4)
    numbers = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["Étoile", "étoile", "日本", "x1"]

    def text(size):
        return " ".join(numbers.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=size))

    docs = [(i, text(numbers.choice((1, 5, 40, 200)))) for i in range(500)]
    docs += [(1000 + i, "W1 w2, w3-w50!") for i in range(120)]  # ties beyond the last rank
    docs += [(None, "w59 w58"), (7, "w59 w58"), (7, "w59 w58"), (2000, None), (2001, ""), (2002, "... !"), (2003, "w3 " * 400_000)]
    queries = [(i, text(6)) for i in range(12)] + [(50, "w1 w2 w3"), (51, None), (52, "unknown"), (None, "w59"), (None, "w58"), (53, "w7"), (53, "w8"), (53, "w8")]
    rows = ranked_documents(
        spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], "doc_id long, text string, item_id string, score int").repartition(4),
        spark.createDataFrame([(i, t, "clash") for i, t in queries], "item_id long, text string, doc_id string"),
    ).collect()
    expected = plain_ranking(docs, queries)
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "w")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert ranked_documents(some.limit(0), items).count() == 0
    assert ranked_documents(some, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in ranked_documents(some, items).collect()] == [(1, 1, 1)]


def test_benchmark_of_a_folder(spark, odd):
    docs, items = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = plain_ranking(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert {tuple(r) for r in benchmark_matches(spark, odd).collect()} == expected
