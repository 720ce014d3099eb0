"""Repeated passages against a comparison of all windows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchyard.llm import repeated_text
from pitchyard.llm.repeated_text import SORTED_PIECES, SPAN, BlindTrie, cut_text, repeated_spans, repeated_starts


def test_blind_trie_groups_equal_strings():
    numbers = random.Random(14)
    texts = ["".join(numbers.choices("ab", k=7)).encode() for _ in range(400)]
    trie = BlindTrie()
    for name, text in enumerate(texts):
        trie.add(text, name)
    groups = {text: [i for i, other in enumerate(texts) if other == text] for text in texts}
    assert dict(trie.leaves) == groups and len(trie.leaves) == len(groups)


    assert [texts[same[0]] for same in trie.classes()] == sorted(groups)


def test_sorted_suffixes_equal_counted_windows():
    numbers = np.random.default_rng(3)
    windows, groups = numbers.integers(1, 30, 60), np.sort(numbers.integers(0, 9, 60))
    texts = [bytes(numbers.choice([97, 98], SPAN - 1 + many, p=[0.98, 0.02]).astype(np.uint8)) for many in windows]
    every = [(group, text[at : at + SPAN]) for group, text, many in zip(groups, texts, windows, strict=True) for at in range(many)]
    counts = Counter(every)
    assert repeated_starts(texts, windows, groups).tolist() == [counts[window] > 1 for window in every]


def plain_cuts(rows):
    """Id, kept bytes, number of removed bytes and stretches of every row, by counting all windows."""
    windows = Counter()
    for _, text in rows:
        data = (text or "").encode()
        windows.update(data[at : at + SPAN] for at in range(len(data) - SPAN + 1))
    expected = []
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - SPAN + 1):
            if windows[data[at : at + SPAN]] > 1:
                gone[at : at + SPAN] = b"\x01" * SPAN
        kept = bytes(value for value, out in zip(data, gone, strict=True) if not out)
        expected.append((i, kept, sum(gone), len([run for run in bytes(gone).split(b"\x00") if run])))
    return expected


@pytest.mark.parametrize("sorted_pieces, segment", [(SORTED_PIECES, 1 << 20), (1, 300)])
def test_cut_texts_equal_brute_force(spark, monkeypatch, sorted_pieces, segment):
    monkeypatch.setattr(repeated_text, "SORTED_PIECES", sorted_pieces)
    monkeypatch.setattr(repeated_text, "SEGMENT", segment)
    numbers = random.Random(15)

    def prose(size):
        return "".join(numbers.choices("abcdefgh é\n", k=size))

    shared, near = prose(700), prose(2000)
    texts = [prose(500) + shared[: 150 + 10 * i] + prose(300) for i in range(12)]
    texts += [near, near, *(near[:at] + "X" + near[at + 1 :] for at in numbers.sample(range(2000), 25))]
    texts += [shared[100:299], "ab" * 600, "z" * 5000, None, "", prose(199), prose(30) + "q" * 230, near[500:700] + near[900:1101]]
    rows = [*enumerate(texts), (0, texts[0])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    expected = plain_cuts(rows)
    texts_only = docs.select("doc_id", "text")
    cut = texts_only.join(repeated_spans(docs), "doc_id", "left").select("doc_id", cut_text(F.col("text"), F.col("spans")).alias("cut"))
    found = [(row["doc_id"], bytes(row["kept"]), row["n_removed"], row["n_spans"]) for row in cut.select("doc_id", "cut.*").collect()]
    assert sorted(found) == sorted(expected)
    assert repeated_spans(docs.limit(0)).count() == 0


@pytest.mark.parametrize("length", [150, 195])
def test_a_line_in_many_texts_does_not_fill_one_task(spark, monkeypatch, length):
    numbers, sort = random.Random(16), repeated_text._sorted_runs

    def prose(size):
        return "".join(numbers.choices("abcdefgh", k=size))

    def watched(batches):
        def counted():
            runs = Counter()
            for batch in batches:
                runs.update(batch.column("anchor").to_pylist())
                assert max(runs.values(), default=0) <= 100
                yield batch

        return sort(counted())

    monkeypatch.setattr(repeated_text, "_sorted_runs", watched)
    monkeypatch.setattr(repeated_text, "SORTED_PIECES", 100)
    line, more = prose(length), prose(210 - length)
    texts = [prose(200) + "ij"[i % 2] + line + (more if i < 2 else "") + "kl"[i % 2] + prose(200) for i in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.join(repeated_spans(docs), "doc_id").select("doc_id", cut_text(F.col("text"), F.col("spans")).alias("cut")).collect()
    changed = {own: kept for own, kept, removed, _ in plain_cuts(list(enumerate(texts))) if removed}
    assert {row["doc_id"]: bytes(row["cut"]["kept"]) for row in found} == changed and len(changed) >= 2


def test_long_stretches_of_one_character(spark):
    texts = ["a" + " " * 3_000_000 + "b", "ab" * 500_000 + "c", "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {row["doc_id"]: row["spans"] for row in repeated_spans(docs).collect()}
    assert max(map(len, spans.values())) < 100
    found = docs.join(repeated_spans(docs), "doc_id").select("doc_id", cut_text(F.col("text"), F.col("spans")).alias("cut")).collect()
    assert {row["doc_id"]: bytes(row["cut"]["kept"]) for row in found} == {0: b"ab", 1: b"c"}
