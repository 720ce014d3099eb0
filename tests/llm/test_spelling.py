"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from pitchyard.llm import spelling
from pitchyard.llm.spelling import rotations, spelling_variants
from pitchyard.llm.terms import matched_runs


def one_edit(a, b):
    """Exactly one letter replaced, inserted or deleted."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(texts):
    uses = Counter()
    for text in texts:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        uses.update(w for w in re.findall("[a-zÀ-ÿ]+", lowered) if len(w) >= 5)
    uses = {w: n for w, n in uses.items() if n >= 3}
    forms, rows = {}, set()
    near = {w: [v for v in uses if one_edit(w, v)] for w in uses}
    for word, others in near.items():
        best = min(others, key=lambda v: (-uses[v], v), default=None)
        forms[word] = best if best and uses[best] >= 2 * uses[word] else None
    for word in uses:
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, uses[word], len(near[word]), uses.get(forms[word])))
    return rows


def test_variants_equal_all_pairs(spark):
    numbers = random.Random(5)
    stems = ["colour", "étoile", "aabbaab", "nnnnnn", "letters", "l" * 60, "ab" * 40]
    texts = [None, "", "  ", "one two", "12345 67890", "Colour COLOUR colour" * 2, "x" * 5000, "x" * 5000, "x" * 4999 + "! " + "x" * 5000]
    for _ in range(400):
        word = numbers.choice(stems)
        for _ in range(numbers.choice((0, 0, 1, 1, 2))):
            at = numbers.randrange(len(word))
            word = word[:at] + numbers.choice(["", "a", "b", "n", "l", word[at] + "a", word[at] * 2]) + word[at + 1 :]
        texts.append(" ".join([word] * numbers.choice((1, 1, 2, 3, 9, 30))))
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(4)
    rows = [tuple(r) for r in spelling_variants(docs).collect()]
    expected = plain_variants(texts)
    assert len(rows) == len(expected) > 50 and set(rows) == expected
    assert any(form and root != form for _, form, root, *_ in expected)


def test_long_and_short_words_meet_where_rotations_are_abbreviated():
    word = "abcdefgh" * 6  # as long as a rotation that is kept whole
    for other in (word + "x", "x" + word, word[:9] + "x" + word[9:]):
        keys = [{key for key, whole, first in rotations(w) if whole is (w == word) and first} for w in (word, other)]
        assert len(keys[0] & keys[1]) == 1


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_counts_are_handed_on_in_parts(spark, monkeypatch):
    texts = [f"{'abcde'[i % 5] * 5} {'fghij'[i % 5] * 6}" for i in range(60)]
    monkeypatch.setattr(spelling, "COUNTED_AT_ONCE", 2)
    rows = {tuple(r) for r in spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert rows == plain_variants(texts)


def test_runs_are_never_cut():
    text = "ab" * 30 + " c" * 50 + "d" * 99
    for size in (1, 7, 1000):
        assert [run for runs in matched_runs(re.compile("[a-z]+"), re.compile("[^a-z]"), text, size) for run in runs] == re.findall("[a-z]+", text)
