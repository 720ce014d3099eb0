"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

A word with a terminator behind it is written in all its rotations.  Rotated
to begin right behind an edited letter, two words that differ only there share
everything before it, so the sorted rotations hold all neighbours of a word
side by side:

* ``colour`` and ``coleur`` share ``ur$col``, each without its own letter;
* ``colour`` without its ``u`` gives ``r$colo``, which is ``color`` rotated as a whole.

Where a letter is doubled, only the first of the equal letters counts as the
deleted one, so that each pair of words meets exactly once.  A group has at most
one word for each letter there is, however large the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchyard.llm.tables import written
from pitchyard.llm.terms import matched_runs

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
OTHERS = re.compile("[^A-Za-zÀ-ÿ]")
SHORTEST_WORD, FEWEST_USES = 5, 3
#: A variant's main form is used at least this many times as often.
DOMINANCE = 2
TERMINATOR = "\0"
#: Different words that a task counts before it hands its counts on.
COUNTED_AT_ONCE = 1 << 19
#: Characters of a rotation that are kept; longer ones get hashes of both their parts behind these.
ROTATION = 48
_BASE, _PRIME = 0x1F3D5B79A2C4E687, (1 << 61) - 1


def word_uses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Words of at least ``SHORTEST_WORD`` letters, ASCII in lower case, and how often all texts use them (``word``, ``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            long = [(word, n) for word, n in uses.items() if len(word) >= SHORTEST_WORD]
            uses.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                lowered = (text.as_py() or b"").lower().decode("utf-8", "replace")
                for words in matched_runs(LETTERS, OTHERS, lowered):
                    uses.update(words)
                    if len(uses) > COUNTED_AT_ONCE:
                        yield counted()
        yield counted()

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(word: str) -> Iterator[tuple[str, bool, bool]]:
    """Every rotation of ``word`` (key, whole, first): whole, and without the letter it ends in.

    ``first`` is true for whole rotations and where the letter before the left out
    one is another.
    """
    size = len(word)
    if size > ROTATION:
        heads = list(accumulate(map(ord, word), lambda done, letter: (done * _BASE + letter) % _PRIME, initial=1))
        tails = list(accumulate(map(ord, reversed(word)), lambda done, letter: (done * _BASE + letter) % _PRIME, initial=1))[::-1]

    def key(end: int, begin: int) -> str:
        letters = end + size - begin
        if letters <= ROTATION:
            return word[begin:] + TERMINATOR + word[:end]
        kept = (word[begin : begin + ROTATION] + TERMINATOR + word[: min(end, ROTATION)])[:ROTATION]
        return f"{kept}{TERMINATOR}{heads[end]:x}.{tails[begin]:x}.{letters}"

    for place in range(size):
        yield key(place, place), True, True
        yield key(place, place + 1), False, place == 0 or word[place - 1] != word[place]
    yield key(size, size), True, True


def _rotated(words: DataFrame) -> DataFrame:
    """``key``, ``whole``, ``first`` and the word's ``id`` for all rotations of ``words`` (id, word)."""

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[str, bool, bool, int]] = []

        def batch_of(rows: list[tuple[str, bool, bool, int]]) -> pa.RecordBatch:
            keys, whole, first, ids = zip(*rows, strict=True) if rows else ((), (), (), ())
            columns = [pa.array(keys, pa.string()), pa.array(whole, pa.bool_()), pa.array(first, pa.bool_()), pa.array(ids, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["key", "whole", "first", "id"])

        for batch in batches:
            for own, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for rotation in rotations(word):
                    rows.append((*rotation, own))
                    if len(rows) == 1 << 15:
                        yield batch_of(rows)
                        rows = []
        yield batch_of(rows)

    return words.select("id", "word").mapInArrow(rotate, "key string, whole boolean, first boolean, id long")


def _neighbours(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best``, the lowest id among the neighbours, of all words that have any."""
    ordered = Window.partitionBy("key").orderBy("whole", "id")
    group = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lacking = F.when(~F.col("whole"), F.col("id"))
    deleted = F.when(~F.col("whole") & F.col("first"), F.col("id"))
    scanned = _rotated(words).select(
        "id",
        "whole",
        "first",
        F.count(lacking).over(group).alias("n_lacking"),
        F.count(deleted).over(group).alias("n_deleted"),
        F.min(lacking).over(group).alias("lowest"),
        F.lead(lacking).over(ordered).alias("second"),  # read by the lowest only
        F.min(deleted).over(group).alias("lowest_deleted"),
        F.min(F.when(F.col("whole"), F.col("id"))).over(group).alias("shorter"),
    )
    other = F.when(F.col("id") == F.col("lowest"), F.col("second")).otherwise(F.col("lowest"))
    shorter = F.when(F.col("first"), F.col("shorter"))
    found = scanned.select(
        "id",
        F.when(F.col("whole"), F.col("n_deleted")).otherwise(F.col("n_lacking") - 1 + shorter.isNotNull().cast("long")).alias("n_near"),
        F.when(F.col("whole"), F.col("lowest_deleted")).otherwise(F.least(other, shorter)).alias("best"),
    )
    return found.where("n_near > 0").groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _followed(forms: DataFrame) -> DataFrame:
    """The last of the forms (``root``) that each ``id`` of ``forms`` (id, root) leads to.

    Every turn doubles the distance that is looked ahead.
    """
    while True:
        ahead = forms.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if forms.join(ahead, "root", "left_semi").isEmpty():
            return forms
        forms = written(forms.join(ahead, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return the words that texts use ``FEWEST_USES`` times or more, each with its main form.

    ``n`` is how often ``word`` is used and ``n_near`` how many other words are
    one letter away.  ``form`` is the most used of these (the first in
    code-point order among equals) if it is used ``DOMINANCE`` times as often as
    the word, ``form_n`` its uses, and ``root`` the last form reached from form
    to form.  Null and empty texts have no words; repeated rows count again; other
    columns are ignored; an empty table gives no words.
    """
    used = written(word_uses(docs, text_col).where(F.col("n") >= FEWEST_USES), "word-uses")
    # ids rise from the most used word on, so the best of some words is the one with the lowest id
    words = written(used.orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()), "words")
    near = written(_neighbours(words), "neighbours")
    form = words.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    judged = written(
        words.join(near, "id", "left")
        .join(form, "best", "left")
        .withColumn("dominated", F.coalesce(F.col("form_n") >= DOMINANCE * F.col("n"), F.lit(False))),
        "judged-words",
    )
    roots = _followed(judged.where("dominated").select("id", F.col("best").alias("root")))
    names = words.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    return judged.join(roots.join(names, "root").select("id", "root_word"), "id", "left").select(
        "word",
        F.when(F.col("dominated"), F.col("form")).alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("dominated"), F.col("form_n")).alias("form_n"),
    )
