"""Keep well-written texts: simple counts, then a calibrated classifier.

A logistic regression on hashed word and character n-grams, trained on
labelled texts, gives each text a probability of good quality.  A text's
features are the shares of its n-grams, so its length does not matter and its
score is a mean of weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchyard.llm.ordinal import fit_cumulative_link, logistic
from pitchyard.llm.tables import read_table, sample_per_class
from pitchyard.llm.text_features import VISIBLE_BYTES, buckets, code_points, hashed_grams, hashed_words, text_slices

BITS = 15
#: Character n-grams of these sizes, then word n-grams of these.
CHARACTERS, WORDS = (1, 2, 3), (1, 2)
FAMILIES = len(CHARACTERS) + len(WORDS)
#: Texts are kept from this probability of good quality on.
KEPT_FROM = 0.3
#: Labelled texts of each label to learn from, at most about; a quarter of them calibrates.
SAMPLE_PER_LABEL = 2500

_LINE_BYTES = np.arange(256) != ord("\n")
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, back, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[back] > 1


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts that tell running text from lists, symbols and repetition, for every text.

    n_words; word_chars (characters in words); n_symbols (of ``#*$%&|<>``);
    n_dup_lines (lines with a word that equal an earlier line); n_repeat_words
    (words in runs of five that occur more than once in the text).
    """
    parts: dict[str, list[np.ndarray]] = {name: [] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    for data, offsets in text_slices(texts):
        count = len(offsets) - 1

        def per_text(marked: np.ndarray, offsets: np.ndarray = offsets) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(marked)])
            return total[offsets[1:]] - total[offsets[:-1]]

        starts, words = hashed_words(data, offsets, VISIBLE_BYTES, lower=False)
        owner = np.searchsorted(offsets, starts, "right") - 1
        runs = np.flatnonzero(owner[4:] == owner[:-4])
        keys = sum((words[runs + place] * _MIX[place] for place in range(5)), owner[runs].astype(np.uint64) * _MIX[1])
        again = runs[_repeated(keys)]
        change = np.bincount(again, minlength=len(words) + 6) - np.bincount(again + 5, minlength=len(words) + 6)
        covered = np.cumsum(change)[: len(words)] > 0
        visible = VISIBLE_BYTES[data]
        begins, lines = hashed_words(data, offsets, _LINE_BYTES, lower=False)
        seen = np.concatenate([[0], np.cumsum(visible)])
        worded = np.diff(seen[np.append(begins, len(data))]) > 0
        writer = np.searchsorted(offsets, begins[worded], "right") - 1
        _, first = np.unique(lines[worded] + writer.astype(np.uint64) * _MIX[1], return_index=True)
        parts["n_words"].append(np.bincount(owner, minlength=count))
        parts["word_chars"].append(per_text(visible & ((data & 0xC0) != 0x80)))
        parts["n_symbols"].append(per_text(_SYMBOLS[data]))
        parts["n_dup_lines"].append(np.bincount(writer, minlength=count) - np.bincount(writer[first], minlength=count))
        parts["n_repeat_words"].append(np.bincount(owner[covered], minlength=count))
    return {name: np.concatenate(found).astype(np.int64) if found else np.empty(0, np.int64) for name, found in parts.items()}


def gram_families(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every family of n-grams, the edges of the texts among its grams, and the grams' buckets."""
    points, ends = code_points(data, offsets, lower=False)
    for size in CHARACTERS:
        places, hashes = hashed_grams(points, ends, size)
        yield np.searchsorted(places, ends), buckets(hashes, BITS)
    starts, words = hashed_words(data, offsets, VISIBLE_BYTES)
    edges = np.searchsorted(starts, offsets)
    for size in WORDS:
        owner = np.searchsorted(edges, np.arange(len(words)), "right") - 1
        runs = np.flatnonzero(owner[size - 1 :] == owner[: len(owner) - size + 1])
        hashes = sum((words[runs + place] * _MIX[place] for place in range(size)), np.zeros(len(runs), dtype=np.uint64))
        yield np.searchsorted(runs, edges), buckets(hashes, BITS)


@dataclass(frozen=True)
class QualityModel:
    """A weight for every bucket of every family, and the calibrated scale of their sum."""

    weights: np.ndarray
    slope: float
    intercept: float

    def levels(self, texts: pa.Array) -> np.ndarray:
        """Sum over the families of the mean weight of a text's grams."""
        found = []
        for data, offsets in text_slices(texts):
            level = np.zeros(len(offsets) - 1)
            for weights, (edges, grams) in zip(self.weights, gram_families(data, offsets), strict=True):
                total = np.concatenate([[0], np.cumsum(weights[grams])])
                level += (total[edges[1:]] - total[edges[:-1]]) / np.maximum(np.diff(edges), 1)
            found.append(level)
        return np.concatenate(found) if found else np.empty(0)

    def probability(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is of good quality."""
        return logistic(self.slope * self.levels(texts) + self.intercept)


def fit_quality(texts: pa.Array, good: np.ndarray, bad_per_good: float) -> QualityModel:
    """Train on three quarters of the texts and calibrate on the rest.

    ``bad_per_good`` is the ratio among the texts to judge, which the sample
    need not have.  Without both kinds of texts the model calls all good.
    """
    if len(good) < 8 or good.all() or not good.any():
        return QualityModel(np.zeros((FAMILIES, 1 << BITS)), 0.0, 40.0)
    training = np.arange(len(good)) % 4 > 0
    rows, columns, values, first = [], [], [], 0
    for data, offsets in text_slices(texts.filter(pa.array(training))):
        for family, (edges, grams) in enumerate(gram_families(data, offsets)):
            lengths = np.diff(edges)
            owner = np.repeat(np.arange(len(lengths)), lengths)
            keys, counts = np.unique(owner << BITS | grams, return_counts=True)
            rows.append((keys >> BITS) + first)
            columns.append((keys & (1 << BITS) - 1) + (family << BITS))
            values.append(counts / lengths[keys >> BITS])
        first += len(offsets) - 1
    grades = good[training].astype(np.int64)
    found, _ = fit_cumulative_link(
        grades, 2, np.concatenate(rows), np.concatenate(columns), FAMILIES << BITS, 0.003, 150, np.concatenate(values)
    )
    model = QualityModel(found.reshape(FAMILIES, -1), 1.0, 0.0)
    slope, intercept = _calibrated(model.levels(texts.filter(pa.array(~training))), good[~training])
    intercept -= np.log(bad_per_good * good.sum() / (~good).sum())
    return QualityModel(model.weights, slope, intercept)


def _calibrated(levels: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn held-out levels into probabilities, by Newton steps.

    Targets are drawn in from 0 and 1 by the size of the sample, so that
    levels that part the labels perfectly still give finite values.
    """
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs, found = np.column_stack([levels, np.ones(len(levels))]), np.array([1.0, 0.0])
    for _ in range(50):
        share = logistic(inputs @ found)
        curve = (inputs * (share * (1 - share))[:, None]).T @ inputs + 1e-6 * np.eye(2)
        change = np.linalg.solve(curve, inputs.T @ (target - share))
        found += change / max(1, np.abs(change).max())
    return float(found[0]), float(found[1])


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on the labelled ones (``labels``: doc_id, quality) among ``docs`` (doc_id, text).

    Labels that are null and texts that are null teach nothing.
    """
    labels = labels.select("doc_id", F.col("quality").cast("boolean").alias("good")).where("good is not null")
    good, total = labels.agg(F.count_if("good"), F.count("*")).first()
    chosen = sample_per_class(labels, "doc_id", "good", SAMPLE_PER_LABEL)
    sample = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").select("text", "good").toArrow()
    truth = np.array(sample.column("good").to_pylist(), dtype=bool)
    return fit_quality(sample.column("text").combine_chunks(), truth, max(total - good, 1) / max(good, 1))


def quality_of(model: QualityModel, text: Column) -> Column:
    """A struct of the counts of ``text_counts`` and the ``probability`` of good quality; a null text is empty."""

    @F.arrow_udf("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,probability:double>")
    def judge(texts: pa.Array) -> pa.Array:
        found = text_counts(texts) | {"probability": model.probability(texts)}
        return pa.StructArray.from_arrays([pa.array(values) for values in found.values()], names=list(found))

    return judge(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the quality of every document of ``folder``.

    Texts of under ten words, or with over a fifth of their words in repeated
    runs, fail at once; all others are kept if their probability of good
    quality reaches ``KEPT_FROM``.
    """
    docs = read_table(spark, folder, "documents")
    model = train_quality(docs, read_table(spark, folder, "labels"))
    counts = docs.select("doc_id", quality_of(model, F.col("text")).alias("found")).select("doc_id", "found.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = counts.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("probability") >= KEPT_FROM))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")
