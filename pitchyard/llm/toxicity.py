"""Severity of toxic language by cumulative-link ordinal regression.

The model sees which words a text holds, hashed into buckets.  One weight per
bucket is shared by all severity grades; ordered thresholds separate them.  A
text's result is its expected severity: 0 for clean texts up to
``GRADES - 1`` for the worst.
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
from pitchyard.llm.text_features import buckets, hashed_words, text_slices, text_sums

BITS = 18
#: Clean, then three grades of toxic texts.
GRADES = 4
#: Texts whose expected severity reaches this are rejected.
REJECTED_FROM = 0.3
#: Labelled texts of each label that the model is fitted on, at most about.
SAMPLE_PER_LABEL = 3000


@dataclass(frozen=True)
class SeverityModel:
    """Weights of the hashed words that count, and the thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, texts: pa.Array) -> np.ndarray:
        """Expected severity of every text; nulls and texts without a known word have the lowest."""
        found = [self._levels(data, offsets) for data, offsets in text_slices(texts)]
        levels = np.concatenate(found) if found else np.empty(0)
        return logistic(levels[:, None] - self.thresholds).sum(axis=1)

    def _levels(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        places, words = present_words(data, offsets, self.weights != 0)
        return text_sums(self.weights[words], places, offsets)


def present_words(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Place and bucket of each text's different (``wanted``) words, in the order of texts."""
    places, hashes = hashed_words(data, offsets)
    words = buckets(hashes, BITS)
    if wanted is not None:
        places, words = places[wanted[words]], words[wanted[words]]
    owner = np.searchsorted(offsets, places, "right") - 1
    _, first = np.unique(owner << BITS | words, return_index=True)
    first.sort()
    return places[first], words[first]


def severity_grades(toxic: np.ndarray, rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Grade labelled texts: 0 if clean, else 1 to 3 by how many incriminating words they hold.

    A word incriminates if at least nine in ten of the texts with it, and
    five or more, are labelled toxic.  Toxic texts are cut into thirds by
    their number of such words; equal numbers get equal grades.
    """
    texts = np.bincount(words, minlength=1 << BITS)
    bad = np.bincount(words, weights=toxic[rows], minlength=1 << BITS)
    guilty = (bad >= 5) & (bad >= 0.9 * texts)
    amount = np.bincount(rows, weights=guilty[words], minlength=len(toxic))
    cuts = np.quantile(amount[toxic], [1 / 3, 2 / 3]) if toxic.any() else np.zeros(2)
    return np.where(toxic, 1 + (amount > cuts[0]) + (amount > cuts[1]), 0)


def fit_severity(grades: np.ndarray, rows: np.ndarray, words: np.ndarray) -> SeverityModel:
    """Fit a model to texts of known ``grades``; ``rows`` and ``words`` list which text holds which hashed word.

    A first fit with a strong L1 penalty selects the words with real evidence,
    so that the many harmless words of a long text add nothing.  A second fit
    gives these their full weight.  Words can only raise the severity, so a
    short text is not suspicious for the common words it lacks.  Without both clean and toxic texts the
    model calls every text clean.
    """
    weights = np.zeros(1 << BITS)
    if not len(grades) or grades.min() > 0 or grades.max() == 0:
        return SeverityModel(weights, np.full(GRADES - 1, 40.0))
    thresholds, chosen = np.zeros(GRADES - 1), np.flatnonzero(np.bincount(words, minlength=1 << BITS) >= 5)
    for penalty, turns in ((0.02, 400), (0.0001, 1500)):
        place = np.full(1 << BITS, -1)
        place[chosen] = np.arange(len(chosen))
        held = place[words] >= 0
        found, thresholds = fit_cumulative_link(grades, GRADES, rows[held], place[words[held]], len(chosen), penalty, turns, rising=True)
        chosen, found = chosen[found != 0], found[found != 0]
    weights[chosen] = found
    return SeverityModel(weights, thresholds)


def train_severity(labelled: DataFrame, text_col: str, toxic_col: str, clean_per_toxic: float) -> SeverityModel:
    """Fit on all rows of ``labelled``, a sample small enough for one machine.

    The sample may hold a larger share of toxic rows than the texts to judge;
    ``clean_per_toxic`` is the true ratio, which the thresholds are set to.
    Rows without a text teach nothing.
    """

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists: list[np.ndarray] = []
            for data, offsets in text_slices(batch.column(1)):
                places, words = present_words(data, offsets)
                lists += np.split(words.astype(np.int32), np.searchsorted(places, offsets[1:-1]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.int32()))], names=["toxic", "words"])

    texts = labelled.where(F.col(text_col).isNotNull()).select(F.col(toxic_col).alias("toxic"), text_col)
    sample = texts.mapInArrow(words_of, "toxic boolean, words array<int>").toArrow()
    lists = sample.column("words").combine_chunks()
    toxic = np.array(sample.column("toxic").to_pylist(), dtype=bool)
    words = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(toxic)), lengths)
    model = fit_severity(severity_grades(toxic, rows, words), rows, words)
    return SeverityModel(model.weights, model.thresholds + np.log(clean_per_toxic * max(toxic.sum(), 1) / max((~toxic).sum(), 1)))


def model_for(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Train on the labelled ones (``labels``: doc_id, toxic) among ``docs`` (doc_id, text)."""
    labels = labels.select("doc_id", F.col("toxic").cast("boolean").alias("toxic")).where("toxic is not null")
    bad, total = labels.agg(F.count_if("toxic"), F.count("*")).first()
    chosen = sample_per_class(labels, "doc_id", "toxic", SAMPLE_PER_LABEL)
    return train_severity(docs.select("doc_id", "text").join(chosen, "doc_id"), "text", "toxic", max(total - bad, 1) / max(bad, 1))


def expected_severity(model: SeverityModel, text: Column) -> Column:
    """The expected severity of ``text`` as a column."""

    @F.arrow_udf("double")
    def severity(texts: pa.Array) -> pa.Array:
        return pa.array(model.severity(texts))

    return severity(text)


def reject_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` whose expected severity stays below ``REJECTED_FROM``."""
    return docs.where(expected_severity(model_for(docs, labels), F.col("text")) < REJECTED_FROM)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of ``folder``: its expected severity, and whether it is rejected as toxic."""
    docs = read_table(spark, folder, "documents")
    model = model_for(docs, read_table(spark, folder, "labels"))
    judged = docs.select("doc_id", expected_severity(model, F.col("text")).alias("severity"))
    return judged.select("doc_id", "severity", (F.col("severity") >= REJECTED_FROM).alias("toxic"))
