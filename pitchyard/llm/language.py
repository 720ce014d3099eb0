"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchyard.llm.tables import read_table, sample_per_class
from pitchyard.llm.text_features import buckets, code_points, hashed_grams, text_slices

BITS = 16
GRAM_SIZES = (1, 2, 3)
#: Texts of each language that the model learns from, at most about.
SAMPLE_PER_LANGUAGE = 2000
UNKNOWN = "und"


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the places and buckets of all n-grams, and with them the offsets of the texts."""
    points, ends = code_points(data, offsets)
    for size in GRAM_SIZES:
        places, hashes = hashed_grams(points, ends, size)
        yield np.searchsorted(places, ends), buckets(hashes, BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the log probability of every bucket in each of them."""

    languages: list[str]
    log_shares: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each text, and its probability among all."""
        scores = np.zeros((len(texts), len(self.languages)))
        first = 0
        for data, offsets in text_slices(texts):
            rows = slice(first, first + len(offsets) - 1)
            for edges, grams in gram_buckets(data, offsets):
                total = np.zeros(len(grams) + 1)
                for language, shares in enumerate(self.log_shares):
                    np.cumsum(shares[grams], out=total[1:])
                    scores[rows, language] += total[edges[1:]] - total[edges[:-1]]
            first = rows.stop
        shares = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores.argmax(axis=1), shares.max(axis=1) / shares.sum(axis=1)


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> LanguageModel:
    """Learn from about ``SAMPLE_PER_LANGUAGE`` texts of each language; all languages are equally likely beforehand.

    Rows without id, text or language teach nothing.  Without any others the
    model knows no language.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(0)
            for language in languages.unique().to_pylist():
                own = batch.column(1).filter(pa.compute.equal(languages, language))
                total = counts.setdefault(language, np.zeros(1 << BITS))
                for data, offsets in text_slices(own):
                    for _, grams in gram_buckets(data, offsets):
                        total += np.bincount(grams, minlength=1 << BITS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(list(counts.values()), pa.list_(pa.float64()))], names=["language", "counts"]
        )

    known = labelled.where(F.col(text_col).isNotNull())
    chosen = sample_per_class(known.select(id_col, language_col), id_col, language_col, SAMPLE_PER_LANGUAGE).select(id_col).distinct()
    texts = known.join(chosen, id_col, "left_semi").select(language_col, text_col).repartition(8)
    parts = texts.mapInArrow(counted, "language string, counts array<double>").collect()
    counts: dict[str, np.ndarray] = {}
    for language, part in parts:
        counts[language] = counts.get(language, 0) + np.array(part)
    languages = sorted(counts)
    smoothed = np.array([counts[language] for language in languages]).reshape(-1, 1 << BITS) + 0.5
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=1, keepdims=True)))


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """A struct of ``language`` and ``score`` (0 to 1) for ``text``.

    Texts that are null or have no letter get ``und`` and 0, as do all texts
    if the model knows no language.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown

    @F.arrow_udf("struct<language:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, score = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(score)], names=["language", "score"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document of ``folder`` from its text alone.

    A third of the documents, chosen by a checksum of their ids, is held out
    from learning.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_language_model(docs.where(~held_out))
    judged = docs.select("doc_id", held_out.alias("held_out"), predicted_language(model, F.col("text")).alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))
