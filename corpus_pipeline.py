"""From raw documents to training sequences.

Toxic documents go, one document of each near-duplicate group stays,
documents that hold benchmark passages go, secrets are blanked, and what is
left is packed into sequences.  Each stage works on all that the one before
kept, which is written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchyard.llm.decontamination import drop_contaminated
from pitchyard.llm.near_duplicates import drop_near_duplicates
from pitchyard.llm.packing import pack_documents
from pitchyard.llm.secrets import redact_secrets
from pitchyard.llm.tables import read_table, written
from pitchyard.llm.toxicity import reject_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the severity model, trained on the folder's labels, does not reject."""
    return reject_toxic(docs, read_table(spark, folder, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no item of the folder's benchmark table."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep all documents, with their secrets blanked."""
    return redact_secrets(docs)


def as_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", as_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; the result is the packing of what is kept."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
