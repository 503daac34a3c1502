"""From raw documents to packed training windows.

Each stage takes what the stage before it kept.  A stage's result is written as
Parquet before the next one reads it, so a lost executor repeats one stage's
tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm import exact_dedup, mixing, packing, queries, simhash, toxicity
from churnlens.llm.storage import read_corpus, stored


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity grammar, learned from the stored labels, does not reject."""
    labels = read_corpus(spark, folder, "labels").filter(~queries.held_out())
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def in_mixed_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with their places in an order in which sources alternate in their target weights."""
    return mixing.with_schedule(docs)


def in_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces in training windows, numbered in the mixed order."""
    return packing.packed_windows(mixing.in_order(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_dedup", without_near_copies),
    ("mixing", in_mixed_order),
    ("packing", in_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return STAGES[-1][1](spark, docs, folder)
