"""Corpus jobs over a folder of stored tables; each returns its whole result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (exact_dedup, language_id, license_scan, line_quality, main_text, mixing, packing,
                           repeated_passages, simhash, toxicity, vector_search)
from churnlens.llm.storage import read_corpus


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is set aside from learning: one in five, by its identifier's CRC-32."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the identifier that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_corpus(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    docs, labels = read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out()))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def training_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training windows of up to 2,048 tokens."""
    return packing.packed_windows(read_corpus(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_corpus(spark, folder, "documents")).drop("text_hash")


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in an order that interleaves the sources in flattened weights."""
    return mixing.mixing_order(read_corpus(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.license_notices(read_corpus(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_corpus(spark, folder, "pages")
    found = main_text.with_main_text(pages.select("page_id", "url", "html"), main_text.fit_main_text(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = read_corpus(spark, folder, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of 400 bytes that occur again, and a digest of the rest."""
    return repeated_passages.without_repeats(read_corpus(spark, folder, "documents"), length=400).drop("kept")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "lang")
    network = language_id.fit_language_id(docs.filter(~held_out()))
    return language_id.with_language(docs, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents consist of content, learned from the quality labels that are not held out."""
    docs, labels = read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels")
    return line_quality.line_quality(docs, line_quality.fit_line_field(docs, labels.filter(~held_out())))
