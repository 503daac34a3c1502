"""Exact deduplication of documents by content-defined chunk recipes.

A text is cut into chunks whose borders depend on its content.  Each distinct
chunk is checked once: chunks that share a 64-bit hash are compared byte for
byte, and a hash with more than one content is marked as ambiguous.  A
document's recipe is its ordered list of chunk identifiers, and two texts are
equal exactly when their recipes are.  Long documents are therefore compared
through short lists; their text moves once, chunk by chunk, with repeated
chunks merged before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import text_of

#: A chunk ends after 512 characters at the first line end, sentence end or run of certain characters, which even encoded data
#: have.  These places are some way apart, so that texts shifted against each other soon share borders again.  Only where 4,096
#: characters hold none of them is a chunk cut by length.
CHUNK = r"(?s).{512,4093}?(?:\n|[.!?] |。[一-忿]|[kqwxyzKQW159]{3})|.{1,4096}"


def chunks_of(text: Column) -> Column:
    """The text's content-defined chunks in order; they concatenate to the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def ambiguous_hashes(texts: DataFrame) -> DataFrame:
    """One row with the chunk hashes that stand for more than one content.

    Distinct (hash, chunk) pairs are counted per hash.  With 64-bit hashes the
    expected number of ambiguous ones is n²/2⁶⁵ for n distinct chunks: about 70
    for 100 TB of text, so the list fits in one row.
    """
    contents = (texts.select(F.explode(chunks_of(F.col("text"))).alias("chunk"))
                .select(F.xxhash64("chunk").alias("hash"), "chunk").distinct())
    return (contents.groupBy("hash").agg(F.count("*").alias("contents")).filter("contents > 1")
            .agg(F.collect_list("hash").alias("ambiguous")))


def with_recipes(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``recipe``, its ordered list of verified chunk identifiers.

    The identifier of a chunk is its hash, followed by the chunk's SHA-256
    where the hash alone is ambiguous.
    """
    def identifier(chunk: Column) -> Column:
        code = F.xxhash64(chunk)
        detail = F.when(F.array_contains("ambiguous", code), F.sha2(chunk, 256))
        return F.struct(code.alias("hash"), detail.alias("detail"))

    return (texts.crossJoin(F.broadcast(ambiguous_hashes(texts)))
            .withColumn("recipe", F.transform(chunks_of(F.col("text")), identifier))
            .drop("text", "ambiguous"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents with equal texts and choose the one that stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest
    identifier of the group), ``group_size``, ``kept`` and ``text_sha256``.
    NULL text counts as empty, and all empty texts form one group.  Texts are
    compared as they are, without normalisation.  A NULL identifier stays only
    when its group has no other; rows that repeat an identifier with the same
    text are all marked ``kept``.  An empty table gives an empty result, and
    further columns of the input are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"))
    recipes = with_recipes(texts.withColumn("text_sha256", F.sha2("text", 256)))
    groups = (recipes.groupBy("recipe")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    # The short key differs from the grouping key, so that both sides are shuffled for the join and
    # adaptive execution can split the partition that holds a very large group.
    recipes, groups = (side.withColumn("recipe_key", F.xxhash64("recipe")) for side in (recipes, groups))
    return (recipes.join(groups, ["recipe_key", "recipe"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows without exact copies, with all their columns.

    Of rows with equal text the one with the largest identifier stays; a row
    that repeats both identifier and text stays once.
    """
    keep = (exact_duplicates(docs, id_col, text_col).filter("kept")
            .select(F.col("doc_id").alias("__keep_id"), F.col("text_sha256").alias("__keep_sha")).distinct())
    marked = docs.withColumn("__sha", F.sha2(text_of(text_col), 256))
    same_row = F.col(id_col).eqNullSafe(F.col("__keep_id")) & (F.col("__sha") == F.col("__keep_sha"))
    return (marked.join(keep, same_row, "left_semi")
            .dropDuplicates([id_col, "__sha"]).drop("__sha"))
