"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``max_bits`` of their 64 bits are linked.
Every differing bit spoils at most one of a fingerprint's eight bytes, so two
linked fingerprints share at least ``8 - max_bits`` bytes at equal positions.
The search follows from that count:

* an inverted index lists fingerprints under the byte values at several
  positions together; enough combinations of positions are indexed that every
  linked pair meets under at least one of them;
* pairs that meet have their shared positional bytes tallied, and those that
  reach the guaranteed minimum are verified on the bit distance;
* a list that is too long for pairs is handled exactly without any: two
  fingerprints are within two bits just when flipping at most one bit of each
  can give the same value, so its members are linked through those values.

Only distinct fingerprints are indexed, so copies of a document cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.storage import stored, text_of

#: Lists up to this length are compared pair by pair, which makes at most half as many pairs per entry.
PAIRED_LIST = 32
#: Shingle hashes counted at once, which bounds the memory a very long text needs.
BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer words than a shingle is one shingle; one without words
    has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), 42) for s in shingles), np.dtype("<u8"))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        part = hashes[start:start + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and the fingerprint as a signed long, one row per input row."""
    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            codes = np.fromiter((fingerprint(t, shingle_words) for t in batch), np.uint64, len(batch))
            yield pd.Series(codes.view(np.int64))

    text = text_of(text_col)
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       simhash(text).alias("fp"))


def indexed_positions(max_bits: int) -> list[int]:
    """Bit masks of the byte combinations to index.

    The eight bytes form ``max_bits + 2`` runs.  ``max_bits`` spoiled bytes leave
    at least two runs whole, so indexing every pair of runs finds every linked pair.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    runs = [sum(0xFF << (8 * int(b)) for b in run) for run in np.array_split(np.arange(8), max_bits + 2)]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(runs, 2)]


def shared_bytes(a: Column, b: Column) -> Column:
    """How many of the eight byte positions hold the same value in both fingerprints."""
    differing = a.bitwiseXOR(b)
    same = [F.when(F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(0xFF)) == 0, 1).otherwise(0)
            for i in range(8)]
    return sum(same[1:], same[0])


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``(a, b)`` that connect exactly the fingerprints within ``max_bits`` bits of each other."""
    masks = F.array(*[F.lit(m) for m in indexed_positions(max_bits)])
    index = (distinct.select("fp", F.posexplode(masks).alias("positions", "mask"))
             .select("fp", "positions", "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("bytes")))
    lengths = index.groupBy("positions", "bytes").agg(F.count("*").alias("length")).filter("length > 1")
    # The hash key makes the join shuffle both sides, so that a very long list can be split.
    lists = (index.withColumn("entry", F.xxhash64("positions", "bytes"))
             .join(lengths.withColumn("entry", F.xxhash64("positions", "bytes")), ["entry", "positions", "bytes"]))
    lists = stored(lists.drop("entry"), "simhash-index")

    members = (lists.filter(F.col("length") <= PAIRED_LIST).groupBy("positions", "bytes")
               .agg(F.sort_array(F.collect_set("fp")).alias("fps")))
    pairs = (members.select("fps", F.posexplode("fps").alias("i", "a"))
             .select("a", F.explode(F.expr("slice(fps, i + 2, size(fps))")).alias("b")))
    near = pairs.filter((shared_bytes(F.col("a"), F.col("b")) >= 8 - max_bits)
                        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))

    # Bits of the shared bytes are equal, so only the others are flipped.
    flips = F.filter(F.array(*[F.lit(int(np.uint64(1 << i).astype(np.int64))) for i in range(64)]),
                     lambda bit: bit.bitwiseAND(F.col("mask")) == 0)
    flipped = F.transform(flips, lambda bit: F.col("fp").bitwiseXOR(bit))
    long_lists = lists.filter(F.col("length") > PAIRED_LIST)
    if max_bits == 2:
        reach = long_lists.select("fp", F.explode(F.array_append(flipped, F.col("fp"))).alias("via")).distinct()
        # One value is within a bit of at most 65 fingerprints.
        meeting = reach.groupBy("via").agg(F.sort_array(F.collect_set("fp")).alias("fps")).filter("size(fps) > 1")
        through = meeting.select(F.col("fps")[0].alias("a"), F.explode("fps").alias("b")).filter("a != b")
    else:
        through = (long_lists.select(F.col("fp").alias("a"), F.explode(flipped).alias("fp"))
                   .join(distinct, "fp").select("a", F.col("fp").alias("b")))
    return near.unionByName(through).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint of every document and the component of linked documents it belongs to.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lowercase hex
    digits), ``component_id`` (the smallest identifier among all documents that
    can be reached over links, the document itself included) and ``text_hash``,
    which tells rows with a repeated identifier apart.  NULL text counts as
    empty; texts without words have fingerprint 0 and link like any other.  NULL
    identifiers are linked but never name a component unless it has no other.
    An empty table gives an empty result; further columns are ignored.
    """
    prints = stored(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(linked_fingerprints(distinct.select("fp"), max_bits))
    named = (distinct.join(roots, F.col("fp") == F.col("node"), "left")
             .withColumn("root", F.coalesce("component", "fp")))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(named.join(smallest, "root").select("fp", "component_id"), "simhash-components")
    return (prints.join(named, "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "text_hash"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The input rows with one document left of each near-duplicate component, with all their columns.

    The document with the smallest identifier stays.  If an identifier is
    repeated within a component, the row with the smallest text hash stays.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    keep = (found.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("doc_id", "component_id").agg(F.min("text_hash").alias("__keep_hash"))
            .select(F.col("doc_id").alias("__keep_id"), "__keep_hash"))
    marked = docs.withColumn("__hash", F.xxhash64(text_of(text_col)))
    same_row = F.col(id_col).eqNullSafe(F.col("__keep_id")) & (F.col("__hash") == F.col("__keep_hash"))
    return marked.join(keep, same_row, "left_semi").dropDuplicates([id_col, "__hash"]).drop("__hash")
