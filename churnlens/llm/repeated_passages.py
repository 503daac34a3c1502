"""Remove byte passages that occur more than once in a corpus, by suffix sorting.

A passage of ``length`` bytes is repeated when it also starts anywhere else.
Sorting every suffix of a corpus would move many times its size, so the suffixes
are first dealt out by content: each starting position belongs to the
smallest-hash substring near it (its anchor), and equal passages have equal
anchors at equal distances.  Positions next to each other mostly share an anchor;
together they are a run, and the bytes that their passages cover are its context.

* A run whose context occurs again is repeated as a whole.
* Where one anchor has several different contexts, one copy of each is fetched,
  and their suffixes are sorted with the difference-cover algorithm: sampled
  triples are sorted and named, the names are sorted recursively, the remaining
  suffixes are merged in, and neighbours with ``length`` equal bytes are repeats.
* An anchor with very many different contexts is not sorted in one task; its
  passages are counted by their digests instead, which shuffles freely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.storage import stored, text_of

#: Bytes of an anchor.
ANCHOR = 64
#: Texts are scanned in pieces of this many bytes.
PIECE = 1 << 19
#: Different contexts of one anchor that are sorted together; beyond it, digests are counted.
SORTED_CONTEXTS = 10_000
#: Contexts that one task sorts, about.
BUCKET_CONTEXTS = 4_000

BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2⁶⁴."""
    return np.cumprod(np.array([1] + [base] * PIECE, np.uint64), dtype=np.uint64)


POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A mixed polynomial hash of the ``ANCHOR`` bytes at each position."""
    n = len(data) - ANCHOR + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * POWERS[:len(data)], out=sums[1:])
    hashes = (sums[ANCHOR:] - sums[:n]) * INVERSES[:n]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def runs_of(data: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """``(anchor hash, first start, last start)`` for the runs of all passages in ``data``."""
    reach = length - ANCHOR + 1
    step = PIECE - length + 1
    for base in range(0, len(data) - length + 1, step):
        part = np.frombuffer(data, np.uint8, min(PIECE, len(data) - base), base)
        hashes, starts = anchor_hashes(part), len(part) - length + 1
        # The position in the low bits makes the smallest value also tell where it lies, leftmost first.
        low = np.uint64((1 << 20) - 1)
        keys = np.full(-(-len(hashes) // reach) * reach + reach, ~np.uint64(0))
        keys[:len(hashes)] = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        blocks = keys.reshape(-1, reach)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(blocks, axis=1).ravel()
        anchors = (np.minimum(ahead[:starts], behind[reach - 1:reach - 1 + starts]) & low).astype(np.int64)
        first = np.concatenate([[0], np.nonzero(np.diff(anchors))[0] + 1])
        last = np.concatenate([first[1:] - 1, [starts - 1]])
        yield from zip(hashes[anchors[first]].view(np.int64).tolist(), (first + base).tolist(), (last + base).tolist())


def ordered_names(*columns: np.ndarray) -> np.ndarray:
    """One number per row, ordered like the rows' tuples."""
    names = columns[0]
    for column in columns[1:]:
        width = int(column.max()).bit_length()
        if int(names.max()).bit_length() + width > 62:
            names = np.unique(names, return_inverse=True)[1]
        names = (names << width) | column
    return names


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starting positions of all suffixes of ``text``, positive integers, in sorted order.

    The difference cover of 3 is {1, 2}: suffixes at those places modulo 3 are
    sorted through the names of their first three symbols, recursively; one step
    from any other suffix leads to a sorted one, which orders the rest and the merge.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    x = np.concatenate([text.astype(np.int64), np.zeros(3, np.int64)])
    ones, twos, zeros = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sampled = np.concatenate([ones, twos])
    found, names = np.unique(ordered_names(x[sampled], x[sampled + 1], x[sampled + 2]), return_inverse=True)
    by_rank = np.argsort(names) if len(found) == len(sampled) else suffix_order(names + 1)
    rank = np.zeros(n + 3, np.int64)
    rank[sampled[by_rank]] = np.arange(1, len(sampled) + 1)

    zeros = zeros[np.argsort(ordered_names(x[zeros], rank[zeros + 1]), kind="stable")]
    ordered = sampled[by_rank]
    ordered = ordered[ordered < n]
    before = np.zeros(len(zeros), np.int64)
    for place, steps in ((1, 1), (2, 2)):
        others = ordered[ordered % 3 == place]
        both = np.concatenate([others, zeros])
        keys = ordered_names(*[x[both + s] for s in range(steps)], rank[both + steps])
        before += np.searchsorted(keys[:len(others)], keys[len(others):])
    merged, own = np.empty(n, np.int64), np.zeros(n, bool)
    places = np.arange(len(zeros)) + before
    own[places] = True
    merged[places], merged[~own] = zeros, ordered
    return merged


def repeated_starts(contexts: list[bytes], length: int) -> list[np.ndarray]:
    """For each context, which of its passages of ``length`` bytes start anywhere else in the contexts."""
    ends = np.cumsum([len(c) + 1 for c in contexts])
    symbols = np.zeros(ends[-1] + 8, np.uint16)
    for end, context in zip(ends, contexts):
        symbols[end - 1 - len(context):end - 1] = np.frombuffer(context, np.uint8) + np.uint16(2)
    symbols[ends - 1] = 1
    valid = np.zeros(ends[-1], bool)
    for end, context in zip(ends, contexts):
        valid[end - 1 - len(context):end - length] = True
    order = suffix_order(symbols[:-8])
    order = order[valid[order]]
    words = np.lib.stride_tricks.sliding_window_view((symbols - 2).astype(np.uint8), 8)
    words = np.ascontiguousarray(words).view(np.uint64).ravel()
    same = np.arange(len(order) - 1)
    for step in [*range(0, length - 7, 8), length - 8]:
        same = same[words[order[same] + step] == words[order[same + 1] + step]]
    repeated = np.zeros(ends[-1], bool)
    repeated[order[same]] = repeated[order[same + 1]] = True
    return [repeated[end - 1 - len(c):end - length] for end, c in zip(ends, contexts)]


def intervals(marks: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last position of each stretch of true marks."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return zip(edges[::2].tolist(), (edges[1::2] - 1).tolist())


RUN = "doc_id long, text_hash long, anchor long, context long, first long, last long"
FOUND = "anchor long, context long, low long, high long"


def _all_runs(texts: DataFrame, length: int) -> DataFrame:
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []

        def frame() -> pd.DataFrame:
            made = pd.DataFrame(rows, columns=[c.split()[0] for c in RUN.split(", ")]).astype({"doc_id": "Int64"})
            rows.clear()
            return made

        for batch in batches:
            for doc_id, text_hash, text in zip(batch["doc_id"].astype("Int64"), batch["text_hash"], batch["text"]):
                data = text.encode("utf-8", "replace")
                for anchor, first, last in runs_of(data, length):
                    context = xxhash.xxh3_64_intdigest(data[first:last + length]) - (1 << 63)
                    rows.append((doc_id, text_hash, anchor, context, first, last))
                    if len(rows) >= 50_000:
                        yield frame()
        if rows:
            yield frame()
    return texts.mapInPandas(scan, RUN)


def _fetch(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of one copy of each wanted context."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, runs in zip(batch["text"], batch["runs"]):
                data = text.encode("utf-8", "replace")
                yield pd.DataFrame([(r["anchor"], r["context"], r["variants"], data[r["first"]:r["last"] + length]) for r in runs],
                                   columns=["anchor", "context", "variants", "bytes"])

    by_text = (wanted.groupBy("doc_id", "text_hash")
               .agg(F.collect_list(F.struct("anchor", "context", "variants", "first", "last")).alias("runs")))
    return texts.join(
        by_text.withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_hash"}),
        F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash"))
    ).select("text", "runs").mapInPandas(cut, "anchor long, context long, variants long, bytes binary")


def _sorted_repeats(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated stretches found by sorting the suffixes of contexts that can share passages."""
    def sort(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.drop_duplicates(["anchor", "context"])
        marks = repeated_starts(list(bucket["bytes"]), length)
        return pd.DataFrame([(a, c, low, high) for a, c, m in zip(bucket["anchor"], bucket["context"], marks)
                             for low, high in intervals(m)], columns=["anchor", "context", "low", "high"])

    buckets = max(1, contexts.count() // BUCKET_CONTEXTS)
    return (contexts.withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets)))
            .groupBy("bucket").applyInPandas(sort, FOUND))


def _counted_repeats(contexts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many contexts for one task, by counting 128-bit digests."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for anchor, context, data in zip(batch["anchor"], batch["context"], batch["bytes"]):
                starts = range(len(data) - length + 1)
                yield pd.DataFrame({"anchor": anchor, "context": context, "low": starts,
                                    "digest": [xxhash.xxh3_128_digest(data[s:s + length]) for s in starts]})

    each = contexts.select("anchor", "context", "bytes").dropDuplicates(["anchor", "context"]).mapInPandas(
        digest, "anchor long, context long, low long, digest binary")
    often = each.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1")
    return each.join(often, "digest").select("anchor", "context", "low", F.col("low").alias("high"))


def _joined(spans: DataFrame) -> DataFrame:
    """``spans`` with those that touch or overlap joined, as far as they start in the same ``PIECE`` of a text.

    A text that repeats a few bytes over and over has a span at almost every position, but few are left of them.
    """
    piece = Window.partitionBy("of_id", "of_hash", "piece").orderBy("low")
    reached = F.max("high").over(piece.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("piece", F.floor(F.col("low") / PIECE)).withColumn("apart", F.coalesce(F.col("low") > reached, F.lit(True)))
    return (apart.withColumn("stretch", F.sum(F.col("apart").cast("int")).over(piece.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("of_id", "of_hash", "piece", "stretch").agg(F.min("low").alias("low"), F.max("high").alias("high")))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """What is left of each document without its repeated passages.

    Every byte is removed that lies in a passage of ``length`` bytes which also
    starts anywhere else, in the same document or another.  Texts are read as
    UTF-8 bytes, passages never span documents, and all are judged on the input.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed stretches), ``kept_sha256`` and ``kept``, the remaining
    bytes.  NULL text counts as empty; rows that repeat an identifier and text
    are occurrences like any other.  An empty table gives an empty result.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    text = text_of(text_col)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    runs = stored(_all_runs(texts, length), "passage-runs")
    contexts = runs.groupBy("anchor", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash", "first", "last")).alias("at"))
    anchors = contexts.groupBy("anchor").agg(F.count("*").alias("variants"), F.sum("copies").alias("runs")).filter("runs > 1")
    shared = stored(contexts.join(anchors, "anchor").select("anchor", "context", "copies", "variants", "at.*"), "passage-contexts")
    whole = shared.filter("copies > 1").select("anchor", "context", F.lit(0).cast("long").alias("low"),
                                               (F.col("last") - F.col("first")).alias("high"))
    fetched = stored(_fetch(texts, shared.filter("variants > 1"), length), "passage-bytes")
    found = (_sorted_repeats(fetched.filter(F.col("variants") <= SORTED_CONTEXTS), length)
             .unionByName(_counted_repeats(fetched.filter(F.col("variants") > SORTED_CONTEXTS), length)))
    repeats = stored(whole.unionByName(found), "passage-repeats")

    spans = _joined(runs.join(repeats, ["anchor", "context"]).select(
        F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"), (F.col("first") + F.col("low")).alias("low"),
        (F.col("first") + F.col("high") + length).alias("high"))).groupBy("of_id", "of_hash").agg(
            F.collect_list(F.struct("low", "high")).alias("spans"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, cuts in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["spans"]):
                data = text.encode("utf-8", "replace")
                edge = np.zeros(len(data) + 1, np.int32)
                for cut in () if cuts is None else cuts:
                    edge[cut["low"]] += 1
                    edge[cut["high"]] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((doc_id, len(data), int(gone.sum()), sum(1 for _ in intervals(gone)),
                             hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]).astype(
                {"doc_id": "Int64"})

    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash"))
    return texts.join(spans, same, "left").select("doc_id", "text", "spans").mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
