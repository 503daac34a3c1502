"""The tree of all prefixes that conversations share, for training or serving each shared part once.

A node is a distinct sequence of first turns.  The tree is peeled from its deepest level:
nodes that survive from below are merged with the conversations that end at this depth,
their figures are added up, and the last turn is stripped, which leads to the next depth.
Where no two different sequences meet, turns are stripped at one go, so the number of
rounds follows the depths at which conversations part, not the length of the longest one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored, text_of

WORD = r"[^\x20\x09-\x0D]+"
#: Parents with more than this share of all links are broadcast; there are 1,000 at most.
BUSY_SHARE = 0.001


class PrefixTree(NamedTuple):
    """``nodes``, one row each, and ``ends``, the ``node`` at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def marked_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """``conv_id`` and ``turns``, a digest and the number of words of each turn in order.

    Turns without a number come first, NULL role and text are empty, and turns that share a
    number are ordered by role and digest.  Texts stay where they are read; only digests move.
    """
    role, text = text_of(role_col), text_of(text_col)
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    each = turns.select(F.col(conv_col).alias("conv_id"), F.struct(
        F.col(turn_col).alias("turn"), role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("t"))
    return each.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.transform("t", lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns"))


def _path() -> Column:
    """For each turn, the key of the sequence that it ends, and its words."""
    step = "struct<key:binary,words:int>"

    def extended(path: Column, turn: Column) -> Column:
        before = F.coalesce(F.try_element_at(path, F.lit(-1))["key"], F.lit(b""))
        key = F.unhex(F.sha2(F.concat(before, turn["digest"]), 256))
        return F.concat(path, F.array(F.struct(key.alias("key"), turn["words"].cast("int").alias("words"))).cast(f"array<{step}>"))
    return F.aggregate("turns", F.array().cast(f"array<{step}>"), extended)


def _key(path: str = "path") -> Column:
    """The key of a whole path; the root's is empty."""
    return F.coalesce(F.try_element_at(F.col(path), F.lit(-1))["key"], F.lit(b""))


def _meeting_depths(ended: DataFrame) -> list[int]:
    """The depths of all nodes at which sequences part or one ends and another goes on; 0 is always one."""
    steps = ended.select(F.posexplode(F.concat(F.array(F.lit(b"")), F.col("path.key"))).alias("depth", "key"), "path").select(
        "depth", "key", F.coalesce(F.get("path", F.col("depth"))["key"], F.lit(b"")).alias("next"))
    met = steps.groupBy("depth", "key").agg(F.min("next").alias("low"), F.max("next").alias("high")).filter("low != high")
    return sorted({0, *(r.depth for r in met.select("depth").distinct().collect())}, reverse=True)


def _saved_from(turn: Column) -> Column:
    """``saved`` with what the node's conversations save in all turns from number ``turn`` on."""
    words = F.aggregate(F.slice("path", turn, F.col("depth") - turn + 1), F.lit(0).cast("long"), lambda total, t: total + t["words"])
    return F.col("saved") + F.when(F.col("convs") > 1, (F.col("convs") - 1) * words).otherwise(0)


def _passed(survivors: DataFrame, depth: int) -> DataFrame:
    """The nodes that ``survivors`` pass when they are stripped to ``depth``; only the topmost leaves its parent open."""
    top = F.col("at") == depth + 1
    return survivors.select("*", F.explode(F.sequence(F.lit(depth + 1), "depth")).alias("at")).select(
        F.get("path", F.col("at") - 1)["key"].alias("node"), "conv_id", F.col("at").alias("depth"),
        F.when(~top, F.col("conv_id")).alias("parent_conv_id"),
        F.when(top, F.coalesce(F.get("path", F.col("at") - 2)["key"], F.lit(b""))).alias("parent"),
        F.col("convs").alias("n_convs"), F.when(F.col("at") == F.col("depth"), F.col("children")).otherwise(1).alias("n_children"),
        F.greatest("leaves", F.lit(1)).alias("n_leaves"), _saved_from(F.col("at")).alias("saved_tokens"))


def _with_parents(passed: DataFrame, parents: DataFrame) -> DataFrame:
    """``passed`` with the parents that were still open."""
    columns = [c for c in passed.columns if c != "parent"]
    links = parents.agg(F.sum("children")).first()[0] or 0
    busy = F.broadcast(parents.filter(F.col("children") > BUSY_SHARE * links).drop("children"))
    calm = parents.filter(F.col("children") <= BUSY_SHARE * links).drop("children")
    found = passed.filter("parent is null").select(columns)
    waiting = passed.filter("parent is not null").drop("parent_conv_id")
    for joined in (waiting.join(busy, "parent"), waiting.join(busy, "parent", "left_anti").join(calm, "parent")):
        found = found.unionByName(joined.select(columns))
    return found


def prefix_tree(conversations: DataFrame) -> PrefixTree:
    """The prefix tree of ``conversations``, as ``marked_turns`` returns them.

    Each node has ``node``, its key; ``conv_id``, the smallest of the conversations that start
    with it; ``depth``, the number of its turns; ``parent_conv_id``; ``n_convs``, how many start
    with it; ``n_children``; ``n_leaves``, the childless nodes in its subtree, itself included; and
    ``saved_tokens``, the words that its subtree saves when each node's last turn is kept once
    instead of once per conversation.  Equal conversations end at the same node, one without
    turns ends at the root, and without any conversation there is no root.  Repeated rows are
    conversations of their own, and a NULL identifier is only named where no other is there.
    """
    whole = stored(conversations.select("conv_id", _path().alias("path")), "prefix-paths")
    none = F.lit(0).cast("long")
    # Equal conversations are merged first, so very many copies of one travel as a single row.
    ended = stored(whole.groupBy(_key().alias("key")).agg(
        F.any_value("path").alias("path"), F.min("conv_id").alias("conv_id"), F.count("*").alias("convs")).select(
        F.size("path").alias("depth"), "path", "conv_id", "convs", none.alias("children"), none.alias("leaves"),
        none.alias("saved")), "prefix-ended")

    survivors, passed, parents = ended.limit(0), [], []
    above = None
    for depth in _meeting_depths(ended):
        new = F.col("depth") > depth if above is None else F.col("depth").between(depth + 1, above - 1)
        survivors = survivors.unionByName(ended.filter(new))
        passed.append(_passed(survivors, depth))
        stripped = survivors.select(
            F.lit(depth).alias("depth"), F.slice("path", 1, depth).alias("path"), "conv_id", "convs", F.lit(1).cast("long").alias("children"),
            F.greatest("leaves", F.lit(1)).alias("leaves"), _saved_from(F.lit(depth + 1)).alias("saved"))
        survivors = stored(stripped.unionByName(ended.filter(F.col("depth") == depth)).groupBy(_key().alias("key")).agg(
            F.any_value("path").alias("path"), F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in ("convs", "children", "leaves", "saved")]).select(
            F.lit(depth).alias("depth"), *ended.columns[1:]), "prefix-survivors")
        parents.append(survivors.select(_key().alias("parent"), F.col("conv_id").alias("parent_conv_id"), "children"))
        above = depth
    root = survivors.select(
        F.lit(b"").alias("node"), "conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), F.col("convs").alias("n_convs"),
        F.col("children").alias("n_children"), F.greatest("leaves", F.lit(1)).alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    nodes = _with_parents(reduce(DataFrame.unionByName, passed), reduce(DataFrame.unionByName, parents)).unionByName(root)
    return PrefixTree(nodes, whole.select(_key().alias("node"), "conv_id"))


def ends_digest(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the digest of the ascending, comma-joined conversations that end there.

    A digest needs its list in order, so one task reads it, but as a sorted stream that is never held whole.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for key, ids in batch.groupby("node", sort=False)["id"]:
                if key != node:
                    if digest:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                    digest.update(",".join(ids).encode())
                else:
                    digest.update(("," + ",".join(ids)).encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if digest:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    return (ends.repartition("node").sortWithinPartitions("node", "conv_id")
            .select("node", F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("id"))
            .mapInPandas(digests, "node binary, ends_sha256 string"))
