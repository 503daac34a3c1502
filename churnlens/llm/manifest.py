"""A Merkle manifest of a table: one root digest that fixes every row, and a proof for each row.

Rows are leaves.  Within a group they are lined up by identifier, and runs of
``fanout`` neighbours become a parent, level by level, up to the group's subroot; the
subroots, lined up by group, become the root in the same way.  Whoever trusts the
root can check a row from the row itself and its proof, without the table.

A parent's row holds its children in one column per slot, which a conditional
aggregate fills.  All columns concatenated give the parent's digest; all but a child's
own are that child's siblings.  So only parents and their own proofs are joined on the
way down, a sixteenth of the rows, and the leaves' long proofs are made where they are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.storage import stored

FANOUT = 16


def row_digest(*columns: str | Column) -> Column:
    """Lowercase hex SHA-256 of a row's columns.

    Each value goes in as its number of UTF-8 bytes, a colon and its text, and NULL as
    ``-``, so that no two different rows read alike.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def siblings(proof: str | Column) -> Column:
    """All digests in ``proof`` as one text, from the leaf's siblings up to the root's children, left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def _lined_up(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their place ``at`` in their ``tree``, from 0, and ``n``, the number of nodes in it.

    Rows are sorted over all tasks and counted per task, so a tree that holds most rows takes many tasks.
    """
    # Rows that agree in everything are told apart by the task that read them, so that even those are spread out.
    lines = stored(nodes.withColumn("copy", F.spark_partition_id())
                   .repartitionByRange("tree", *order, "copy").sortWithinPartitions("tree", *order, "copy")
                   .withColumn("line", F.monotonically_increasing_id()).drop("copy"), "manifest-lines")
    task = F.shiftright("line", 33)
    tree = Window.partitionBy("tree")
    # One row per task and tree.
    stretches = (lines.groupBy("tree", task.alias("task")).agg(F.min("line").alias("first"), F.count("*").alias("size"))
                 .select("tree", "task", "first", F.sum("size").over(tree).alias("n"),
                         F.coalesce(F.sum("size").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)),
                                    F.lit(0)).alias("earlier")))
    return (lines.withColumn("task", task).join(stretches, ["tree", "task"])
            .withColumn("at", F.col("line") - F.col("first") + F.col("earlier"))
            .drop("task", "first", "earlier", "line"))


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The parents on each level, from the leaves' own up; each has its children in the columns ``kid0``, ``kid1``, ..."""
    levels, nodes = [], leaves
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        child = F.struct("digest", *[c for c in ("row",) if c in nodes.columns])
        kids = [F.any_value(F.when(F.col("at") % fanout == k, child), F.lit(True)).alias(f"kid{k}") for k in range(fanout)]
        parents = (nodes.filter("n > 1").groupBy("tree", F.floor(F.col("at") / fanout).alias("at"))
                   .agg(F.ceil(F.max("n") / fanout).alias("n"), *kids)
                   .withColumn("digest", F.sha2(F.concat_ws("", *[f"kid{k}.digest" for k in range(fanout)]), 256)))
        levels.append(stored(parents, "manifest-level"))
        nodes = levels[-1].select("tree", "at", "n", "digest")
        most = -(-most // fanout)
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of each tree's topmost node."""
    found = leaves.filter("n = 1").select("tree", "digest")
    for parents in levels:
        found = found.unionByName(parents.filter("n = 1").select("tree", "digest"))
    return found


def _proofs(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``row``, ``digest``, ``top`` and ``proof`` of every leaf; ``tops`` holds each tree's ``top`` and the proof above it."""
    above = None
    for parents in reversed(levels):
        placed = parents.filter("n = 1").join(tops, "tree")
        if above is not None:
            placed = placed.unionByName(parents.filter("n > 1").join(above, ["tree", "at"]))
        slots = []
        for k in range(fanout):
            before = F.concat_ws("", F.lit(""), *[f"kid{i}.digest" for i in range(k)])
            after = F.concat_ws("", F.lit(""), *[f"kid{i}.digest" for i in range(k + 1, fanout)])
            slots.append(F.when(F.col(f"kid{k}").isNotNull(), F.struct(
                (F.col("at") * fanout + k).alias("at"), F.col(f"kid{k}").alias("kid"), before.alias("before"), after.alias("after"))))
        children = placed.select("tree", "top", "proof", F.explode(F.array_compact(F.array(*slots))).alias("slot"))
        proof = F.concat(F.array(F.struct("slot.before", "slot.after")), "proof").alias("proof")
        above = children.select("tree", "slot.at", "top", proof, *(["slot.kid"] if parents is levels[0] else []))
    alone = leaves.filter("n = 1").join(tops, "tree").select("row", "digest", "top", "proof")
    return alone if above is None else alone.unionByName(above.select("kid.row", "kid.digest", "top", "proof"))


def manifest(rows: DataFrame, columns: tuple[str, ...], id_col: str = "doc_id", group_col: str = "source",
             carry: tuple[str, ...] = (), fanout: int = FANOUT) -> DataFrame:
    """The manifest's entry of every row: identifier, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the digest of ``columns``.  ``proof`` lists, from the leaf's level to the
    root's, the siblings' digests ``before`` and ``after`` the node on the way; ``folded``
    leads from leaf and proof to the root.  ``carry`` names further columns to hand on; none
    may be called like one of the entry's own.

    Groups and identifiers are in ascending order, NULL first, groups by their UTF-8 bytes.
    Rows that share an identifier are ordered by their digests, and equal rows are leaves of
    their own.  A run of a single node is still hashed, but a group's only row is its subroot.
    An empty table gives an empty result.
    """
    clash = {id_col, *carry} & {"leaf", "subroot", "root", "proof"}
    if clash:
        raise ValueError(f"rename {', '.join(sorted(clash))}: the manifest has columns of that name")
    # NULL sorts before every group's name, and no join has to match it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    slim = stored(rows.select(tree.alias("tree"), F.col(id_col).alias("id"), row_digest(*columns).alias("digest"),
                              F.struct(id_col, *carry).alias("row")), "manifest-leaves")
    leaves = _lined_up(slim, "id", "digest").drop("id")
    levels = _levels(leaves, fanout)

    groups = _tops(leaves, levels).select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("row"), F.col("tree").alias("name"))
    group_leaves = _lined_up(groups, "name").drop("name")
    group_levels = _levels(group_leaves, fanout)
    root = _tops(group_leaves, group_levels).select(
        "tree", F.struct(F.col("digest").alias("root")).alias("top"), F.array().cast("array<struct<before:string,after:string>>").alias("proof"))
    tops = stored(_proofs(group_leaves, group_levels, root, fanout).select(
        "row.tree", F.struct(F.col("digest").alias("subroot"), "top.root").alias("top"), "proof"), "manifest-groups")
    return _proofs(leaves, levels, tops, fanout).select(
        f"row.{id_col}", F.col("digest").alias("leaf"), "top.subroot", "top.root", "proof", *[f"row.{c}" for c in carry])
