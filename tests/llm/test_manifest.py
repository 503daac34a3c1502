"""The Merkle manifest, against a direct computation."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnlens.llm.manifest import folded, manifest, row_digest, siblings

FIELDS = ("doc_id", "source", "text")


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes, fanout):
    """The top of a tree and each node's siblings on the way."""
    places, proofs = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        for i, place in enumerate(places):
            run, own = runs[place // fanout], place % fanout
            proofs[i] += "".join(run[:own] + run[own + 1:])
            places[i] = place // fanout
        nodes = [sha(*run) for run in runs]
    return nodes[0], proofs


def directly(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([leaf for *_, leaf in sorted(groups[name])], fanout) for name in names]
    root, above = climb([top for top, _ in trees], fanout)
    return Counter((leaf, top, root, own + up) for name, (top, proofs), up in zip(names, trees, above)
                   for (*_, leaf), own in zip(sorted(groups[name]), proofs))


@pytest.mark.parametrize("fanout", [2, 16])
def test_entries_equal_a_direct_computation(spark, fanout):
    # Groups of 1, 2, 16, 17 and 300 rows, NULL and empty names, accents, repeated identifiers and equal rows.
    rows = [(i, "large", f"text {i}") for i in range(300)] + [(i, "é", "x") for i in range(17)]
    rows += [(i, None, None) for i in range(16)] + [(1, "", "y"), (2, "", ""), (7, "z", "alone"), (None, "large", "a")]
    rows += [(5, "large", "another text 5"), (6, "large", "text 6"), (6, "large", "text 6")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    entries = manifest(docs, FIELDS, fanout=fanout)
    found = entries.select("leaf", "subroot", "root", siblings("proof").alias("s"), folded("leaf", "proof").alias("f")).collect()
    assert Counter((r.leaf, r.subroot, r.root, r.s) for r in found) == directly(rows, fanout)
    assert all(r.f == r.root for r in found)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "s", f"Text {i}") for i in range(40)], "doc_id long, source string, text string")
    changed = docs.withColumn("changed", row_digest("doc_id", "source", F.lower("text")))
    entries = manifest(changed, FIELDS, carry=("changed",))
    assert entries.filter(folded("changed", "proof") == F.col("root")).count() == 0
    assert entries.count() == 40


def test_values_do_not_run_into_each_other(spark):
    row = spark.createDataFrame([("a", "bc", None, "-")], "a string, b string, c string, d string")
    digests = row.select(row_digest("a", "b"), row_digest(F.lit("ab"), F.lit("c")), row_digest("c"), row_digest("d")).first()
    assert len(set(digests)) == 4


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string, root string")
    assert manifest(docs, FIELDS).collect() == []
    with pytest.raises(ValueError, match="root"):
        manifest(docs, FIELDS, carry=("root",))


def test_columns_named_like_internal_ones_do_no_harm(spark):
    docs = spark.createDataFrame([(1, "s", "x", "t", 3), (2, "s", "y", "u", 4)], "doc_id long, source string, text string, tree string, at int")
    found = manifest(docs, FIELDS, carry=("tree", "at")).select("doc_id", "tree", "at").collect()
    assert sorted(map(tuple, found)) == [(1, "t", 3), (2, "u", 4)]
