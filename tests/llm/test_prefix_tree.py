"""The prefix tree of conversations, against a direct construction."""

import hashlib
import random
from collections import Counter, defaultdict

from churnlens.llm.prefix_tree import ends_digest, marked_turns, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def directly(conversations):
    """Figures of every prefix of ``conversations``, lists of (role, text) by identifier."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return Counter((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n])
                   for n, m in members.items())


def found(tree):
    return Counter(map(tuple, tree.nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()))


def table(spark, conversations):
    rows = [(c, n, role, text) for c, turns in conversations for n, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_nodes_equal_a_direct_construction(spark):
    # Invented turns from few words, so that conversations share openings of any length and some end within others.
    rng = random.Random(5)
    made = [(c, [(rng.choice("ua"), " ".join(rng.choices(["x", "y z"], k=rng.randint(0, 2)))) for _ in range(rng.randint(1, 6))])
            for c in range(150)]
    assert found(prefix_tree(marked_turns(table(spark, made)))) == directly(made)


def test_long_conversations_that_part_late(spark):
    opening = [("u", f"turn {n}") for n in range(120)]
    made = [(1, opening), (2, opening + [("a", "one")]), (3, opening + [("a", "two"), ("u", "more words here")]), (4, opening[:60]),
            (5, [("u", "other")])] + [(c, opening[:2]) for c in range(10, 40)]
    assert found(prefix_tree(marked_turns(table(spark, made)))) == directly(made)


def test_missing_values_order_and_repeated_turns(spark):
    rows = [(1, 2, "a", "b"), (1, None, None, None), (1, 1, "u", "hi"), (2, 0, "", ""), (2, 1, "u", "hi"), (2, 2, "a", "b"), (3, 1, "u", "hi"),
            (3, 1, "u", "hi")]
    first = [("", ""), ("u", "hi"), ("a", "b")]
    tree = prefix_tree(marked_turns(spark.createDataFrame(rows, SCHEMA)))
    assert found(tree) == directly([(1, first), (2, first), (3, [("u", "hi"), ("u", "hi")])])


def test_conversations_without_turns_and_empty_table(spark):
    schema = "conv_id long, turns array<struct<digest:binary,words:int>>"
    tree = prefix_tree(spark.createDataFrame([(4, []), (2, []), (9, [(bytearray(b"d"), 3)])], schema))
    assert found(tree) == Counter({(2, 0, None, 3, 1, 1, 0): 1, (9, 1, 2, 1, 0, 1, 0): 1})
    empty = prefix_tree(spark.createDataFrame([], schema))
    assert found(empty) == Counter() and empty.ends.count() == 0 and ends_digest(empty.ends).count() == 0


def test_ends_are_digested_in_order(spark):
    made = [(c, [("u", "same")]) for c in range(3000, 0, -1)] + [(5000, [("u", "same"), ("a", "x")])]
    tree = prefix_tree(marked_turns(table(spark, made)))
    digests = {r.ends_sha256 for r in ends_digest(tree.ends).collect()}
    assert digests == {hashlib.sha256(",".join(map(str, range(1, 3001))).encode()).hexdigest(), hashlib.sha256(b"5000").hexdigest()}
