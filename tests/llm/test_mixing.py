import heapq
import random

import pytest

from churnlens.llm import mixing
from churnlens.llm.mixing import block_times, earliest_deadline_first, mixed, mixing_order


def test_every_prefix_stays_within_one_block_of_the_weights(documents):
    sizes = {"a": 60, "b": 25, "c": 15}
    docs = documents([(1000 * i + k, "x" * 100, s) for i, (s, n) in enumerate(sizes.items()) for k in range(n)])
    rows = mixing_order(docs, weights={"a": 6, "b": 2.5, "c": 1.5}, block_chars=100).collect()
    rows.sort(key=lambda r: (r["slot"], r["place"]))
    assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in docs.collect())
    seen = dict.fromkeys(sizes, 0)
    for done, row in enumerate(rows, 1):
        seen[row["source"]] += 1
        assert all(abs(seen[s] - sizes[s] / 100 * done) < 1 for s in sizes)


def test_many_small_sources_leave_a_large_one_its_weight(documents):
    docs = documents([(k, "x" * 100, "large") for k in range(200)] + [(1000 + k, "x" * 100, f"small {k}") for k in range(400)])
    rows = mixing_order(docs, weights={"large": 200.0, "small 0": 1.0}, block_chars=100).collect()
    assert sorted(r["slot"] for r in rows) == list(range(600))
    assert {r["weight"] for r in rows} == {200 / 600, 1 / 600}
    seen = 0
    for done, row in enumerate(sorted(rows, key=lambda r: r["slot"]), 1):
        seen += row["source"] == "large"
        assert abs(seen - done / 3) < 1


def served_in_turn(times):
    """Slot by slot, the released block with the earliest deadline."""
    coming, waiting, found = sorted(times, key=lambda r: -r["release"]), [], {}
    for slot in range(len(times)):
        while coming and coming[-1]["release"] <= slot:
            row = coming.pop()
            heapq.heappush(waiting, (row["due"], row["source"], row["block"]))
        _, *block = heapq.heappop(waiting)
        found[tuple(block)] = slot
    return found


@pytest.mark.parametrize("seed", range(4))
def test_uneven_weights_equal_a_direct_scheduler(spark, monkeypatch, seed):
    rng = random.Random(seed)
    monkeypatch.setattr(mixing, "CELL_SLOTS", 50)
    # Each source's weight and number of blocks; most run out before the others.
    sources = {f"s{i}": (10 ** rng.uniform(0, 3), rng.randint(1, 60)) for i in range(rng.randint(2, 15))}
    count, total = sum(n for _, n in sources.values()), sum(w for w, _ in sources.values())
    blocks = spark.createDataFrame([(s, k, n, w) for s, (w, n) in sources.items() for k in range(n)],
                                   "source string, block long, blocks long, wanted double")
    times = block_times(blocks, count, total).cache()
    found = {(r["source"], r["block"]): r["slot"] for r in earliest_deadline_first(times, count, leaf_blocks=16).collect()}
    assert found == served_in_turn(times.collect())

    def flowed(slots):
        """How much of each source has flowed after so many slots, by halving the time."""
        low, high = 0.0, max(n / w for w, n in sources.values())
        for _ in range(100):
            middle = (low + high) / 2
            low, high = (middle, high) if sum(min(n, w * middle) for w, n in sources.values()) < slots else (low, middle)
        return {s: min(n, w * high) for s, (w, n) in sources.items()}

    seen = dict.fromkeys(sources, 0)
    for (source, block), slot in sorted(found.items(), key=lambda item: item[1]):
        assert block == seen[source]
        seen[source] += 1
        assert all(abs(seen[s] - share) < 1 for s, share in flowed(slot + 1).items())


def test_exhausted_and_odd_sources_lose_no_rows(documents):
    docs = documents([(1, None, None), (2, "", ""), (None, "text", "a"), (3, "y" * 5000, "a"), (3, "y" * 5000, "a"), (4, "z", "b")])
    kept = mixed(docs, block_chars=10)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.collect()))
    assert mixed(documents([])).count() == 0
