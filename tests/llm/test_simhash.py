import random

import pytest
import xxhash

from churnlens.llm import simhash


def brute_fingerprint(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "a b c", "a b c\x1cd É e f", "x y " * 300])
def test_fingerprint_equals_the_bitwise_definition(text):
    assert simhash.fingerprint(text) == brute_fingerprint(text)


@pytest.mark.parametrize("max_bits, paired", [(1, 2), (2, 2), (2, 32)])
def test_links_give_the_same_components_as_all_pairs(spark, monkeypatch, max_bits, paired):
    monkeypatch.setattr(simhash, "PAIRED_LIST", paired)
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(40)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.connected_components(simhash.linked_fingerprints(
        spark.createDataFrame([(v,) for v in signed], "fp long"), max_bits)).collect()
    component = {v: v for v in signed} | {r["node"]: r["component"] for r in found}
    parent = {v: v for v in signed}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for a in signed:
        for b in signed:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= max_bits:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    assert component == {v: root(v) for v in signed}


def test_documents_with_nulls_copies_and_odd_rows(documents):
    text = " ".join(f"word{i}" for i in range(400))
    docs = documents([(1, text), (2, text.upper()), (3, None), (4, " \t"), (5, "something else entirely here"), (None, text)])
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {k: r["component_id"] for k, r in rows.items()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, None: 1}
    assert rows[3]["fingerprint"] == "0" * 16
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 5]
    assert simhash.near_duplicates(documents([])).count() == 0
