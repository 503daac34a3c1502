import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from churnlens.llm import repeated_passages as passages


def brute(texts, length):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        yield len(t), int(gone.sum()), int(np.sum(gone & ~np.concatenate([[False], gone[:-1]]))), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("symbols", [1, 2, 5, 200])
def test_suffix_order_is_lexicographic(symbols):
    rng = np.random.default_rng(symbols)
    for n in (1, 2, 3, 4, 5, 6, 7, 50, 301):
        text = rng.integers(1, symbols + 1, n)
        assert passages.suffix_order(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("together", [2, 10_000])
def test_removes_what_a_count_of_all_passages_finds(documents, monkeypatch, together):
    monkeypatch.setattr(passages, "SORTED_CONTEXTS", together)
    rng = random.Random(4)
    # Made-up text with shared passages around the limit, a period, copies and near copies.
    new = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    shared, page = new(700), new(2500)
    texts = [new(300) + shared[:n] + new(300) for n in (380, 395, 399, 400, 401, 500, 700)]
    texts += [page, page, page[:1200] + "X" + page[1200:], page[1000:], new(100) + "ab" * 600, "a" * 900, new(399), "", None, new(3000)]
    rows = passages.without_repeats(documents(list(enumerate(texts)))).collect()
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows}
    assert found == dict(enumerate(brute([(t or "").encode() for t in texts], 400)))


def test_long_texts_are_scanned_whole(monkeypatch):
    text = np.random.default_rng(1).integers(97, 105, 9_000).astype(np.uint8).tobytes()
    whole = list(passages.runs_of(text, 400))
    monkeypatch.setattr(passages, "PIECE", 2_000)
    starts = lambda runs: [(s, a) for a, first, last in runs for s in range(first, last + 1)]
    assert starts(passages.runs_of(text, 400)) == starts(whole)


def test_a_long_text_keeps_what_occurs_once(documents):
    text = np.random.default_rng(3).integers(97, 105, passages.PIECE + 3_000).astype(np.uint8).tobytes()
    # The second text repeats a stretch around the place where the first scanned piece ends.
    texts = [text, b"start " + text[passages.PIECE - 900:passages.PIECE + 100] + b" end", text[:5_000][::-1]]
    rows = passages.without_repeats(documents([(i, t.decode()) for i, t in enumerate(texts[:1])])).collect()
    assert [(r["n_bytes"], r["n_removed"]) for r in rows] == [(len(text), 0)]
    rows = passages.without_repeats(documents([(i, t.decode()) for i, t in enumerate(texts)])).collect()
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows}
    assert found == dict(enumerate(brute(texts, 400)))


def test_a_long_run_of_one_byte(documents):
    # With ends of their own, these texts have a passage starting at almost every byte, but one removed stretch each.
    texts = ["start " + "a" * 300_000 + " end", "b" * 1_000, "other text"]
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"]) for r in passages.without_repeats(documents(list(enumerate(texts)))).collect()}
    assert found == {0: (300_010, 300_000, 1), 1: (1_000, 1_000, 1), 2: (10, 0, 0)}


def test_touching_spans_are_joined(spark):
    rows = [(1, 0, 5), (1, 5, 9), (1, 2, 4), (1, 10, 12), (1, 10, 12), (2, 3, 4), (2, passages.PIECE, passages.PIECE + 2), (None, 1, 2)]
    spans = spark.createDataFrame([(i, 7, a, b) for i, a, b in rows], "of_id long, of_hash long, low long, high long")
    assert {(r.of_id, r.low, r.high) for r in passages._joined(spans).collect()} == {
        (1, 0, 9), (1, 10, 12), (2, 3, 4), (2, passages.PIECE, passages.PIECE + 2), (None, 1, 2)}


def test_empty_table(documents):
    assert passages.without_repeats(documents([])).count() == 0
