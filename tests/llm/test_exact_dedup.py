import hashlib
import random

import pytest
from pyspark.sql import functions as F

from churnlens.llm.exact_dedup import chunks_of, drop_exact_duplicates, exact_duplicates

LONG = "A line of some length that repeats.\n" * 700
# Made up: copies, texts that differ in one character or in white space only, empty and very long texts.
ROWS = [(1, "same"), (2, "same"), (3, "same "), (4, None), (5, ""), (6, LONG), (7, LONG), (8, LONG[:-2] + "!\n"),
        (9, "x" * 50_000), (10, "x" * 50_001), (11, "ü\n é"), (12, "Same")]


def test_groups_equal_texts_like_a_dictionary_of_texts(documents):
    rows = {r["doc_id"]: r for r in exact_duplicates(documents(ROWS)).collect()}
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(text or "", []).append(doc_id)
    assert len(rows) == len(ROWS)
    for text, ids in groups.items():
        for doc_id in ids:
            row = rows[doc_id]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (max(ids), len(ids), doc_id == max(ids))
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_chunks_concatenate_to_the_text(documents):
    docs = documents(ROWS).filter("text is not null")
    assert docs.filter(F.array_join(chunks_of(F.col("text")), "") != F.col("text")).count() == 0


@pytest.mark.parametrize("symbols", ["abcdefgh   .", "0123456789abcdef", "".join(map(chr, range(0x4e00, 0x9e00, 0x100))) + "。"])
def test_borders_follow_the_content_without_line_ends(documents, symbols):
    text = "".join(random.Random(2).choices(symbols, k=60_000))
    docs = documents([(1, text), (2, "A few words before it" + text)])
    whole, moved = (set(r.c) for r in docs.orderBy("doc_id").select(chunks_of(F.col("text")).alias("c")).collect())
    assert len(whole) > 15 and len(whole & moved) > 0.9 * len(whole)


def test_dropping_keeps_columns_and_one_row_of_each_text(documents):
    repeated = documents([*ROWS, (2, "same"), (None, "only"), (None, "same")])
    kept = drop_exact_duplicates(repeated)
    assert kept.columns == repeated.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 2, 3, 5, 7, 8, 9, 10, 11, 12]


def test_empty_table(documents):
    assert exact_duplicates(documents([])).count() == 0
