import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnlens.llm.packing import packed_windows, word_encoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("text", ["", "It's 42 cafés, naïve!", "ΟΔΟΣ σας", "a<|endoftext|>b", "x y\x1cz\r\n", "ẞ İ ² ½ 漢字 🙂", "é É"])
def test_ids_equal_the_tokenizers(text):
    expected = Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(word_encoder(FILE)(text), "<u4").tolist() == expected


def test_pieces_restore_every_document_and_windows_are_full(documents):
    texts = {i: f"word{i} and some more text. " * (i * 7 % 90) for i in range(300)} | {1000: "long " * 9000, 1001: ""}
    docs = documents([*texts.items(), (1002, None)])
    rows = packed_windows(docs).collect()
    tokenizer = Tokenizer.from_file(FILE)
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        windows[r["sequence_id"]].append(r)
    for doc_id, text in {**texts, 1002: ""}.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for parts in windows.values():
        at = 0
        for r in sorted(parts, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at == parts[0]["tier"] <= 2048 and at & (at - 1) == 0


def test_empty_table(documents):
    assert packed_windows(documents([])).count() == 0


def test_repeated_rows_are_packed_once_each(documents):
    rows = packed_windows(documents([(1, "some words of text"), (1, "some words of text"), (None, "more"), (None, None)])).collect()
    assert sum(r["length"] for r in rows if r["doc_id"] == 1) == 2 * next(r["doc_tokens"] for r in rows if r["doc_id"] == 1)
    assert sum(r["doc_id"] is None for r in rows) == 2
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)
