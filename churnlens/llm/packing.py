"""Pack tokenised documents into training windows of several lengths.

Whole windows are cut from long documents first.  What is left of each
document is routed to the shortest window length that holds it.  The lengths
are packed from long to short: a window starts with a document of its own
tier, its gap is filled with whole documents of the same or shorter tiers, and
the last space with a piece cut from one more.  Windows of one length are
collected into step groups with equal numbers of tokens.

Each task packs the documents of its own partition, so nothing is shuffled,
and it holds a bounded number of document rests at a time.  Windows packed
together are numbered by the arrival of their first documents, so the windows
of sorted documents follow the documents' order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from unicodedata import normalize

import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import text_of

#: Window lengths in tokens; powers of two, so that full windows need no padding.
TIERS = (256, 512, 1024, 2048)
#: Token after the end of each document.
END_ID = 1
#: Tokens in a step group.
STEP_TOKENS = 32_768
#: Document rests that a task holds before it packs them.
POOL = 8_192
#: Words whose tokens a worker remembers.
REMEMBERED = 400_000

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, tier int, step_group long")


def word_encoder(path: str) -> Callable[[str], bytes]:
    """Text to little-endian 32-bit token ids, equal to those of the tokenizer stored at ``path``.

    The vocabulary's pieces never span white space, so a word's ids do not
    depend on its neighbours and are remembered.  Words that may hold a special
    token go through the tokenizer as they are.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    merge = tokenizer.model.tokenize
    # The split pattern that this vocabulary was built with.
    pieces = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+").findall
    as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    of_word: dict[str, bytes] = {"": b""}
    of_piece: dict[str, bytes] = {}

    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_piece(piece: str) -> bytes:
        if len(of_piece) >= 2 * REMEMBERED:
            of_piece.clear()
        printable = piece.isascii() and piece.isprintable()  # such letters stand for themselves
        of_piece[piece] = ids = packed([t.id for t in merge(piece if printable else as_bytes(piece)[0][0])])
        return ids

    def encode_word(word: str) -> bytes:
        if "<|" in word:
            return packed(tokenizer.encode(word, add_special_tokens=False).ids)
        if not word.isascii():
            # Letter by letter, as the tokenizer does it: the ending of a Greek word has no form of its own.
            word = normalize("NFC", word).replace("Σ", "σ")
        return b"".join([of_piece.get(p) or encode_piece(p) for p in pieces(word.lower())])

    def encode(text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if len(of_word) + len(words) > REMEMBERED:
            of_word.clear()
            of_word[""] = b""
        found = []
        for word in words:
            ids = of_word.get(word)
            if ids is None:
                ids = encode_word(word)
                if len(word) < 64:
                    of_word[word] = ids
            found.append(ids)
        return b"".join(found)

    return encode


class Packer:
    """Packs the documents of one task; ``rows`` collects a row per piece."""

    def __init__(self, task: int, tiers: tuple[int, ...]):
        self.tiers, self.longest = sorted(tiers), max(tiers)
        self.next_id = task << 36
        self.filled = dict.fromkeys(self.tiers, 0)
        self.rests: list[list[tuple]] = [[] for _ in range(self.longest)]  # by length
        self.held = self.arrived = 0
        self.ready: list[tuple[int, int, list[tuple]]] = []  # arrival, length and pieces of windows without a number
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Cut whole windows from a document and hold its rest."""
        tokens, start = len(ids) // 4, 0
        self.arrived += 1
        while tokens - start >= self.longest:
            self.window([(doc_id, start, ids[4 * start:4 * (start + self.longest)], tokens, self.arrived)])
            start += self.longest
        if start < tokens:
            self.hold((doc_id, start, ids[4 * start:], tokens, self.arrived))
        if self.held >= POOL or len(self.ready) >= POOL:
            self.pack()

    def hold(self, rest: tuple) -> None:
        self.rests[len(rest[2]) // 4].append(rest)
        self.held += 1

    def take(self, length: int) -> tuple:
        self.held -= 1
        return self.rests[length].pop()

    def window(self, pieces: list[tuple]) -> None:
        """Lay out one full window."""
        offset, laid = 0, []
        for doc_id, start, ids, tokens, _ in pieces:
            laid.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), tokens, offset))
            offset += len(ids) // 4
        self.ready.append((pieces[0][4], offset, laid))

    def number(self, size: int, laid: list[tuple]) -> None:
        """Emit a window under the next number and name its step group."""
        nth = self.filled[size] if size in self.filled else None
        group = None
        if nth is not None:
            self.filled[size] += 1
            group = (self.next_id >> 36 << 36) + nth // max(1, STEP_TOKENS // size) * len(self.tiers) + self.tiers.index(size)
        for *piece, offset in laid:
            self.rows.append((*piece, self.next_id, offset, size, group))
        self.next_id += 1

    def pack(self) -> None:
        """Pack all held rests, long windows first, and number the windows."""
        for shorter, tier in reversed(list(zip([0, *self.tiers], self.tiers))):
            own = min(tier, self.longest - 1)
            while True:
                while own > shorter and not self.rests[own]:
                    own -= 1
                if own <= shorter:
                    break
                pieces, gap, fit = [self.take(own)], tier - own, own
                while gap and self.held:
                    fit = min(fit, gap)
                    while fit and not self.rests[fit]:
                        fit -= 1
                    if fit:
                        pieces.append(self.take(fit))
                        gap -= fit
                        continue
                    longer = next(n for n in range(gap + 1, self.longest) if self.rests[n])
                    doc_id, start, ids, *of = self.take(longer)
                    pieces.append((doc_id, start, ids[:4 * gap], *of))
                    self.hold((doc_id, start + gap, ids[4 * gap:], *of))
                    own, gap = max(own, min(longer - gap, tier, self.longest - 1)), 0
                if gap:
                    self.close(pieces)
                else:
                    self.window(pieces)
        for _, size, laid in sorted(self.ready, key=lambda w: w[0]):
            self.number(size, laid)
        self.ready.clear()

    def close(self, pieces: list[tuple]) -> None:
        """Emit what no longer fills a window as windows whose lengths are smaller powers of two."""
        left = sum(len(p[2]) for p in pieces) // 4
        while left:
            size, part = 1 << left.bit_length() - 1, []
            left, need = left - size, size
            while need:
                doc_id, start, ids, *of = pieces.pop(0)
                n = min(need, len(ids) // 4)
                part.append((doc_id, start, ids[:4 * n], *of))
                if len(ids) > 4 * n:
                    pieces.insert(0, (doc_id, start + n, ids[4 * n:], *of))
                need -= n
            self.window(part)


def packed_windows(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Assign every token of every document to a place in a training window.

    Returns one row per piece of a document: ``doc_id``, ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32`` of its ids as
    little-endian 32-bit integers, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the window, ``tier`` (the window's length) and ``step_group``.
    Every document ends with one more token, ``END_ID``, so empty and NULL texts
    have one token.  Only what a task has left at its end goes to windows
    shorter than the shortest tier, which have no step group.  Repeated rows are packed
    once each.

    ``tokenizer_file`` is read by the workers; its default is
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names there.  An
    empty table gives an empty result, and further columns are ignored.
    """
    if any(t & (t - 1) for t in tiers):
        raise ValueError("window lengths must be powers of two")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        packer, end = Packer(TaskContext.get().partitionId(), tiers), struct.pack("<I", END_ID)

        def rows() -> pd.DataFrame:
            made, packer.rows = packer.rows, []
            columns = [c.split()[0] for c in PIECES.split(", ")]
            frame = pd.DataFrame(made, columns=columns)
            return frame.astype({"doc_id": "Int64", "step_group": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                packer.add(None if doc_id is pd.NA else int(doc_id), encode(text) + end)
                if len(packer.rows) > 20_000:
                    yield rows()
        packer.pack()
        yield rows()

    return docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text")).mapInPandas(pack, PIECES)
