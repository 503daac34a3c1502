"""Keep documents that consist of content, by labelling their lines.

A linear-chain conditional random field marks each line as content or boilerplate
from the line's features and its neighbours' labels; the most likely labelling of a
whole document comes from the Viterbi algorithm.  A document stays if enough of its
words lie in content lines, unless it breaks one of two plain rules first: it must have
some words, and few of them may lie in word sequences that it repeats.

Nobody labels lines, so the field is trained on stretches of lines from documents that
were labelled as a whole; each line takes its document's label.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import bounded_sample, text_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
#: Words in a sequence that counts as repeated when it occurs again.
REPEAT = 5
#: Documents used for training, at most, each with a stretch of up to this many lines.
MAX_LABELLED, STRETCH = 4_000, 16
STEPS, RATE, PENALTY = 200, 0.05, 1e-3

ODD = re.compile(r"[^\w.,;:?!'\"()\-’“”«»¿¡…]")
PILED = re.compile(r"[.,;:?!]{2}")
LETTER = re.compile(r"[^\W\d_]")


@lru_cache(maxsize=200_000)
def word_traits(word: str) -> tuple[float, ...]:
    """Length; whether the word shouts, has odd characters, no letter, a digit, or piled-up punctuation; whether it ends a sentence."""
    size, shouts = min(len(word), 40) / 10, len(word) > 1 and word.isupper()
    if word.isalpha():
        return size, shouts, False, False, False, False, False
    return (size, shouts, bool(ODD.search(word)), not LETTER.search(word),
            any(map(str.isdigit, word)), bool(PILED.search(word)), word[-1] in ".?!:")


#: Features of a line: its words' mean traits, its length, how much of it is repeated, whether it is a copy, how it ends, and a constant.
FEATURES = 12


def repeated_words(words: np.ndarray, length: int = REPEAT) -> np.ndarray:
    """Which of the numbered ``words`` lie in a sequence of ``length`` that occurs at least twice."""
    covered = np.zeros(len(words), bool)
    if len(words) <= length:
        return covered
    names, kinds = words, int(words.max()) + 1
    for step in range(1, length):
        if (int(names.max()) + 1) * kinds >= 1 << 62:
            names = np.unique(names, return_inverse=True)[1]
        names = names[:-1] * kinds + words[step:]
    _, which, times = np.unique(names, return_inverse=True, return_counts=True)
    again = times[which] > 1
    for step in range(length):
        covered[step:step + len(again)] |= again
    return covered


@dataclass
class Lines:
    """Counts over a text, and the features and sizes of its lines that have a word."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    sizes: np.ndarray
    features: np.ndarray


def read_lines(text: str) -> Lines:
    """Measure a whole text."""
    numbers: dict[str, int] = {}
    found, sizes, copies, seen = [], [], [], set()
    for line in text.split("\n"):
        words = WORD.findall(line)
        if words:
            found += [numbers.setdefault(w, len(numbers)) for w in words]
            sizes.append(len(words))
            copies.append(line in seen)
            seen.add(line)
    symbols = sum(map(text.count, SYMBOLS))
    if not found:
        return Lines(0, 0, symbols, 0, 0, np.zeros(0, np.int64), np.zeros((0, FEATURES)))
    words, size = np.array(found), np.array(sizes)
    starts = np.concatenate([[0], np.cumsum(size)[:-1]])
    traits = np.array([word_traits(w) for w in numbers], float)[words]
    repeated = repeated_words(words)
    features = np.column_stack([
        np.add.reduceat(traits, starts, axis=0) / size[:, None], np.log1p(size) / 3,
        np.add.reduceat(repeated.astype(float), starts) / size, copies, traits[starts + size - 1, -1], np.ones(len(size))])
    lengths = np.array([len(w) for w in numbers])
    return Lines(len(words), int(lengths[words].sum()), symbols, sum(copies), int(repeated.sum()), size, features)


@dataclass
class LineField:
    """A conditional random field over lines; label 1 is content, 0 boilerplate."""

    lines: np.ndarray
    moves: np.ndarray

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The most likely labelling of all lines together."""
        if not len(features):
            return np.zeros(0, np.int64)
        scores = (features @ self.lines).tolist()
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        bad, good = scores[0]
        came = []
        for own0, own1 in scores[1:]:
            came.append((bad + stay0 <= good + to0, bad + to1 <= good + stay1))
            bad, good = max(bad + stay0, good + to0) + own0, max(bad + to1, good + stay1) + own1
        label = int(good >= bad)
        path = [label]
        for step in reversed(came):
            label = int(step[label])
            path.append(label)
        return np.array(path[::-1])

    def gradient(self, features: np.ndarray, labels: np.ndarray, real: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean log-likelihood of padded stretches and its gradient, by the forward-backward algorithm.

        ``features`` has a row per stretch and line, ``real`` tells lines from padding, and ``labels`` has one label per stretch.
        """
        rows, length = real.shape
        scores = features @ self.lines
        ahead = np.zeros((length, rows, 2))
        ahead[0] = scores[:, 0]
        for t in range(1, length):
            step = np.logaddexp(ahead[t - 1][:, :1] + self.moves[0], ahead[t - 1][:, 1:] + self.moves[1]) + scores[:, t]
            ahead[t] = np.where(real[:, t, None], step, ahead[t - 1])
        total = np.logaddexp(ahead[-1][:, 0], ahead[-1][:, 1])
        by_line, by_move = np.zeros_like(self.lines), np.zeros_like(self.moves)
        truth = np.eye(2)[labels]
        behind = np.zeros((rows, 2))
        for t in range(length - 1, -1, -1):
            here = real[:, t, None]
            by_line += features[:, t].T @ ((truth - np.exp(ahead[t] + behind - total[:, None])) * here)
            if t:
                later = scores[:, t] + behind
                pairs = np.exp(ahead[t - 1][:, :, None] + self.moves + later[:, None, :] - total[:, None, None])
                by_move += ((truth[:, :, None] * truth[:, None, :] - pairs) * here[:, :, None]).sum(axis=0)
                stepped = np.logaddexp(self.moves[:, 0] + later[:, :1], self.moves[:, 1] + later[:, 1:])
                behind = np.where(here, stepped, behind)
        own = (np.take_along_axis(scores, labels[:, None, None], axis=2)[:, :, 0] * real).sum(axis=1)
        own += self.moves[labels, labels] * (real.sum(axis=1) - 1)
        return float((own - total).mean()), by_line / rows, by_move / rows


def train_field(stretches: list[np.ndarray], labels: np.ndarray) -> LineField:
    """The field that makes the labels of all stretches most likely, less a penalty on large weights."""
    length = max(map(len, stretches), default=1)
    features, real = np.zeros((len(stretches), length, FEATURES)), np.zeros((len(stretches), length), bool)
    for row, lines in enumerate(stretches):
        features[row, :len(lines)], real[row, :len(lines)] = lines, True
    field = LineField(np.zeros((FEATURES, 2)), np.zeros((2, 2)))
    if not len(stretches):
        # Nothing was learned, so nothing is boilerplate.
        return field
    params = [field.lines, field.moves]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, STEPS + 1):
        for n, slope in enumerate(field.gradient(features, labels, real)[1:]):
            slope = slope - PENALTY * params[n]
            mean[n] = 0.9 * mean[n] + 0.1 * slope
            square[n] = 0.99 * square[n] + 0.01 * slope ** 2
            params[n] += RATE * mean[n] / (1 - 0.9 ** step) / (np.sqrt(square[n] / (1 - 0.99 ** step)) + 1e-8)
    return field


def fit_line_field(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> LineField:
    """Train on ``max_labelled`` documents at most of those whose ``label_col`` in ``labels`` is 1 (content) or 0.

    A document with more than ``STRETCH`` lines takes part with a stretch from its middle.  Without labels, every line is content.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    # One label per document, the lowest if there are several; at most max_labelled rows are broadcast.
    chosen = bounded_sample(known.groupBy("id").agg(F.min("label").alias("label")), max_labelled, "id")
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).join(F.broadcast(chosen), "id").select("id", "label", "text")

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, label, text in zip(batch["id"], batch["label"], batch["text"]):
                lines = read_lines(text).features
                start = max(0, len(lines) - STRETCH) // 2
                rows.append((key, label, lines[start:start + STRETCH].astype(np.float32).tobytes()))
            yield pd.DataFrame(rows, columns=["id", "label", "lines"])

    # A repeated identifier could bring more rows than were chosen, hence the limit.
    found = texts.mapInPandas(stretches, f"id {texts.schema['id'].dataType.simpleString()}, label int, lines binary")
    rows = [r for r in found.orderBy("id", "lines").limit(max_labelled).collect() if r.lines]
    return train_field([np.frombuffer(r.lines, np.float32).reshape(-1, FEATURES) for r in rows], np.array([r.label for r in rows], np.int64))


def line_quality(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text", min_words: int = 10,
                 max_repeated: float = 0.2, min_content: float = 0.5) -> DataFrame:
    """One row per document: its identifier, counts over its whole text, ``content_share``, ``base_failed`` and ``kept``.

    ``n_words`` and ``word_chars`` count words and their characters, ``n_symbols`` characters that are rare in prose,
    ``n_dup_lines`` lines that copy an earlier one, and ``n_repeat_words`` words in sequences of five that the text repeats.
    ``base_failed`` holds for texts of fewer than ``min_words`` words or with a larger share of repeated words than
    ``max_repeated``.  Others are ``kept`` if at least ``min_content`` of their words lie in content lines.  NULL text
    is empty and fails; repeated rows get a row each; further columns are not read.
    """
    share = round(max_repeated * 1_000_000)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = read_lines(text)
                content = int(found.sizes @ field.labels(found.features)) / max(1, found.n_words)
                failed = found.n_words < min_words or 1_000_000 * found.n_repeat_words > share * found.n_words
                rows.append((found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words,
                             content, failed, not failed and content >= min_content))
            yield pd.concat([batch[["id"]], pd.DataFrame(rows, columns=names, index=batch.index)], axis=1)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share", "base_failed", "kept"]
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    kinds = ["long"] * 5 + ["double", "boolean", "boolean"]
    schema = ", ".join([f"id {texts.schema['id'].dataType.simpleString()}", *map(" ".join, zip(names, kinds))])
    return texts.mapInPandas(judge, schema).withColumnRenamed("id", id_col)
