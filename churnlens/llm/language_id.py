"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over embedded bytes; the strongest response of
each filter in a window feeds a softmax over the languages.  The network is
trained in numpy on windows from labelled documents.  A text is cut into windows
of fixed length, all of them are classified in batches, and their average
decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import bounded_sample, text_of

#: Bytes in a window.
WINDOW = 128
#: Labelled documents used for training, at most, each with up to this many windows.
MAX_LABELLED, WINDOWS_EACH = 8_000, 3
#: Dimensions of a byte's embedding, filter widths in bytes, and filters of each width.
EMBEDDING, WIDTHS, FILTERS = 6, (2, 3, 4), 16
STEPS, BATCH, RATE = 600, 128, 0.01
#: Windows classified at once.
AT_ONCE = 256
UNKNOWN = "und"


def windows_of(text: str) -> np.ndarray:
    """The whole text's bytes in rows of ``WINDOW``; the last row ends in zero bytes."""
    data = text.encode("utf-8", "replace")
    rows = np.zeros((-(-len(data) // WINDOW) or 1, WINDOW), np.uint8)
    rows.ravel()[:len(data)] = np.frombuffer(data, np.uint8)
    return rows


@dataclass
class ByteNetwork:
    """The network's parameters and the languages it tells apart."""

    languages: list[str]
    params: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 1) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        params = {"bytes": rng.normal(0, 0.5, (256, EMBEDDING)), "out": rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))),
                  "out_bias": np.zeros(len(languages))}
        for w in WIDTHS:
            params[f"filter{w}"] = rng.normal(0, (w * EMBEDDING) ** -0.5, (w * EMBEDDING, FILTERS))
            params[f"bias{w}"] = np.zeros(FILTERS)
        return cls(languages, {k: v.astype(np.float32) for k, v in params.items()})

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's strongest response in each window, and where it lies."""
        flat = self.params["bytes"][windows].reshape(len(windows), -1)
        pooled, places = [], []
        for w in WIDTHS:
            spans = np.lib.stride_tricks.sliding_window_view(flat, w * EMBEDDING, axis=1)[:, ::EMBEDDING]
            signal = spans.reshape(-1, w * EMBEDDING) @ self.params[f"filter{w}"]
            signal = signal.reshape(len(windows), -1, FILTERS)
            places.append(signal.argmax(axis=1) if self.learning else None)
            pooled.append(signal.max(axis=1) + self.params[f"bias{w}"])
        return np.maximum(np.concatenate(pooled, axis=1), 0), places

    learning = False

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.params["out"] + self.params["out_bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the weighted cross-entropy; only the pooled places carry any back to the filters."""
        pooled, places = self.responses(windows)
        error = self.probabilities(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error *= weights[:, None] / len(labels)
        grads = {"out": pooled.T @ error, "out_bias": error.sum(axis=0), "bytes": np.zeros_like(self.params["bytes"])}
        back = (error @ self.params["out"].T) * (pooled > 0)
        for n, (w, place) in enumerate(zip(WIDTHS, places)):
            own = back[:, n * FILTERS:(n + 1) * FILTERS]
            spots = np.take_along_axis(windows[:, None, :], place[:, :, None] + np.arange(w), axis=2)
            spans = self.params["bytes"][spots].reshape(*place.shape, -1)
            grads[f"filter{w}"] = np.einsum("bfs,bf->sf", spans, own)
            grads[f"bias{w}"] = own.sum(axis=0)
            to_bytes = (own[:, :, None] * self.params[f"filter{w}"].T).reshape(-1, EMBEDDING)
            np.add.at(grads["bytes"], spots.ravel(), to_bytes)
        return grads

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 2) -> None:
        """Adam steps over batches in which every language counts the same."""
        rng, self.learning = np.random.default_rng(seed), True
        weights = (len(labels) / len(self.languages) / np.bincount(labels, minlength=len(self.languages)))[labels].astype(np.float32)
        mean, square = ({k: np.zeros_like(v) for k, v in self.params.items()} for _ in range(2))
        for step in range(1, STEPS + 1):
            batch = rng.integers(0, len(labels), BATCH)
            for k, g in self.gradients(windows[batch], labels[batch], weights[batch]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                rate = RATE * (1 - step / (STEPS + 1)) * (1 - 0.99 ** step) ** 0.5 / (1 - 0.9 ** step)
                self.params[k] -= (rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
        self.learning = False

    def classify(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and average probability of each text, from all of its windows."""
        totals, counts = np.zeros((len(texts), len(self.languages))), np.ones(len(texts))
        held, owners, size = [], [], 0

        def flush() -> None:
            nonlocal size
            windows, owner = np.concatenate(held), np.repeat(*map(np.array, zip(*owners)))
            for at in range(0, len(windows), AT_ONCE):
                pooled, _ = self.responses(windows[at:at + AT_ONCE])
                np.add.at(totals, owner[at:at + AT_ONCE], self.probabilities(pooled))
            held.clear(), owners.clear()
            size = 0

        for i, text in enumerate(texts):
            rows = windows_of(text)
            counts[i] = len(rows)
            held.append(rows), owners.append((i, len(rows)))
            size += len(rows)
            if size >= 16 * AT_ONCE:
                flush()
        if held:
            flush()
        shares = totals / counts[:, None]
        return [self.languages[i] for i in shares.argmax(axis=1)], shares.max(axis=1).clip(0, 1).tolist()


def fit_language_id(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """Train on windows from a bounded sample of ``labelled``, which a hash of the text chooses.

    Rows without text or language are ignored.  Returns None if nothing is left.
    """
    @F.pandas_udf("binary")
    def some_windows(texts: pd.Series) -> pd.Series:
        def choose(text: str) -> bytes:
            rows = windows_of(text)
            return rows[np.linspace(0, len(rows) - 1, min(WINDOWS_EACH, len(rows))).astype(int)].tobytes()
        return texts.map(choose)

    usable = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    slim = usable.select(F.xxhash64(text_col).alias("text_hash"), F.col(lang_col).alias("lang"),
                         some_windows(text_col).alias("windows"))
    rows = bounded_sample(slim, MAX_LABELLED, "text_hash", "lang").collect()
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    windows = [np.frombuffer(r["windows"], np.uint8).reshape(-1, WINDOW) for r in rows]
    labels = np.repeat([languages.index(r["lang"]) for r in rows], [len(w) for w in windows])
    network = ByteNetwork.untrained(languages)
    if len(languages) > 1:
        network.train(np.concatenate(windows), labels)
    return network


def with_language(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, 0 to 1, for every whole text.

    Texts that are NULL or have no letter, and all texts when there is no
    network, are ``und`` with score 0.  Repeated rows all stay, and columns already
    called ``lang_pred`` or ``score`` are replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            readable = [network is not None and any(map(str.isalpha, t)) for t in texts]
            found = zip(*network.classify([t for t, ok in zip(texts, readable) if ok])) if any(readable) else iter(())
            rows = [next(found) if ok else (UNKNOWN, 0.0) for ok in readable]
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return docs.withColumn("__language", classify(text_of(text_col))).select(
        *[F.col(c) for c in docs.columns if c not in ("lang_pred", "score")], "__language.lang_pred", "__language.score")
