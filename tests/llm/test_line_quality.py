"""Line labelling by a conditional random field, and the counts beside it."""

import itertools
import random
import re
from collections import Counter

import numpy as np

from churnlens.llm.line_quality import FEATURES, LineField, fit_line_field, line_quality, read_lines, train_field

WORD = r"[^\x20\x09-\x0D]+"


def counted(text):
    words, seen, copies = re.findall(WORD, text), set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            copies += line in seen
            seen.add(line)
    times = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if times[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), copies, len(repeated)


def test_counts_equal_a_direct_count():
    rng = random.Random(3)
    texts = ["", " \n\t", "one", "a b c d e a b c d e", "a a a a a a a", "é\xa0è \x1c x\r\ny\x0bz # $", "same line\nsame line\n\nsame line "]
    texts += ["".join(rng.choices(["a", "b", " ", " ", "\n", "|"], k=rng.randint(1, 400))) for _ in range(50)]
    texts.append(" ".join(f"w{n % 9001}" for n in range(30_000)))  # too many kinds of words for one number per sequence
    for text in texts:
        found = read_lines(text)
        assert (found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words) == counted(text)


def score(field, features, labels):
    own = sum((features[i] @ field.lines)[label] for i, label in enumerate(labels))
    return own + sum(field.moves[a, b] for a, b in itertools.pairwise(labels))


def test_labelling_is_the_best_of_all():
    rng = np.random.default_rng(1)
    for length in (1, 2, 7):
        field = LineField(rng.normal(size=(FEATURES, 2)), rng.normal(size=(2, 2)))
        features = rng.normal(size=(length, FEATURES))
        best = max(itertools.product((0, 1), repeat=length), key=lambda labels: score(field, features, labels))
        assert tuple(field.labels(features)) == best


def test_gradient_equals_small_differences():
    rng = np.random.default_rng(2)
    field = LineField(rng.normal(size=(FEATURES, 2)), rng.normal(size=(2, 2)))
    features, real, labels = rng.normal(size=(3, 4, FEATURES)), np.arange(4) < np.array([[4], [1], [3]]), np.array([0, 1, 1])
    features *= real[:, :, None]
    _, by_line, by_move = field.gradient(features, labels, real)
    for params, slope in ((field.lines, by_line), (field.moves, by_move)):
        for at in np.ndindex(params.shape):
            params[at] += 1e-5
            above = field.gradient(features, labels, real)[0]
            params[at] -= 2e-5
            below = field.gradient(features, labels, real)[0]
            params[at] += 1e-5
            assert abs((above - below) / 2e-5 - slope[at]) < 1e-5


def prose(rng):
    """An invented text of three lines."""
    words = ["harbour", "river", "morning", "boats", "carry", "quiet", "letters", "toward", "northern", "islands", "and", "the"]
    return "\n".join(" ".join(rng.choices(words, k=25)).capitalize() + "." for _ in range(3))


def menu(rng):
    """An invented list of links."""
    return "\n".join(" | ".join(rng.choices(["Home", "LOGIN", "Cart", "Help", "TERMS", "Shop", "News", "FAQ"], k=12)) for _ in range(3))


def test_held_out_documents(spark):
    rng = random.Random(4)
    rows = [(n, prose(rng) if n % 2 else menu(rng)) for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(100)], "doc_id long, quality int")
    field = fit_line_field(docs, labels)
    judged = line_quality(docs.filter("doc_id >= 100"), field, max_repeated=1).collect()
    assert sum(r.kept == (r.doc_id % 2 == 1) for r in judged) >= 98
    # Three lines of prose under one of a menu: most words are content.
    mixed = line_quality(spark.createDataFrame([(1, menu(rng).split("\n")[0] + "\n" + prose(rng))], "doc_id long, text string"), field)
    assert mixed.first().kept


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, 5), (1, None, 5), (None, "", 6), (2, "word " * 12, 7), (3, " ".join(f"w{n}" for n in range(200_000)), 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    field = fit_line_field(docs, spark.createDataFrame([], "doc_id long, quality int"))
    found = {(r.doc_id, r.n_words, r.base_failed, r.kept) for r in line_quality(docs, field).collect()}
    assert found == {(1, 0, True, False), (None, 0, True, False), (2, 12, True, False), (3, 200_000, False, True)}
    assert line_quality(docs.limit(0), field).collect() == []


def test_no_training_rows():
    assert train_field([], np.zeros(0, int)).labels(np.ones((3, FEATURES))).tolist() == [1, 1, 1]
