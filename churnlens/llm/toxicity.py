"""Score documents for toxicity with a weighted finite-state grammar over clauses.

A text is read clause by clause.  Lexicon transducers turn words into symbols
for insults, threats, targets, negation and reported speech; further
transducers, applied one after the other, rewrite the symbols of a clause where
they belong together, so that "you are an idiot", "not an idiot" and "he said:
idiot" become different matches.  Each kind of match has a weight, and the
weights of a document's matched clauses add up to its score.

Insults and weights are learned from labelled documents, in any language:
word beginnings that occur in toxic documents far more often than chance
allows become insult stems, and each kind of match gets the log-odds with which
it marks toxic documents.  Some beginnings also turn up in clean documents, but
hardly ever in several words of one.  Words with such doubtful stems are weaker
symbols of the same grammar: they too are matched as plain, directed, or denied
and reported, and count when they are repeated, the more so the shorter the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import bounded_sample, stored, text_of

#: Labelled documents used for learning, at most; a hash of the identifier chooses them.
MAX_LABELLED = 12_000
#: Lengths of the word beginnings that can become insult stems.
STEM_LENGTHS = range(4, 9)
#: Stems that a model learns, at most: those that mark the most documents.
MAX_STEMS = 5_000

#: Insults known without any labels, in English, German, French and Spanish.
INSULTS = ("idiot moron stupid scum worthless pathetic loser "
           "dummkopf trottel versager crétin imbécile abruti estúpido imbécil idiota").split()
#: Verbs of threats.
THREATS = ("kill hurt destroy beat burn shoot stab töten vernichten verprügeln erschießen "
           "tuer frapper détruire brûler matar golpear destruir quemar").split()
#: Words for those whom an insult or a threat can address.
TARGETS = "you your they them people du dich euch ihr tu toi vous eux tú usted ustedes ellos".split()
#: Negating words.
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie pas jamais aucun nunca ningún tampoco".split()
#: Verbs that report someone else's words.
REPORTS = "said says wrote called quoted sagte schrieb nannte zitierte dit écrit appelé dijo escribió llamó".split()

#: Transducers over a clause's symbols in the order in which they are composed.  Words: I insult, V threat,
#: T target, N negation, R report, W doubtful insult, - other.  Matches: q reported, n negated, d directed, p plain insult, t threat;
#: of doubtful insults: x reported or negated, e directed, w plain.
REWRITES = [(re.compile(pattern), to) for pattern, to in [
    (r"(?<=R)[^I]{0,8}I", "q"),
    (r"N[^IV]{0,2}[IV]", "n"),
    (r"V[^I]{0,3}T|T[^I]{0,3}V", "t"),
    (r"T[^I]{0,3}I|I[^I]{0,1}T", "d"),
    (r"I", "p"),
    (r"(?<=R)[-TNV]{0,8}W|N[-TR]{0,2}W", "x"),
    (r"T[-NRV]{0,3}W|W[-NRV]?T", "e"),
    (r"W", "w"),
]]
#: Log-odds of each kind of match before any label is seen, and how many documents that belief counts for.
PRIOR_WEIGHTS = {"q": 0.5, "n": 0.5, "t": 4.0, "d": 4.0, "p": 3.0}
PRIOR_DOCUMENTS = 2.0
#: How much each kind of doubtful match speaks for a toxic document, beside its being there, before any label is seen,
#: and how many matches that belief counts for.
PRIOR_LEANS = {"x": -2.0, "e": 0.5, "w": 0.0}
PRIOR_MATCHES = 5.0
PRIOR_TOXIC = 0.1

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE = re.compile(r"[^.!?;\n]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Insult stems, the weight of each kind of match and the log-odds of a document without any.

    ``usual`` and ``chance`` are how many words with ``doubtful`` stems toxic
    documents that repeat them and clean documents hold per character, and
    ``leans`` the log-odds of each kind of their matches between the two.
    """

    stems: tuple[str, ...]
    weights: dict[str, float]
    bias: float
    doubtful: tuple[str, ...] = ()
    usual: float = 1e-3
    chance: float = 1e-3
    leans: dict[str, float] = field(default_factory=lambda: dict(PRIOR_LEANS))

    def matcher(self):
        """A function from a text to the kinds of its matches, one symbol each."""
        def beginnings(stems: tuple[str, ...]) -> str:
            return "|".join(map(re.escape, sorted(stems))) or "(?!)"

        insult, doubtful = re.compile(beginnings(self.stems)), re.compile(beginnings(self.doubtful))
        hit = re.compile(rf"(?<!\w)(?:{insult.pattern}|{doubtful.pattern}|(?:{'|'.join(THREATS)})(?!\w))")
        symbols = {word: symbol for words, symbol in ((TARGETS, "T"), (NEGATIONS, "N"), (REPORTS, "R"), (THREATS, "V"))
                   for word in words}

        def symbol(word: str, seen: set[str]) -> str:
            if insult.match(word):
                return "I"
            if doubtful.match(word) and word not in seen:
                seen.add(word)
                return "W"
            return symbols.get(word, "-")

        def matches(text: str) -> str:
            text, found, end, seen = text.lower(), [], 0, set()
            while at := hit.search(text, end):
                start = max(text.rfind(mark, end, at.start()) for mark in ".!?;\n") + 1
                clause = CLAUSE.search(text, max(start, end))
                end = max(clause.end(), at.end())
                line = "".join(symbol(w, seen) for w in WORD.findall(text[max(start, 0):end]))
                for pattern, to in REWRITES:
                    line = pattern.sub(to, line)
                found += [s for s in line if s in PRIOR_WEIGHTS or s in PRIOR_LEANS]
            return "".join(found)

        return matches

    def score(self, matches: str, length: int) -> float:
        """Probability that a document of ``length`` characters with these matches is toxic."""
        odds = self.bias + sum(self.weights[m] for m in matches if m in self.weights)
        doubtful = [self.leans[m] for m in matches if m in self.leans]
        if len(doubtful) > 1:
            # How much likelier these are at the usual rate of toxic documents than by chance.
            odds += max(0.0, len(doubtful) * math.log(self.usual / self.chance) + sum(doubtful)
                        - length * (self.usual - self.chance))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """``doc_id, text, toxic`` of at most ``MAX_LABELLED`` labelled documents, one of each group of near copies.

    Copies of one toxic document would make all its words look toxic.  A
    document is left out when a document with a smaller identifier shares one of
    its four smallest-hash word triples.
    """
    @F.pandas_udf("array<long>")
    def signature(texts: pd.Series) -> pd.Series:
        def smallest(text: str) -> list[int]:
            words = text.lower().split()
            hashes = np.fromiter((xxhash.xxh64_intdigest(" ".join(t)) for t in zip(words, words[1:], words[2:])), np.uint64)
            if not len(hashes):
                hashes = np.array([xxhash.xxh64_intdigest(" ".join(words))], np.uint64)
            odd = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
            return [int(v) for v in (hashes[:, None] * odd).min(axis=0).view(np.int64)]
        return texts.map(smallest)

    usable = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("doc_id")).agg(F.max(label_col).cast("int").alias("toxic")))
    chosen = bounded_sample(usable, MAX_LABELLED, "doc_id")
    texts = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text")).join(F.broadcast(chosen), "doc_id")
    signed = stored(texts.withColumn("signature", signature("text")), "toxicity-sample")
    bands = signed.select("doc_id", F.posexplode("signature").alias("band", "value"))
    first = bands.groupBy("band", "value").agg(F.min("doc_id").alias("first"))
    copies = bands.join(first, ["band", "value"]).filter("first < doc_id").select("doc_id").distinct()
    return signed.join(copies, "doc_id", "left_anti").select("doc_id", "text", "toxic")


def insult_stems(sample: DataFrame, toxic: int, clean: int) -> tuple[list[str], list[str]]:
    """Word beginnings that occur in toxic documents too often to be there by chance, certain and doubtful ones.

    One word with a certain stem marks a document; a doubtful stem marks it when
    at least two different words begin with it.
    """
    kinds = ["toxic", "clean", "toxic_repeated", "clean_repeated"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {kind: Counter() for kind in kinds}
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                stems = Counter(w[:n] for w in set(WORD.findall(text.lower())) for n in STEM_LENGTHS if len(w) >= n)
                kind = "toxic" if label > 0 else "clean"
                seen[kind].update(stems.keys())
                seen[kind + "_repeated"].update(s for s, words in stems.items() if words > 1)
        stems = list(seen["toxic"].keys() | seen["clean"].keys())
        if stems:
            yield pd.DataFrame({"stem": stems, **{kind: [seen[kind][s] for s in stems] for kind in kinds}})

    counts = (sample.select("text", "toxic").mapInPandas(count, "stem string, " + ", ".join(f"{k} long" for k in kinds))
              .groupBy("stem").agg(*[F.sum(k).alias(k) for k in kinds]))
    counts = stored(counts, "toxicity-stems")
    # A stem in k documents lies in toxic ones only with probability share^k; all stems are tried at once.
    share = toxic / max(1, toxic + clean)
    needed = max(3.0, (math.log(max(1, counts.count())) + 1) / -math.log(min(max(share, 1e-6), 0.9)))
    certain = (F.col("toxic") >= needed) & (F.col("clean") <= 0.1 * F.col("toxic"))
    doubtful = (F.col("toxic_repeated") >= 2 * needed) & (F.col("clean_repeated") <= 0.25 * F.col("toxic_repeated"))
    found = counts.filter(certain | doubtful).select(
        "stem", certain.alias("certain"), F.when(certain, F.col("toxic")).otherwise(F.col("toxic_repeated")).alias("marked"))
    found = found.orderBy(F.desc("marked"), "stem").limit(MAX_STEMS).collect()
    rows = {r["stem"]: r["marked"] for r in found}
    # Of beginnings that mark the same documents only the longest says what was learned.
    longer = {s[:n] for s, k in rows.items() for n in STEM_LENGTHS if n < len(s) and k >= 0.95 * rows.get(s[:n], math.inf)}
    kept = {s: k for s, k in rows.items() if s not in longer}
    # What is left of a stem's longer forms adds chance finds only.
    widest = {s for s, k in kept.items() if not any(kept.get(s[:n], 0) >= k for n in STEM_LENGTHS if n < len(s))}
    return ([r["stem"] for r in found if r["certain"] and r["stem"] in widest],
            [r["stem"] for r in found if not r["certain"] and r["stem"] in widest])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Learn insult stems and match weights from ``labels(id_col, label_col)`` over ``docs``.

    Unlabelled documents, NULL labels and labels of unknown documents are
    ignored.  Without any usable label the model knows the built-in insults only.
    """
    sample = stored(labelled_sample(docs, labels, id_col, text_col, label_col), "toxicity-distinct")
    sizes = {int(r["toxic"] > 0): r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    certain, doubtful = insult_stems(sample, toxic, clean)
    stems, doubtful = tuple(sorted({*INSULTS, *certain})), tuple(sorted(doubtful))
    matcher = ToxicityModel(stems, PRIOR_WEIGHTS, 0.0, doubtful).matcher

    @F.pandas_udf("string")
    def kinds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matches = matcher()
        for texts in batches:
            yield texts.map(matches).astype(object)

    read = sample.select((F.col("toxic") > 0).cast("int").alias("toxic"), F.length("text").alias("chars"), kinds("text").alias("found"))
    words = F.length(F.regexp_replace("found", f"[^{''.join(PRIOR_LEANS)}]", ""))
    # Clean documents show how often doubtful stems occur by chance, toxic ones that repeat them how often otherwise.
    counted = (F.col("toxic") == 0) | (words > 1)
    totals = {r["toxic"]: r for r in read.groupBy("toxic").agg(
        *[F.count_if(F.col("found").contains(kind)).alias(kind) for kind in PRIOR_WEIGHTS],
        *[F.sum(F.when(counted, F.length(F.regexp_replace("found", f"[^{kind}]", "")))).alias(kind) for kind in PRIOR_LEANS],
        F.sum(F.when(counted, words)).alias("words"), F.sum(F.when(counted, F.col("chars"))).alias("chars")).collect()}
    seen = {(kind, label): row[kind] for label, row in totals.items() for kind in PRIOR_WEIGHTS}
    chance, usual = (((totals[label]["words"] or 0) + 1) / ((totals[label]["chars"] or 0) + 1_000) if label in totals else 1e-3
                     for label in (0, 1))
    prior = (toxic + PRIOR_TOXIC * 10) / (toxic + clean + 10)
    bias = math.log(prior / (1 - prior))
    weights = {}
    for kind, weight in PRIOR_WEIGHTS.items():
        believed = 1 / (1 + math.exp(-weight - bias))
        odds = ((seen.get((kind, 1), 0) + PRIOR_DOCUMENTS * believed)
                / (seen.get((kind, 0), 0) + PRIOR_DOCUMENTS * (1 - believed)))
        weights[kind] = math.log(odds) - bias
    matched = {(kind, label): (totals[label][kind] or 0) if label in totals else 0 for kind in PRIOR_LEANS for label in (0, 1)}
    leans = {}
    for kind, lean in PRIOR_LEANS.items():
        share = (matched[kind, 0] + matched[kind, 1] + 1) / (sum(matched.values()) + len(PRIOR_LEANS))
        clean_share, toxic_share = (
            (matched[kind, label] + PRIOR_MATCHES * share * believed) / (sum(matched[k, label] for k in PRIOR_LEANS) + PRIOR_MATCHES)
            for label, believed in ((0, 1.0), (1, math.exp(lean))))
        leans[kind] = math.log(toxic_share / clean_share)
    return ToxicityModel(stems, weights, bias, doubtful, max(usual, chance), chance, leans)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the toxicity score, 0 to 1, of every whole text; NULL text counts as empty.

    Texts without a match get the share of toxic documents among the labelled ones.
    Repeated rows all stay.  A column that is already named ``score_col`` is replaced.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matches = model.matcher()
        for texts in batches:
            yield texts.map(lambda text: model.score(matches(text), len(text))).astype("float64")

    return docs.withColumn(score_col, score(text_of(text_col)))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows whose score is below ``threshold``, with all their columns."""
    return with_toxicity(docs, model, text_col, "__score").filter(F.col("__score") < threshold).drop("__score")
