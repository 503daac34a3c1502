"""Extract the main text of web pages with boosted trees over the nodes of their element tree.

Every block element is a node with features of its subtree's text density,
attribute tokens, depth and siblings.  Gradient-boosted regression trees give
each node the log-odds that its text belongs to the article.  Decoding is
hierarchical: a node is kept only if that pays for itself and its descendants
together, and nothing below a rejected node is kept, so choices never contradict
each other.

The trees learn from pages whose markup names its parts (``article``, ``nav``,
``class="ad"`` and so on).  Each training page counts twice, once with these names
hidden, so that pages without them are judged by density and position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import bounded_sample, text_of

#: Pages used for training, at most; a hash of the page chooses them.
MAX_PAGES = 2_000
TREES, DEPTH, RATE, BINS = 40, 3, 0.3, 32

#: Elements that form blocks of their own.
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody "
             "td tfoot th thead tr ul".split())
#: Elements whose content is never text of the page.
SILENT = set("script style head title noscript template iframe object svg canvas select datalist option button textarea audio video".split())
#: Those that only their own end tag ends; the end of the element around them ends the others too.
HOLDING = set("script style head title noscript template iframe object svg select textarea".split())
#: Elements that leave an open head open; any other, or a text, begins the body.
IN_HEAD = set("html head base link meta title style script noscript template".split())
#: Blocks that end an open paragraph, list item or cell of the same kind.
CLOSED_BY_SAME = set("p li dt dd tr td th".split())
#: Attribute and element tokens of menus, notices, adverts, forms and comments.
ASIDE_TOKENS = set("nav navigation navbar menu header footer aside sidebar ad ads advert adverts advertisement banner promo "
                   "sponsor sponsored cookie cookies consent notice popup modal form comment comments reply replies disqus "
                   "related recommended share sharing social breadcrumb breadcrumbs newsletter subscribe signup login "
                   "search widget copyright legal pagination pager toolbar masthead".split())
#: Attribute and element tokens of articles.
ARTICLE_TOKENS = set("article main content post story entry text".split())
#: Those that begin an article even inside a part named otherwise; footers and comments have a "content" or "text" too.
ARTICLE_STARTS = {"article", "main"}
#: Class names that tell what else a page has, not what the element is.
LAYOUT = re.compile(r"\b(?:has|with|without|no)[-_]+[a-z]+")
HIDEABLE = 4


class PageNodes(HTMLParser):
    """Collects a page's block elements and texts.

    ``nodes`` holds [parent, tokens, depth, characters, characters in links,
    blocks below] per block, ``texts`` the page's text with its node in page order.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes: list[list] = [[-1, frozenset(), 0, 0, 0, 0]]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.texts: list[tuple[int, str]] = []
        # Elements open inside a silent one, itself first.
        self.silent: list[str] = []
        self.links = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.silent == ["head"] and tag not in IN_HEAD:
            self.silent.clear()
        if tag in SILENT or self.silent and tag in BLOCKS:
            self.silent.append(tag)
        if tag == "a":
            self.links = 1
        elif tag == "br":
            self.texts.append((self.open[-1][1], " "))
        if tag not in BLOCKS or self.silent:
            return
        if self.open[-1][0] == "p" or tag in CLOSED_BY_SAME and self.open[-1][0] == tag:
            self.open.pop()
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role", "itemprop", "aria-label"))
        named = "" if tag in ("html", "body") else LAYOUT.sub(" ", named.lower())
        parent = self.open[-1][1]
        tokens = frozenset(re.findall(r"[a-z]+", f"{tag} {named}"))
        self.open.append((tag, len(self.nodes)))
        self.nodes.append([parent, tokens, self.nodes[parent][2] + 1, 0, 0, 0])

    def handle_endtag(self, tag):
        around = tag in BLOCKS and any(t == tag for t, _ in self.open)
        if tag in self.silent:
            # The innermost one of that name ends, with all that is open in it.
            del self.silent[len(self.silent) - 1 - self.silent[::-1].index(tag):]
            return
        if self.silent and (not around or HOLDING & set(self.silent)):
            return
        self.silent.clear()
        if tag == "a":
            self.links = 0
        if around:
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data):
        if self.silent == ["head"] and data.strip():
            self.silent.clear()
        if not self.silent:
            node = self.open[-1][1]
            self.texts.append((node, data))
            self.nodes[node][3] += len(data)
            self.nodes[node][4] += len(data) * self.links


def node_features(nodes: list[list]) -> np.ndarray:
    """One row per node; the last ``HIDEABLE`` columns tell what the markup says of it and of the nearest named part it lies in."""
    n = len(nodes)
    parent = np.array([x[0] for x in nodes])
    total = np.array([x[3:6] for x in nodes], float)
    children, place = np.zeros(n), np.zeros(n)
    for i in range(1, n):
        place[i] = children[parent[i]]
        children[parent[i]] += 1
    own = total[:, 0].copy()
    for i in range(n - 1, 0, -1):
        total[parent[i]] += total[i] + (0, 0, 1)
    hints = np.array([(len(x[1] & ASIDE_TOKENS), len(x[1] & ARTICLE_TOKENS)) for x in nodes], float)
    inside = hints.copy()
    for i in range(1, n):
        aside, article = hints[i] > 0
        if not aside and (not article or inside[parent[i], 0] and not nodes[i][1] & ARTICLE_STARTS):
            inside[i] = inside[parent[i]]
    siblings = children[parent]
    return np.column_stack([
        np.log1p(total[:, 0]), np.log1p(own), total[:, 1] / np.maximum(1, total[:, 0]),
        np.log1p(total[:, 0] / (1 + total[:, 2])), np.array([x[2] for x in nodes]), np.log1p(siblings),
        place / np.maximum(1, siblings - 1), total[:, 0] / np.maximum(1, total[parent, 0]), hints, inside])


def named_labels(features: np.ndarray) -> np.ndarray:
    """1 for nodes in a named article, 0 for nodes in named other parts, -1 where the markup says neither."""
    aside, article = features[:, -2] > 0, features[:, -1] > 0
    return np.where(aside, 0, np.where(article, 1, -1))


class BoostedTrees:
    """Gradient boosting for the logistic loss with regression trees of fixed depth over binned features."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in features.T]
        share = np.clip(labels.mean(), 0.05, 0.95)
        self.base, self.trees = float(np.log(share / (1 - share))), []
        binned = self.binned(features)
        scores = np.full(len(labels), self.base)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-scores))
            self.trees.append(self.grow(binned, labels - chance, chance * (1 - chance)))
            scores += self.apply(self.trees[-1], binned)

    def binned(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(cut, c, side="left") for cut, c in zip(self.cuts, features.T)])

    @staticmethod
    def grow(binned: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(feature, bin)`` of each inner node, in heap order, and the leaves' values."""
        splits, node = np.zeros((2 ** DEPTH - 1, 2), int), np.zeros(len(binned), int)
        for at in range(2 ** DEPTH - 1):
            mine = np.flatnonzero(node == at)
            best = 0.0
            for f in range(binned.shape[1]):
                g, h = (np.bincount(binned[mine, f], v[mine], BINS).cumsum() for v in (gradient, weight))
                gain = g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                if gain.max() > best + 1e-9:
                    best, splits[at] = gain.max(), (f, gain.argmax())
            if not best:
                splits[at] = (0, BINS)
            node[mine] = 2 * at + 1 + (binned[mine, splits[at, 0]] > splits[at, 1])
        leaf = node - (2 ** DEPTH - 1)
        sums = [np.bincount(leaf, v, 2 ** DEPTH) for v in (gradient, weight)]
        return splits, RATE * sums[0] / (sums[1] + 1)

    @staticmethod
    def apply(tree: tuple[np.ndarray, np.ndarray], binned: np.ndarray) -> np.ndarray:
        splits, values = tree
        node, rows = np.zeros(len(binned), int), np.arange(len(binned))
        for _ in range(DEPTH):
            node = 2 * node + 1 + (binned[rows, splits[node, 0]] > splits[node, 1])
        return values[node - (2 ** DEPTH - 1)]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        binned = self.binned(features)
        return self.base + sum(self.apply(tree, binned) for tree in self.trees)


def kept_nodes(nodes: list[list], odds: np.ndarray) -> list[bool]:
    """The choice with the largest total log-odds in which no node is kept below a rejected one.

    Only nodes with text of their own have a say; the others follow what they hold.
    """
    worth = [float(o) if node[3] else 0.0 for node, o in zip(nodes, odds)]
    for i in range(len(nodes) - 1, 0, -1):
        worth[nodes[i][0]] += max(0.0, worth[i])
    keep = [True] * len(nodes)
    for i in range(1, len(nodes)):
        keep[i] = keep[nodes[i][0]] and worth[i] > 0
    return keep


def fit_main_text(pages: DataFrame, html_col: str = "html") -> BoostedTrees | None:
    """Train on a bounded sample of pages; None if no sampled page names its parts.

    The pages should differ in length: from pages all alike, the trees may learn how long
    a menu or an article is and misjudge pages of other lengths.
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"features": [node_features(PageNodes(html).nodes).tobytes() for html in batch["html"]]})

    sample = bounded_sample(pages.select(text_of(html_col).alias("html")), MAX_PAGES, "html")
    rows = [np.frombuffer(r["features"]) for r in sample.mapInPandas(describe, "features binary").collect()]
    if not rows:
        return None
    features = np.concatenate(rows).reshape(-1, node_features([[-1, frozenset(), 0, 0, 0, 0]]).shape[1])
    labels = named_labels(features)
    features, labels = features[labels >= 0], labels[labels >= 0]
    if not len(labels):
        return None
    hidden = features.copy()
    hidden[:, -HIDEABLE:] = 0
    return BoostedTrees(np.concatenate([features, hidden]), np.concatenate([labels, labels]).astype(float))


def with_main_text(pages: DataFrame, model: BoostedTrees | None, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Add the main text of every whole page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks follow each other in page order, joined by one space.  NULL
    and empty pages, and pages without an article, have the empty text.  Without
    a model, everything but scripts, styles and the like is kept.  Equal pages get
    equal texts, in a row each, and a column called ``out_col`` is replaced.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = []
            for at in range(0, len(batch), 500):
                parsed = [PageNodes(html) for html in batch.iloc[at:at + 500]]
                odds = model and model.log_odds(np.concatenate([node_features(p.nodes) for p in parsed]))
                for page in parsed:
                    keep = [True] * len(page.nodes)
                    if model:
                        own, odds = odds[:len(page.nodes)], odds[len(page.nodes):]
                        keep = kept_nodes(page.nodes, own)
                    words, last = [], None
                    for node, text in page.texts:
                        if keep[node]:
                            words.append(text if node == last else " " + text)
                        last = node
                    found.append(" ".join("".join(words).split()))
            yield pd.Series(found, dtype=object)

    return pages.withColumn(out_col, extract(text_of(html_col)))
