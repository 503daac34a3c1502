"""Exact search for the vectors with the largest inner products, by pivot-table elimination.

Distances from every vector to a few pivots are computed once.  For a query q,
a candidate x and a pivot p, |d(q,p) - d(x,p)| is a lower bound on d(q,x), and the
largest bound over all pivots limits the inner product from above.  A task looks
at its candidates in the order of that limit and stops as soon as no further one
can enter the best k, so the result is exact.

Candidates and queries are sorted by their nearest pivot and their distance from it
and kept in blocks of bounded size; a task meets one block of each.  A block knows how
near and far its vectors are from every pivot, which limits all their products at once.  Each
block of queries first meets the most promising candidates; what it finds there rules out
every block whose limit is lower.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.storage import bounded_sample, stored

#: Vectors in a block of candidates and of queries, about.
CANDIDATE_BLOCK, QUERY_BLOCK = 8_192, 1_024
#: Pivots, chosen far from each other among a sample of this many vectors.
PIVOTS, PIVOT_SAMPLE = 16, 1_000

#: Steps in which the distance from the nearest pivot is told apart.
RINGS = 256
#: Blocks whose limits are compared with a block of queries at once.
LIMITS_AT_ONCE = 4_096

BLOCK = "block long, ids binary, vectors binary, distances binary, near binary, far binary, norm double"


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, the components as floor(scale · x), for vectors that are whole and finite."""
    x = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & x.isNotNull() & F.forall(
        x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("double"))
    return vectors.filter(F.coalesce(usable, F.lit(False))).select(F.col(id_col).alias("vec_id"), whole.alias("v"))


def choose_pivots(rows: DataFrame, width: int) -> np.ndarray:
    """Pivots picked from a bounded sample, each the farthest from those before it."""
    sample = bounded_sample(rows, PIVOT_SAMPLE, "vec_id").select("v").collect()
    points = matrix([r["v"] for r in sample], width)
    chosen, nearest = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < min(PIVOTS, len(points)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def matrix(vectors: list, width: int) -> np.ndarray:
    """Rows of equal width; a shorter vector has zeros for the components it lacks."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def in_blocks(rows: DataFrame, pivots: np.ndarray, width: int, size: int) -> DataFrame:
    """Blocks of vectors that lie close together, with their table of pivot distances.

    ``near`` and ``far`` are the least and greatest distance from each pivot, ``norm`` is the greatest squared length.
    """
    kind = dict(rows.dtypes)["vec_id"]

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = distances_to(pivots, matrix(list(batch["v"]), width))
            yield batch.assign(cell=apart.argmin(axis=1).astype(np.int32), distance=apart.min(axis=1))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        v = matrix(list(block["v"]), width)
        apart = distances_to(pivots, v)
        return pd.DataFrame([(block["block"].iloc[0], block["vec_id"].to_numpy(np.int64).tobytes(), v.tobytes(), apart.tobytes(), apart.min(axis=0).tobytes(),
                              apart.max(axis=0).tobytes(), float((v * v).sum(axis=1).max()))], columns=[c.split()[0] for c in BLOCK.split(", ")])

    placed = stored(rows.dropDuplicates(["vec_id", "v"]).mapInPandas(locate, f"vec_id {kind}, v array<double>, cell int, distance double"), "vectors")
    farthest = placed.agg(F.max("distance")).first()[0] or 1.0
    placed = placed.withColumn("ring", F.floor(F.col("distance") * ((RINGS - 1) / farthest)))
    # One row per pivot and ring, so these are few.  They are dealt to blocks in order; a ring with more rows than a block is split.
    rings = placed.groupBy("cell", "ring").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("cell", "ring").rowsBetween(Window.unboundedPreceding, -1))
    dealt = rings.select("cell", "ring", F.floor(F.coalesce(earlier, F.lit(0)) / size).alias("number"), F.ceil(F.col("n") / size).alias("parts"))
    return (placed.join(F.broadcast(dealt), ["cell", "ring"])
            .withColumn("block", F.shiftleft("number", 24) + F.pmod(F.xxhash64("vec_id"), F.col("parts")))
            .select("block", "vec_id", "v").groupBy("block").applyInPandas(pack, BLOCK))


def distances_to(pivots: np.ndarray, v: np.ndarray) -> np.ndarray:
    """The distance of each row of ``v`` from each pivot."""
    return np.stack([np.linalg.norm(v - p, axis=1) for p in pivots], axis=1)


def product_limits(norms: np.ndarray, distances: np.ndarray, near: np.ndarray, far: np.ndarray, largest: np.ndarray) -> np.ndarray:
    """For each query and block, what no inner product of the two exceeds."""
    apart = np.zeros((len(norms), len(largest)))
    for d, low, high in zip(distances.T, near.T, far.T):
        np.maximum(apart, np.maximum(d[:, None] - high, low - d[:, None]), out=apart)
    both = norms[:, None] + largest
    # A little more than the exact limit, for the rounding of the distances.
    return (both - apart * apart) / 2 + 1e-6 * both + 1e-3


def best_of_block(query: tuple, block: tuple, k: int) -> list[tuple]:
    """``(query_id, vec_id, score)`` of each query's best k identifiers in a block."""
    (q_ids, q, q_far), (ids, x, far) = query, block
    q_norms, norms, found = (q * q).sum(axis=1), (x * x).sum(axis=1), []
    shared = len(np.unique(ids)) < len(ids)

    def best(looked_at: np.ndarray, scores: np.ndarray) -> np.ndarray:
        ranked = np.lexsort((ids[looked_at], -scores))
        if shared:
            ranked = ranked[np.sort(np.unique(ids[looked_at][ranked], return_index=True)[1])]
        return ranked[:k]

    for q_id, vector, distances, norm in zip(q_ids, q, q_far, q_norms):
        apart = np.abs(far - distances).max(axis=1)
        # A little more than the exact limit, for the rounding of the distances.
        limit = (norm + norms - apart * apart) / 2 + 1e-6 * (norm + norms) + 1e-3
        order = np.argsort(-limit, kind="stable")
        order = order[ids[order] != q_id]
        scores, top, done, step = np.empty(0), (), 0, 8 * k
        while done < len(order):
            scores = np.concatenate([scores, x[order[done:done + step]] @ vector])
            done, step = min(len(order), done + step), step * 4
            top = best(order[:done], scores)
            if done < len(order) and len(top) == k and limit[order[done]] < scores[top[-1]]:
                break
        found += [(int(q_id), int(ids[order[i]]), int(scores[i])) for i in top]
    return found


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The k candidates with the largest inner product for each query, exactly.

    Components x become the integer floor(scale · x).  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank by the smaller
    ``vec_id``.  Rows that share an identifier are one candidate and one query:
    repeated rows change nothing, and where their vectors differ, the largest
    product of any of them is the score.  A query never finds rows with its own identifier, and gets fewer
    rows if there are fewer candidates.  Rows without identifier and vectors that
    are NULL or hold a NULL or non-finite component take no part, and a vector
    shorter than others counts zeros for what it lacks.  Scores are exact below 2⁵³.
    """
    rows, asked = (quantised(df, id_col, vector_col, scale) for df in (vectors, queries))
    result = "query_id long, vec_id long, score long"
    width = rows.agg(F.max(F.size("v"))).first()[0]
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, asked.agg(F.max(F.size("v"))).first()[0] or 0)
    pivots = choose_pivots(rows, width)
    candidates = stored(in_blocks(rows, pivots, width, CANDIDATE_BLOCK), "vector-blocks")
    asked = stored(in_blocks(asked, pivots, width, QUERY_BLOCK), "query-blocks").withColumnsRenamed({
        c.split()[0]: f"q_{c.split()[0]}" for c in BLOCK.split(", ")})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def read(row: pd.Series, prefix: str) -> tuple:
            return (np.frombuffer(row[prefix + "ids"], np.int64), np.frombuffer(row[prefix + "vectors"]).reshape(-1, width),
                    np.frombuffer(row[prefix + "distances"]).reshape(-1, len(pivots)))
        for batch in batches:
            for _, row in batch.iterrows():
                yield pd.DataFrame(best_of_block(read(row, "q_"), read(row, ""), k), columns=["query_id", "vec_id", "score"])

    def searched(pairs: DataFrame) -> DataFrame:
        """The best of each pair of blocks; a task takes one pair at a time."""
        full = pairs.join(candidates, "block").join(asked, "q_block").select("ids", "vectors", "distances", "q_ids", "q_vectors", "q_distances")
        return full.repartition(max(1, min(pairs.count(), 10_000))).mapInPandas(search, result)

    first = stored(first_pairs(candidates, asked, len(pivots)), "first-pairs")
    found = stored(searched(first), "first-matches")
    score = F.sort_array(F.collect_list("score"), asc=False)
    reached = found.groupBy("query_id").agg(F.get(score, F.lit(k - 1)).alias("reached")).filter("reached is not null")
    others = stored(promising_pairs(candidates, asked, len(pivots), reached).join(first, ["q_block", "block"], "left_anti"), "further-pairs")
    best = found.unionByName(searched(others))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _with_limits(candidates: DataFrame, asked: DataFrame) -> DataFrame:
    """Every block of queries beside the ranges of all blocks of candidates, some thousand ranges in a row; no vector of theirs is read."""
    packs = candidates.groupBy(F.pmod(F.xxhash64("block"), F.lit(1 + candidates.count() // LIMITS_AT_ONCE)).alias("pack")).agg(
        F.collect_list(F.struct("block", "near", "far", "norm")).alias("blocks"))
    return asked.crossJoin(packs.select("blocks"))


def _limits(row: pd.Series, pivots: int, expected: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The blocks in a row of ``_with_limits``, and the limit for each query and block, or what to expect of the block's middle."""
    near, far = (np.frombuffer(b"".join(b[c] for b in row["blocks"])).reshape(-1, pivots) for c in ("near", "far"))
    if expected:
        near = far = (near + far) / 2
    distances = np.frombuffer(row["q_distances"]).reshape(-1, pivots)
    vectors = np.frombuffer(row["q_vectors"]).reshape(len(distances), -1)
    largest = np.array([b["norm"] for b in row["blocks"]])
    return np.array([b["block"] for b in row["blocks"]]), product_limits((vectors * vectors).sum(axis=1), distances, near, far, largest)


def first_pairs(candidates: DataFrame, asked: DataFrame, pivots: int) -> DataFrame:
    """``q_block`` and ``block``, for each block of queries the candidates that promise the highest products on average."""
    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                blocks, limits = _limits(row, pivots, expected=True)
                mean = limits.mean(axis=0)
                yield pd.DataFrame({"q_block": [row["q_block"]], "block": [blocks[mean.argmax()]], "mean": [mean.max()]})

    chosen = _with_limits(candidates, asked).select("q_block", "q_vectors", "q_distances", "blocks").mapInPandas(
        choose, "q_block long, block long, mean double")
    return chosen.groupBy("q_block").agg(F.max_by("block", F.struct("mean", "block")).alias("block"))


def promising_pairs(candidates: DataFrame, asked: DataFrame, pivots: int, reached: DataFrame) -> DataFrame:
    """``q_block`` and ``block`` wherever a query could still find better than its k-th best score so far, in ``reached``."""
    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                blocks, limits = _limits(row, pivots)
                known = {r["query_id"]: r["reached"] for r in row["scores"]}
                least = np.array([known.get(i, -np.inf) for i in np.frombuffer(row["q_ids"], np.int64).tolist()])
                open_ = blocks[(limits >= least[:, None]).any(axis=0)]
                yield pd.DataFrame({"q_block": row["q_block"], "block": open_})

    # A block of queries has a bounded number of scores.
    ids = asked.select("q_block", "q_ids").mapInPandas(
        lambda batches: (pd.DataFrame({"q_block": r.q_block, "query_id": np.frombuffer(r.q_ids, np.int64)}) for b in batches for r in b.itertuples()),
        "q_block long, query_id long")
    scores = ids.join(reached, "query_id").groupBy("q_block").agg(F.collect_set(F.struct("query_id", "reached")).alias("scores"))
    known = asked.join(scores, "q_block", "left").withColumn("scores", F.coalesce("scores", F.array().cast(scores.schema["scores"].dataType)))
    return _with_limits(candidates, known).select("q_block", "q_ids", "q_vectors", "q_distances", "scores", "blocks").mapInPandas(
        choose, "q_block long, block long")
