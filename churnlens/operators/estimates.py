"""Approximate operators for very large snapshots.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) are merged from per-task partial results, so their cost grows
with the data but their shuffled state does not.  Samples are Bernoulli
draws per row, reproducible for a given seed and input layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of the distinct-count sketch (1 %).
DISTINCT_RSD = 0.01
# Buckets of the per-group distinct-count sketch as a power of two (0.8 % standard error).
SKETCH_LOG2_BUCKETS = 14
# Rank accuracy of the quantile sketch: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, key: str, by: Sequence[str] = (), name: str = "approx_distinct",
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL values of ``key`` (per group of ``by``)."""
    agg = F.approx_count_distinct(key, rsd).alias(name)
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def approx_distinct_per_group(df: DataFrame, key: str, by: Sequence[str], *,
                              name: str = "approx_distinct", rows_name: str = "rows",
                              log2_buckets: int = SKETCH_LOG2_BUCKETS) -> DataFrame:
    """Estimated distinct non-NULL ``key`` values per group, with exact row counts.

    The sketch starts as a plain list of hashes, so small groups come out exact
    in the same single pass as large ones.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(key, log2_buckets))
    return df.groupBy(*by).agg(F.coalesce(sketch, F.lit(0)).cast("bigint").alias(name),
                               F.count(F.lit(1)).alias(rows_name))


def approx_quantiles(df: DataFrame, value: str, probabilities: Sequence[float], by: Sequence[str] = (),
                     names: Sequence[str] | None = None,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of ``value`` per group, with the exact count ``n``."""
    names = names or [f"p{round(p * 100)}" for p in probabilities]
    rows = df.where(F.col(value).isNotNull())
    q = F.percentile_approx(value, list(probabilities), accuracy).alias("__q")
    grouped = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q)
    return grouped.select(*by, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, *, floor_share: float = 0.0075, tracked: int = 10_000,
                  name: str = "approx_rows") -> DataFrame:
    """Values of ``key`` that hold at least ``floor_share`` of all rows, in one pass.

    A frequent-items sketch tracks ``tracked`` values, so a count is off by a few
    rows in ``tracked`` at most; every task sends its sketch, not its rows.  NULL
    keys count toward the total but are never reported.
    """
    most = int(1 / floor_share) + 1
    found = df.agg(F.count(F.lit(1)).alias("__total"),
                   F.expr(f"approx_top_k(`{key}`, {most}, {tracked})").alias("__top"))
    rows = found.select("__total", F.explode("__top").alias("__item"))
    return (rows.select(F.col("__item.item").alias(key), F.col("__item.count").alias(name), "__total")
            .where(F.col(key).isNotNull() & (F.col(name) >= F.col("__total") * floor_share))
            .select(key, name, (F.col(name) * 100.0 / F.col("__total")).alias("share_pct")))


def stratified_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row drawn independently with probability ``fraction``, in every stratum alike.

    With the same probability in all strata a per-row Bernoulli draw is
    exactly a stratified draw, and it needs no list of strata up front.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
