"""Segment operators: shares, rates, value lost, profiles and top-k.

Each operator groups with ``groupBy`` (partial aggregation before the
shuffle, so a hot group is combined map-side) and, where a share of a column
total is needed, attaches the total of the aggregated rows through a
one-row cross join.  The one-row side is broadcast; its size is one row by
construction, and no table-sized data ever passes through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.exact import ceil_money, ceil_ratio, money_ratio, round_ratio

Grouping = Sequence[Column | str]
_TOTAL = "__column_total"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _key_count(key: str | None) -> Column:
    return F.count(F.lit(1)) if key is None else F.count(F.col(key))


def share_of_total(groups: DataFrame, value: str, name: str, rounding: int | str = 1,
                   within: Sequence[str] | None = None) -> DataFrame:
    """Add ``name`` = 100 × ``value`` ÷ its total over all rows.

    ``within`` takes the total among rows that agree in the named columns instead; no
    names mean all rows, in one task.

    ``rounding`` is a number of places (half away from zero) or ``"ceil"``.
    The total is taken from unrounded whole numbers; a zero total gives NULL.
    """
    if within is not None:
        # Few aggregated rows per partition value; a window over them is cheap.
        joined = groups.withColumn(_TOTAL, F.sum(value).over(Window.partitionBy(*within)))
    else:
        totals = groups.agg(F.sum(value).alias(_TOTAL))
        joined = groups.crossJoin(F.broadcast(totals))
    if rounding == "ceil":
        pct = ceil_ratio(F.col(value), F.col(_TOTAL))
    else:
        pct = round_ratio(F.col(value), F.col(_TOTAL), int(rounding))
    return joined.withColumn(name, pct).drop(_TOTAL)


def count_share(df: DataFrame, by: Grouping, *, key: str | None = "customer_id",
                count_name: str = "churned", pct_name: str = "churn_pct",
                rounding: int | str = 1, extra: Sequence[Column] = ()) -> DataFrame:
    """Each group's count and its share of the counts summed over all groups.

    ``key=None`` counts rows; otherwise non-NULL values of ``key``.  A NULL
    group value is a group of its own.  ``extra`` adds named aggregates to the
    same aggregation; there the groups should be few, because their total is
    then taken in one task instead of by a second scan.
    """
    groups = df.groupBy(*[_as_col(b) for b in by]).agg(
        _key_count(key).alias(count_name), *extra)
    return share_of_total(groups, count_name, pct_name, rounding, within=() if extra else None)


def value_share(df: DataFrame, by: Grouping, value: str, *, key: str | None = "customer_id",
                count_name: str = "customer_count", sum_name: str = "total_revenue",
                pct_name: str = "revenue_percentage", places: int = 1) -> DataFrame:
    """Each group's count, ceiling of its summed ``value`` and share of the grand sum.

    The share is computed exactly from the unrounded money sums.
    """
    groups = df.groupBy(*[_as_col(b) for b in by]).agg(
        _key_count(key).alias(count_name), F.sum(value).alias("__sum"))
    # One row per group is left here, so the total costs no second scan.
    return (groups.withColumn(_TOTAL, F.sum("__sum").over(Window.partitionBy()))
            .select(*[c for c in groups.columns if c != "__sum"],
                    ceil_money("__sum").alias(sum_name),
                    money_ratio("__sum", _TOTAL, places).alias(pct_name)))


def outcome_rate(df: DataFrame, by: Grouping, outcomes: dict[str, Column], *,
                 rate_name: str, rate_of: str, key: str | None = "customer_id",
                 total_name: str = "total_customers", places: int = 1,
                 min_size: int | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """Outcome counts and the rate of one outcome within each group.

    ``outcomes`` maps output names to aggregate expressions (for example a
    conditional count).  Groups whose ``total_name`` is below ``min_size``
    (inclusive bound) are dropped.
    """
    groups = df.groupBy(*[_as_col(b) for b in by]).agg(
        _key_count(key).alias(total_name),
        *[agg.alias(name) for name, agg in outcomes.items()], *extra)
    if min_size is not None:
        groups = groups.where(F.col(total_name) >= min_size)
    return groups.withColumn(rate_name, round_ratio(F.col(rate_of), F.col(total_name), places))


def value_lost(df: DataFrame, by: Grouping, value: str, lost: Column, *, key: str | None = "customer_id",
               min_size: int | None = None, size_name: str = "total_customers", total_name: str = "total_revenue",
               lost_name: str = "revenue_lost", pct_name: str = "revenue_loss_pct", places: int = 1) -> DataFrame:
    """Per group, the summed ``value``, the part on rows where ``lost`` holds, and its share.

    Both sums are ceiled for display; the share is exact.  Groups smaller than
    ``min_size`` are dropped.
    """
    groups = df.groupBy(*[_as_col(b) for b in by]).agg(
        _key_count(key).alias(size_name), F.sum(value).alias("__total"), sum_where(lost, value).alias("__lost"))
    if min_size is not None:
        groups = groups.where(F.col(size_name) >= min_size)
    keys = [c for c in groups.columns if c not in ("__total", "__lost")]
    return groups.select(*keys, ceil_money("__total").alias(total_name), ceil_money("__lost").alias(lost_name),
                         money_ratio("__lost", "__total", places).alias(pct_name))


def segment_profile(df: DataFrame, by: Grouping, measures: dict[str, Column], *, key: str | None = "customer_id",
                    size_name: str = "total_customers") -> DataFrame:
    """Size of each group and its ``measures``, aggregate expressions by output name."""
    return df.groupBy(*[_as_col(b) for b in by]).agg(
        _key_count(key).alias(size_name), *[measure.alias(name) for name, measure in measures.items()])


def condition_counts(df: DataFrame, key: str, conditions: Sequence[Column], *, name: str = "num_conditions",
                     at_least: int = 1) -> DataFrame:
    """How many of the ``conditions`` hold on the rows of each ``key``, summed over repeated rows."""
    met = sum((F.when(c, 1).otherwise(0) for c in conditions), F.lit(0))
    return df.groupBy(key).agg(F.sum(met).cast("bigint").alias(name)).where(F.col(name) >= at_least)


def is_status(status: str) -> Column:
    """Exact status test; NULL status is never a match."""
    return F.col("customer_status") == status


def count_where(predicate: Column, key: str | None = None) -> Column:
    """Rows (or non-NULL ``key`` values) satisfying ``predicate``."""
    target = F.lit(1) if key is None else F.col(key)
    return F.count(F.when(predicate, target))


def sum_where(predicate: Column, value: str) -> Column:
    """Sum of ``value`` over rows satisfying ``predicate`` (0 when none match)."""
    return F.sum(F.when(predicate, F.col(value)).otherwise(F.lit(0)))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in a total order; Spark keeps k rows per task."""
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """Number rows 1, 2, 3 ... within each partition (no gaps, no ties)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def commonest(df: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """Per group of ``by``, the ``value`` with the most rows, ties to the smallest, NULL first.

    Counts are combined map-side, so the window sees one row per
    (group, value) rather than raw rows.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__n"))
    ranked = rank_within(counts, by, [F.col("__n").desc(), F.col(value).asc_nulls_first()],
                         "__rank")
    return ranked.where(F.col("__rank") == 1).select(*by, F.col(value).alias(name))
