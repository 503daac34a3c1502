"""Headline KPIs of a population against its churned cohort.

All figures come from one scan: rows are first aggregated per
(group, churned?, churn category), which leaves a handful of rows per group,
and totals, cohort figures and the commonest churn category are then derived
from that small table with windows, so NULL group values stay groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.exact import ceil_money, mean_money, money_ratio, round_ratio

KPI_COLUMNS = [
    "total_customers", "total_churned", "churn_rate_pct", "total_revenue_earned",
    "total_revenue_lost", "revenue_loss_pct", "avg_monthly_charge_all",
    "avg_monthly_charge_churners", "primary_churn_driver",
]


def kpi_summary(df: DataFrame, by: Sequence[str] = (), *, lost: Column | None = None,
                value: str = "total_revenue", charge: str = "monthly_charge",
                driver: str = "churn_category", with_charges: bool = True) -> DataFrame:
    """Headline figures per group of ``by`` (one row overall when empty).

    ``lost`` marks the cohort (default: status exactly 'Churned').  Counts
    are rows.  Money sums are ceiled; percentages are exact.  The driver is
    the cohort's commonest ``driver`` value, NULL a candidate, ties to the
    smallest value with NULL first.  Groups without cohort rows give no row.
    """
    if lost is None:
        lost = F.col("customer_status") == "Churned"
    in_cohort = F.coalesce(lost, F.lit(False))
    cells = df.groupBy(*by, in_cohort.alias("__lost"),
                       F.when(in_cohort, F.col(driver)).alias("__driver")).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.sum(value).alias("__value"),
        F.sum(charge).alias("__charge"),
        F.count(charge).alias("__charges"),
    )
    # A handful of cells per group: totals, cohort figures and the commonest
    # driver all come from windows over them, with NULL group values kept.
    group = Window.partitionBy(*by)

    def lost_only(c: str) -> Column:
        return F.when(F.col("__lost"), F.col(c))

    ranked = cells.select(
        *by, "__lost", "__driver",
        F.sum("__rows").over(group).alias("__all_rows"),
        F.sum("__value").over(group).alias("__all_value"),
        F.sum("__charge").over(group).alias("__all_charge"),
        F.sum("__charges").over(group).alias("__all_charges"),
        F.sum(lost_only("__rows")).over(group).alias("__lost_rows"),
        F.sum(lost_only("__value")).over(group).alias("__lost_value"),
        F.sum(lost_only("__charge")).over(group).alias("__lost_charge"),
        F.sum(lost_only("__charges")).over(group).alias("__lost_charges"),
        F.row_number().over(group.orderBy(F.col("__lost").desc(), F.col("__rows").desc(),
                                          F.col("__driver").asc_nulls_first())).alias("__rank"),
    )
    joined = ranked.where((F.col("__rank") == 1) & F.col("__lost"))
    columns = [
        *[F.col(b) for b in by],
        F.col("__all_rows").alias("total_customers"),
        F.col("__lost_rows").alias("total_churned"),
        round_ratio("__lost_rows", "__all_rows", 2).alias("churn_rate_pct"),
        ceil_money("__all_value").alias("total_revenue_earned"),
        ceil_money("__lost_value").alias("total_revenue_lost"),
        money_ratio("__lost_value", "__all_value", 1).alias("revenue_loss_pct"),
    ]
    if with_charges:
        columns += [
            mean_money("__all_charge", "__all_charges", 2).alias("avg_monthly_charge_all"),
            mean_money("__lost_charge", "__lost_charges", 2).alias("avg_monthly_charge_churners"),
        ]
    columns.append(F.col("__driver").alias("primary_churn_driver"))
    return joined.select(*columns)
