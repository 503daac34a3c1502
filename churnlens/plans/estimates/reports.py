"""Approximate reports for quick checks on very large snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.estimates import (
    approx_distinct,
    approx_distinct_per_group,
    approx_quantiles,
    heavy_hitters,
    stratified_sample,
)
from churnlens.schema import MONEY, SUBSCRIBER_COLUMNS


def approx_customer_count(subscribers: DataFrame) -> DataFrame:
    """Estimated distinct customer IDs (1 % standard error)."""
    return approx_distinct(subscribers, "customer_id", name="approx_customers")


def approx_customers_per_city(subscribers: DataFrame) -> DataFrame:
    """Estimated distinct customers (within 5 %) and exact rows per city."""
    return approx_distinct_per_group(subscribers, "customer_id", ["city"], name="approx_customers")


def monthly_charge_quantiles_by_status(subscribers: DataFrame) -> DataFrame:
    """Approximate quartiles and 90th percentile of monthly charge per status."""
    out = approx_quantiles(subscribers, "monthly_charge", [0.25, 0.5, 0.75, 0.9],
                           by=["customer_status"], names=["p25", "p50", "p75", "p90"])
    return out.select("customer_status", "n", *[F.col(c).cast(MONEY).alias(c)
                                                for c in ("p25", "p50", "p75", "p90")])


def city_heavy_hitters(subscribers: DataFrame) -> DataFrame:
    """Cities holding at least about 1 % of rows, from a frequent-items sketch."""
    return heavy_hitters(subscribers, "city").select("city", "approx_rows", "share_pct")


def stratified_sample_by_status(subscribers: DataFrame, *, fraction: float = 0.01,
                                seed: int = 42) -> DataFrame:
    """A one-percent sample in each status, all 20 columns, reproducible by seed."""
    return stratified_sample(subscribers, fraction, seed).select(*SUBSCRIBER_COLUMNS)
