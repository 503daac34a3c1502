"""Approximate reports checked against exact counts within their stated error."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnlens.plans.estimates import reports as est
from churnlens.schema import SUBSCRIBER_COLUMNS
from churnlens.sources import read_subscribers, table_path
from tests.conftest import data_folder


def _subscribers(spark, scale="odd"):
    return read_subscribers(spark, table_path(data_folder(scale), "subscribers"))


def test_approx_customer_count_within_five_percent(spark):
    df = _subscribers(spark)
    exact = df.agg(F.count_distinct("customer_id")).first()[0]
    approx = est.approx_customer_count(df).first().approx_customers
    assert abs(approx - exact) <= 0.05 * exact
    assert est.approx_customer_count(df.limit(0)).first().approx_customers == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_approx_customers_per_city_within_five_percent(spark, scale):
    df = _subscribers(spark, scale)
    exact = {r.city: (r.n, r.rows) for r in df.groupBy("city").agg(
        F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    got = {r.city: (r.approx_customers, r.rows) for r in est.approx_customers_per_city(df).collect()}
    assert set(got) == set(exact)
    for city, (n, rows) in exact.items():
        assert got[city][1] == rows
        assert abs(got[city][0] - n) <= 0.05 * n


def test_quantiles_have_ranks_within_one_percent(spark):
    df = _subscribers(spark)
    got = est.monthly_charge_quantiles_by_status(df).collect()
    pdf = df.where(F.col("monthly_charge").isNotNull()).select("customer_status", "monthly_charge").toPandas()
    assert {r.customer_status for r in got} == set(pdf.customer_status.unique()) | (
        {None} if pdf.customer_status.isna().any() else set())
    for r in got:
        values = sorted(pdf[pdf.customer_status.isna()].monthly_charge if r.customer_status is None
                        else pdf[pdf.customer_status == r.customer_status].monthly_charge)
        n = len(values)
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_city_heavy_hitters_meet_their_bounds(spark, scale):
    df = _subscribers(spark, scale)
    total = df.count()
    exact = {r.city: r.n for r in df.where(F.col("city").isNotNull()).groupBy("city")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.city: r for r in est.city_heavy_hitters(df).collect()}
    assert {c for c, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert not {c for c, n in exact.items() if n < 0.005 * total} & set(got)
    for city, r in got.items():
        assert abs(r.approx_rows - exact[city]) <= 0.001 * total
        assert math.isclose(r.share_pct, 100.0 * r.approx_rows / total)


def test_stratified_sample_is_reproducible_and_sized(spark):
    df = _subscribers(spark, "sf0.1")
    first = est.stratified_sample_by_status(df, seed=7)
    second = est.stratified_sample_by_status(df, seed=7)
    assert first.columns == SUBSCRIBER_COLUMNS
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, second.collect()), key=repr)
    sizes = {r.customer_status: r.n for r in df.groupBy("customer_status").agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = {r.customer_status: r.n for r in first.groupBy("customer_status").agg(F.count(F.lit(1)).alias("n")).collect()}
    for status, n in sizes.items():
        if n >= 10_000:
            k = drawn.get(status, 0)
            assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n)
    assert first.subtract(df).count() == 0
