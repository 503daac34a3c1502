"""Estimates of changed customers from daily summaries, against exact counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.plans.feed.daily_sketches import add_deliveries, changed_customers, changed_customers_by_period, read_summaries
from churnlens.schema import CHANGE_SCHEMA
from churnlens.sources import read_changes, table_path
from tests.conftest import data_folder


def exact(changes):
    """Customers per UTC day of a usable change."""
    days = {}
    for r in changes.where("customer_id is not null and changed_at is not null and op in ('upsert', 'delete')").select(
            "customer_id", F.unix_micros("changed_at").alias("t")).collect():
        days.setdefault(dt.date(1970, 1, 1) + dt.timedelta(days=r.t // 86_400_000_000), set()).add(r.customer_id)
    return days


def within(days, first, last):
    return len(set().union(*[ids for day, ids in days.items() if first <= day <= last]))


def close(estimate, count):
    return abs(estimate - count) <= max(1, 0.05 * count)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_are_close_whatever_the_arrival_order(spark, scale, scratch):
    changes = read_changes(spark, table_path(data_folder(scale), "subscriber_changes"))
    days = exact(changes)
    # Two batches that both bring changes of the same days; the second one is added twice.
    halves = [changes.where("change_id % 2 = 1"), changes.where("change_id % 2 = 0 or change_id % 3 = 0")]
    for batch, part in [(0, halves[0]), (1, halves[1]), (1, halves[1])]:
        summaries = add_deliveries(spark, part, scratch, batch)
    rows = changed_customers_by_period(summaries).collect()
    assert {r.day for r in rows} == set(days)
    for r in rows:
        assert close(r.customers_7d, within(days, r.day - dt.timedelta(days=6), r.day))
        assert close(r.customers_28d, within(days, r.day - dt.timedelta(days=27), r.day))
    first, last = min(days), max(days)
    for a, b in [(first, last), (first + dt.timedelta(days=3), first + dt.timedelta(days=50)), (last, last)]:
        assert close(changed_customers(read_summaries(spark, scratch), a, b).first().customers, within(days, a, b))


def test_a_summary_stays_small(spark, scratch):
    many = spark.range(300_000).select(
        "*", F.lit("upsert").alias("op"), F.lit(dt.datetime(2026, 4, 2, 12)).alias("changed_at"), F.col("id").cast("string").alias("customer_id"))
    summaries = add_deliveries(spark, many, scratch, 0)
    assert summaries.select(F.max(F.octet_length("customers")).alias("size")).first().size < 20_000
    day = dt.date(2026, 4, 2)
    assert close(changed_customers(summaries, day, day).first().customers, 300_000)
    assert changed_customers(summaries, day + dt.timedelta(days=1), day + dt.timedelta(days=9)).first().customers == 0


def test_without_changes(spark, scratch):
    assert read_summaries(spark, scratch).count() == 0
    assert changed_customers_by_period(add_deliveries(spark, spark.createDataFrame([], CHANGE_SCHEMA), scratch, 0)).count() == 0
