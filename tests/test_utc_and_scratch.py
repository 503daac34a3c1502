"""Calendar units do not follow the session's time zone, and scratch folders do not nest."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.functions.utc import utc_day, utc_month_start, utc_week_start
from churnlens.plans.feed.reports import weekly_churn_events
from churnlens.session import scratch_path
from churnlens.sources import read_changes, table_path
from tests.conftest import data_folder


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Kolkata"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_units_are_utc_in_every_session(spark, zone):
    moments = [dt.datetime(2026, 6, 1, 0, 0), dt.datetime(2026, 5, 31, 23, 59), dt.datetime(1969, 12, 28, 5)]
    micros = [int(m.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) for m in moments]
    df = spark.createDataFrame([(m,) for m in micros], "m long").withColumn("ts", F.timestamp_micros("m"))
    got = df.select("m", utc_day("ts").alias("d"), F.unix_micros(utc_week_start("ts")).alias("w"),
                    F.unix_micros(utc_month_start("ts")).alias("mo")).collect()
    for moment, micro in zip(moments, micros):
        row = next(r for r in got if r.m == micro)
        day = moment.date()
        as_micros = lambda d: int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        assert row.d == day
        assert row.w == as_micros(day - dt.timedelta(days=day.weekday()))
        assert row.mo == as_micros(day.replace(day=1))


def test_weekly_report_is_the_same_in_every_session(spark, zone):
    changes = read_changes(spark, table_path(data_folder("sf0.001"), "subscriber_changes"))
    starts = weekly_churn_events(changes).select(F.unix_micros("week_start").alias("w")).collect()
    assert starts and all((r.w // 86_400_000_000 + 3) % 7 == 0 and r.w % 86_400_000_000 == 0 for r in starts)


def test_scratch_folders_share_one_root(spark):
    assert len({scratch_path(spark, "x").rsplit("/", 1)[0] for _ in range(5)}) == 1


def test_feed_reports_read_only_what_they_need(spark):
    changes = read_changes(spark, table_path(data_folder("sf0.001"), "subscriber_changes"))
    plan = weekly_churn_events(changes)._jdf.queryExecution().optimizedPlan().toString()
    assert "churn_reason" not in plan.split("Relation")[0]
