"""Change-feed operators against direct computations on small inputs."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.operators.changes import distinct_changes, latest_changes, merge_changes, with_neighbour
from churnlens.plans.feed import maintained, merges
from churnlens.plans.feed.jobs import incremental_feed_merge
from churnlens.plans.feed.maintained import apply_batch, current_subscribers, maintained_table, start_from
from churnlens.schema import CHANGE_SCHEMA, SUBSCRIBER_COLUMNS, SUBSCRIBER_SCHEMA
from churnlens.sources import read_changes, read_subscribers, table_path
from tests.conftest import data_folder

T0 = dt.datetime(2026, 4, 1, 8, 0, 0)


def _state(cid, status, charge="10.00"):
    row = dict.fromkeys(SUBSCRIBER_COLUMNS)
    row.update(customer_id=cid, customer_status=status, monthly_charge=Decimal(charge))
    return row


def _change(change_id, op, changed_h, received_h, cid, status=None, charge="10.00", source="crm"):
    state = _state(cid, status, charge) if op == "upsert" else dict.fromkeys(SUBSCRIBER_COLUMNS)
    state["customer_id"] = cid
    return {"change_id": change_id, "op": op,
            "changed_at": None if changed_h is None else T0 + dt.timedelta(hours=changed_h),
            "received_at": T0 + dt.timedelta(hours=received_h), "source_system": source, **state}


@pytest.fixture()
def small_feed(spark):
    # A handful of made-up customers and changes, with late, repeated and unusable deliveries.
    snapshot_rows = [_state("A", "Stayed"), _state("A", "Stayed"), _state("B", "Stayed"),
                     _state("C", "Churned"), _state(None, "Stayed"), _state(None, "Joined")]
    changes = [
        _change(1, "upsert", 1, 1, "A", "Churned"),
        _change(2, "upsert", 30, 30, "A", "Stayed", "12.00"),
        _change(2, "upsert", 30, 75, "A", "Stayed", "12.00"),      # redelivered two days later
        _change(3, "upsert", 20, 50, "A", "Churned"),               # late: older than change 2
        _change(4, "delete", 26, 27, "B"),
        _change(5, "upsert", 5, 5, "D", "Joined"),                  # a new customer
        _change(6, "upsert", 40, 41, None, "Stayed"),               # unusable: no customer
        _change(7, None, 42, 42, "C", "Stayed"),                    # unusable: no operation
        _change(8, "upsert", None, 43, "C", "Stayed"),              # unusable: no event time
        _change(9, "upsert", 60, 61, "C", "Stayed"),
        _change(10, "upsert", 60, 62, "C", "Churned"),              # same event time, larger id wins
    ]
    snapshot = spark.createDataFrame([tuple(r[c] for c in SUBSCRIBER_COLUMNS) for r in snapshot_rows],
                                     SUBSCRIBER_SCHEMA)
    feed = spark.createDataFrame([tuple(r[f.name] for f in CHANGE_SCHEMA.fields) for r in changes],
                                 CHANGE_SCHEMA)
    return snapshot, feed


def _rows(df):
    return Counter(tuple(r) for r in df.select(*SUBSCRIBER_COLUMNS).collect())


def test_merge_applies_latest_change_per_customer(small_feed):
    snapshot, feed = small_feed
    merged = {(r.customer_id, r.customer_status, r.monthly_charge) for r in merge_changes(snapshot, feed).collect()}
    assert ("A", "Stayed", Decimal("12.00")) in merged
    assert not any(cid == "B" for cid, _, _ in merged)
    assert ("C", "Churned", Decimal("10.00")) in merged
    assert ("D", "Joined", Decimal("10.00")) in merged
    assert sum(1 for cid, _, _ in merged if cid is None) == 2
    assert merge_changes(snapshot, feed).count() == 5


def test_incremental_merge_resumes_and_equals_full_merge(spark, small_feed, scratch):
    snapshot, feed = small_feed
    first = incremental_feed_merge(spark, snapshot, feed, scratch, stop_after=2)
    assert first.count() >= 1
    resumed = incremental_feed_merge(spark, snapshot, feed, scratch, finished=True)
    assert _rows(resumed) == _rows(merge_changes(snapshot, feed))
    again = incremental_feed_merge(spark, snapshot, feed, scratch, finished=True)
    assert _rows(again) == _rows(resumed)
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    assert sorted(r.rule for r in quarantined.collect()) == ["bad_op", "null_changed_at", "null_customer_id"]


def test_deliveries_that_reach_a_begun_day_later_are_merged(spark, small_feed, scratch):
    snapshot, feed = small_feed
    so_far = feed.where(F.col("received_at") <= F.lit(T0 + dt.timedelta(hours=61)))
    early = incremental_feed_merge(spark, snapshot, so_far, scratch)
    assert {r.customer_status for r in early.where("customer_id = 'C'").collect()} == {"Churned"}
    # Change 10 arrives on the same day as the newest one seen above.
    whole = incremental_feed_merge(spark, snapshot, feed, scratch, finished=True)
    assert _rows(whole) == _rows(merge_changes(snapshot, feed))


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, scratch):
    rows = [_state(f"C{n}", "Stayed") for n in range(200)] + [_state(None, "Stayed"), _state("C7", "Stayed")]
    snapshot = spark.createDataFrame([tuple(r[c] for c in SUBSCRIBER_COLUMNS) for r in rows], SUBSCRIBER_SCHEMA)
    table = maintained_table(spark, scratch)
    start = newest = start_from(table, snapshot, rows_per_bucket=10)
    assert start.buckets == 20 and len(start.written) == 21
    batches = [[_change(1, "upsert", 5, 5, "C7", "Churned"), _change(2, "delete", 6, 6, "C9")],
               [_change(3, "upsert", 4, 30, "C7", "Joined"), _change(4, "upsert", 5, 30, "C9", "Stayed"), _change(5, "upsert", 9, 31, "N", "Joined")]]
    feeds = [spark.createDataFrame([tuple(r[f.name] for f in CHANGE_SCHEMA.fields) for r in b], CHANGE_SCHEMA) for b in batches]
    for number, feed in enumerate(feeds):
        for _ in range(2):  # a batch that is applied again gives the same table
            made = apply_batch(table, feed, table.newest(before=number), number)
        rewritten = {b for b, v in made.written.items() if v == number}
        assert rewritten == set(table.touched(feed, made)) and len(rewritten) <= len(batches[number])
        assert {b: v for b, v in made.written.items() if b not in rewritten} == {b: v for b, v in newest.written.items() if b not in rewritten}
        newest = made
    assert table.newest() == newest
    assert _rows(current_subscribers(table, newest)) == _rows(merge_changes(snapshot, feeds[0].unionByName(feeds[1])))
    assert _rows(current_subscribers(table, table.newest(before=1))) == _rows(merge_changes(snapshot, feeds[0]))


def test_a_batch_stores_only_the_customers_it_changes(spark, small_feed, scratch):
    snapshot, feed = small_feed
    table = maintained_table(spark, scratch)
    made = apply_batch(table, feed.where("change_id = 1"), start_from(table, snapshot), 0)
    assert [r.customer_id for r in spark.read.parquet(f"{scratch}/rows/version=0").collect()] == ["A"]
    assert _rows(current_subscribers(table, made)) == _rows(merge_changes(snapshot, feed.where("change_id = 1")))


def test_batches_are_merged_after_some_time(spark, small_feed, scratch, monkeypatch):
    monkeypatch.setattr(maintained, "BATCHES_APART", 2)
    snapshot, feed = small_feed
    table = maintained_table(spark, scratch)
    made = start_from(table, snapshot)
    for number, change in enumerate([2, 1, 3, 4, 5, 2, 9, 10]):
        made = apply_batch(table, feed.where(F.col("change_id") == change), made, number)
        assert all(len(versions) <= 2 for versions in made.earlier.values())
    assert _rows(current_subscribers(table, made)) == _rows(merge_changes(snapshot, feed))


def test_a_maintained_table_can_start_empty(spark, small_feed, scratch):
    _, feed = small_feed
    table = maintained_table(spark, scratch)
    start = start_from(table, spark.createDataFrame([], SUBSCRIBER_SCHEMA))
    assert current_subscribers(table, start).count() == 0
    assert current_subscribers(table, apply_batch(table, feed.where("change_id = 5"), start, 0)).count() == 1


@pytest.mark.parametrize("report, unread", [
    (merges.weekly_status_trend, 18), (merges.snapshot_feed_status_drift, 18), (merges.current_executive_summary, 15), (merges.reason_category_drift, 17)])
def test_reports_read_only_the_feed_columns_they_need(spark, report, unread):
    folder = data_folder("sf0.001")
    df = report(read_subscribers(spark, table_path(folder, "subscribers")), read_changes(spark, table_path(folder, "subscriber_changes")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Nested schemas apart, a scan's columns are those after "struct<"; only the feed has change_id.
    scans = [part.split(">")[0].split(",") for part in plan.split("ReadSchema: struct<")[1:] if "change_id" in part.split(">")[0]]
    state = set(SUBSCRIBER_COLUMNS) - {"customer_id"}
    assert scans and all(len(state - {c.split(":")[0] for c in columns}) >= unread for columns in scans)


def test_as_of_and_known_at_limit_the_changes(small_feed):
    snapshot, feed = small_feed
    cut = F.lit(T0 + dt.timedelta(hours=25)).cast("timestamp")
    known = F.lit(T0 + dt.timedelta(hours=40)).cast("timestamp")
    winners = {r.customer_id: r.change_id for r in latest_changes(feed, as_of=cut, known_at=known).collect()}
    assert winners == {"A": 1, "D": 5}


@pytest.mark.parametrize("seconds", [60, 3_600, 86_400, 604_800])
def test_previous_and_next_match_direct_ordering(spark, seconds):
    feed = read_changes(spark, table_path(data_folder("odd"), "subscriber_changes"))
    changes = distinct_changes(feed)
    got_prev = {r.change_id: (r.prev_exists, r.prev_customer_status, r.prev_change_id) for r in
                with_neighbour(changes, ["customer_status", "change_id"], slice_seconds=seconds).collect()}
    got_next = {r.change_id: r.next_changed_at for r in
                with_neighbour(changes, ["changed_at"], direction="next", slice_seconds=seconds).collect()}
    pdf = changes.select("change_id", "customer_id", "changed_at", "customer_status").toPandas()
    pdf = pdf.sort_values(["customer_id", "changed_at", "change_id"])
    for _, group in pdf.groupby("customer_id"):
        rows = list(group.itertuples())
        for i, r in enumerate(rows):
            prev = rows[i - 1] if i else None
            assert got_prev[r.change_id] == (
                prev is not None, prev.customer_status if prev else None, prev.change_id if prev else None)
            nxt = rows[i + 1] if i + 1 < len(rows) else None
            want = None if nxt is None else nxt.changed_at.to_pydatetime()
            assert got_next[r.change_id] == want
