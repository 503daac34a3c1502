"""Shifts of daily churn, the churn rate's change explained, and erasure of deleted customers."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from churnlens.plans.feed.city_shifts import churn_shifts_by_city, level_periods
from churnlens.plans.feed.erasure import erase_deleted_customers
from churnlens.plans.feed.merges import subscriber_upsert
from churnlens.plans.insight.rate_change import churn_rate_change_explained, rate_change
from churnlens.schema import CHANGE_COLUMNS, SUBSCRIBER_COLUMNS
from churnlens.sources import read_changes, read_subscribers, table_path
from tests.conftest import data_folder


@pytest.fixture(params=["sf0.001", "odd"])
def tables(spark, request):
    folder = data_folder(request.param)
    return read_subscribers(spark, table_path(folder, "subscribers")), read_changes(spark, table_path(folder, "subscriber_changes"))


def worth(events, cuts, penalty):
    periods = [events[a:b] for a, b in itertools.pairwise([0, *cuts, len(events)])]
    return sum((sum(p) * math.log(sum(p) / len(p)) if sum(p) else 0) - penalty for p in periods)


def test_periods_are_the_best_of_all_cuts():
    rng = np.random.default_rng(3)
    for penalty in (0.5, 2, 10):
        for _ in range(15):
            events = rng.poisson(rng.choice([0, 1, 8], 9)).tolist()
            cuts = [c for n in range(9) for c in itertools.combinations(range(1, 9), n)]
            best = max(worth(events, c, penalty) for c in cuts)
            # Fewer periods come first here, then earlier cuts.
            first = next(c for c in cuts if worth(events, c, penalty) > best - 1e-9)
            assert level_periods(np.array(events), penalty) == list(itertools.pairwise([0, *first, 9]))


def test_planted_shifts_are_found_and_noise_is_not():
    rng = np.random.default_rng(4)
    calm = rng.poisson(6, 100)
    assert level_periods(calm, 10) == [(0, 100)]
    outage = np.concatenate([calm[:40], rng.poisson(25, 7), calm[47:]])
    found = level_periods(outage, 10)
    assert len(found) == 3 and abs(found[1][0] - 40) <= 1 and abs(found[1][1] - 47) <= 1


def test_events_of_all_cities(tables):
    snapshot, changes = tables
    found = churn_shifts_by_city(snapshot, changes).collect()
    churned = {r.customer_id for r in snapshot.where("customer_status = 'Churned'").collect()}
    seen, ups = {}, defaultdict(list)
    for r in changes.orderBy("received_at").collect():
        if r.customer_id is not None and r.changed_at and r.op in ("upsert", "delete"):
            seen.setdefault(r.change_id, r)
    for r in seen.values():
        if r.op == "upsert":
            ups[r.customer_id].append((r.changed_at, r.change_id, r.customer_status, r.city))
    want = Counter()
    for customer, rows in ups.items():
        status = "Churned" if customer in churned else None
        for *_, now, city in sorted(rows, key=lambda r: r[:2]):
            want[city] += now == "Churned" and status != "Churned"
            status = now
    got = Counter()
    for r in found:
        got[r.city] += r.churn_events
        assert r.events_per_day == r.churn_events / ((r.last_day - r.first_day).days + 1)
    assert got == +want
    assert len({max(r.last_day for r in found if r.city == city) for city in got}) == 1


def test_the_parts_add_up_to_the_rate_s_change(tables):
    snapshot, changes = tables
    after = subscriber_upsert(snapshot, changes)

    def rate(df):
        return 100 * df.where("customer_status = 'Churned'").count() / df.count()
    change, sums = rate(after) - rate(snapshot), defaultdict(float)
    rows = churn_rate_change_explained(snapshot, changes).collect()
    for r in rows:
        sums[r.attribute] += r.mix_points + r.rate_points
    assert len(sums) == 14 and all(math.isclose(s, change, abs_tol=1e-9) for s in sums.values())
    gender = Counter(r.gender for r in after.select("gender").collect())
    assert {r.value: r.rows_after for r in rows if r.attribute == "gender" and r.rows_after} == dict(gender)
    assert rate_change(snapshot, after.limit(0)).count() == 0


def test_a_worked_change_of_mix_and_rate(spark):
    schema = ", ".join(f"{c} string" for c in SUBSCRIBER_COLUMNS)

    def people(*groups):
        return spark.createDataFrame([tuple({"customer_status": s, "contract": c}.get(k) for k in SUBSCRIBER_COLUMNS)
                                      for n, c, s in groups for _ in range(n)], schema)
    before = people((1, "One Year", "Churned"), (4, "One Year", "Stayed"), (5, "Month-to-Month", "Stayed"))
    after = people((2, "One Year", "Churned"), (2, "One Year", "Stayed"))
    found = {r.value: (r.rate_before_pct, r.rate_after_pct, round(r.mix_points, 6), round(r.rate_points, 6))
             for r in rate_change(before, after).where("attribute = 'contract'").collect()}
    # Overall the rate went from 10 % to 50 %.  One Year: share 0.5 to 1, rate 20 to 50; Month-to-Month: share 0.5 to 0, rate 0.
    assert found == {"One Year": (20.0, 50.0, 2.5, 22.5), "Month-to-Month": (0.0, None, 15.0, 0.0)}


def multiset(df, columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def test_erasure_keeps_the_merged_table_and_is_complete(spark, tables, scratch):
    snapshot, changes = tables
    left = erase_deleted_customers(snapshot, changes, f"{scratch}/1")
    kept = read_subscribers(spark, f"{scratch}/1/subscribers")
    erased = {r.customer_id for r in spark.read.parquet(f"{scratch}/1/erased").collect()}
    assert erased and left.count() < changes.count()
    assert not erased & {r.customer_id for r in kept.collect()}
    assert multiset(subscriber_upsert(kept, left), SUBSCRIBER_COLUMNS) == multiset(subscriber_upsert(snapshot, changes), SUBSCRIBER_COLUMNS)
    again = erase_deleted_customers(kept, left, f"{scratch}/2")
    assert multiset(again, CHANGE_COLUMNS) == multiset(left, CHANGE_COLUMNS)
    assert spark.read.parquet(f"{scratch}/2/erased").count() == 0
