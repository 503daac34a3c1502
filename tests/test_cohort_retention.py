"""Join-cohort retention against a direct per-customer, per-boundary computation."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from churnlens.plans.feed.reports import cohort_retention_by_join_week
from churnlens.schema import CHANGE_SCHEMA, SUBSCRIBER_COLUMNS

MONDAY = dt.datetime(2026, 3, 30)
WEEK = dt.timedelta(days=7)


def _change(change_id, op, changed_at, received_at, cid, status=None):
    row = dict.fromkeys(SUBSCRIBER_COLUMNS)
    row.update(customer_id=cid, customer_status=status if op == "upsert" else None)
    return {"change_id": change_id, "op": op, "changed_at": changed_at, "received_at": received_at,
            "source_system": "crm", **row}


def at(days, hours=0):
    return MONDAY + dt.timedelta(days=days, hours=hours)


def _feed():
    # Made-up customers: boundary-exact changes, a win-back, a delete, a same-instant
    # join and churn, a redelivery, unusable rows and one busy customer.
    rows = [
        _change(1, "upsert", at(2, 8), at(2, 9), "J1", "Joined"),
        _change(2, "upsert", at(14), at(14, 1), "J1", "Churned"),
        _change(3, "upsert", at(23), at(23, 1), "J1", "Stayed"),
        _change(4, "upsert", at(2, 9), at(2, 9), "J2", "Joined"),
        _change(5, "delete", at(9), at(9, 2), "J2"),
        _change(6, "upsert", at(3), at(3), "J3", "Stayed"),
        _change(7, "upsert", at(4), at(4), "J3", "Churned"),
        _change(8, "upsert", at(8), at(8), "J4", "Joined"),
        _change(9, "upsert", at(8), at(8), "J4", "Churned"),
        _change(10, "upsert", at(9), at(9), "J5", "Joined"),
        _change(10, "upsert", at(9), at(20), "J5", "Joined"),
        _change(11, None, at(10), at(10), "J5", "Churned"),
        _change(12, "upsert", None, at(10), "J5", "Churned"),
        _change(13, "upsert", at(30), at(45), "J5", "Churned"),
        _change(14, "upsert", at(35), at(35), "J5", None),
    ]
    rows += [_change(100 + i, "upsert", at(2, 10) + dt.timedelta(minutes=i), at(2, 11), "HOT",
                     "Joined" if i == 0 else "Stayed") for i in range(60)]
    rows.append(_change(200, "upsert", at(40), at(41), "HOT", "Churned"))
    return rows


def _expected(rows):
    usable = [r for r in rows if r["customer_id"] and r["changed_at"] and r["op"] in ("upsert", "delete")]
    first_delivery = {}
    for r in sorted(usable, key=lambda r: r["received_at"]):
        first_delivery.setdefault(r["change_id"], r)
    by_customer = defaultdict(list)
    for r in first_delivery.values():
        by_customer[r["customer_id"]].append(r)
    last = max(r["changed_at"] for r in first_delivery.values())
    last_boundary = MONDAY + WEEK * ((last - MONDAY) // WEEK) + WEEK
    cohorts = defaultdict(list)
    for cid, changes in by_customer.items():
        changes.sort(key=lambda r: (r["changed_at"], r["change_id"]))
        first = next(r for r in changes if r["op"] == "upsert")
        if first["customer_status"] == "Joined":
            cohorts[MONDAY + WEEK * ((first["changed_at"] - MONDAY) // WEEK)].append(changes)
    out = set()
    for week, members in cohorts.items():
        boundary = week + WEEK
        while boundary <= last_boundary:
            retained = 0
            for changes in members:
                before = [r for r in changes if r["changed_at"] < boundary][-1]
                retained += not (before["op"] == "delete" or before["customer_status"] == "Churned")
            out.add((week, boundary, (boundary - week) // WEEK, len(members), retained))
            boundary += WEEK
    return out


def test_cohort_retention_matches_direct_count(spark):
    rows = _feed()
    changes = spark.createDataFrame([tuple(r[f.name] for f in CHANGE_SCHEMA.fields) for r in rows], CHANGE_SCHEMA)
    got = {(r.cohort_week, r.week_start, r.weeks_since_join, r.cohort_customers, r.retained_customers)
           for r in cohort_retention_by_join_week(changes).collect()}
    assert got == _expected(rows)
