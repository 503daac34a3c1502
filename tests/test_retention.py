"""Hot spots and expected revenue against direct, row-by-row computation."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest

from churnlens.plans.insight.reports import BREAKDOWN_DIMENSIONS
from churnlens.plans.insight.retention import churn_hotspots, expected_revenue_next_year
from churnlens.sources import read_subscribers, table_path
from tests.conftest import data_folder


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hotspots_are_all_groups_above_their_wider_ones(spark, scale):
    subscribers = read_subscribers(spark, table_path(data_folder(scale), "subscribers"))
    names = {**dict(BREAKDOWN_DIMENSIONS), "payment_method": lambda: subscribers["payment_method"]}
    rows = subscribers.where("customer_id IS NOT NULL").select(
        "customer_status", *[value().cast("string").alias(f"_{name}") for name, value in names.items()]).collect()
    counts = defaultdict(lambda: [0, 0])
    for row in rows:
        values = [(name, row[f"_{name}"]) for name in sorted(names)]
        for n in range(4):
            for group in combinations(values, n):
                counts[group][0] += 1
                counts[group][1] += row["customer_status"] == "Churned"
    expected = {}
    for group, (size, churned) in counts.items():
        wider = [counts[group[:i] + group[i + 1:]] for i in range(len(group))]
        if group and size > 30 and all(churned * n > c * size for n, c in wider):
            expected[group] = (size, churned)
    found = {tuple((r[f"attribute_{i}"], r[f"value_{i}"]) for i in (1, 2, 3) if r[f"attribute_{i}"]): (r.customers, r.churned)
             for r in churn_hotspots(subscribers).collect()}
    assert found == expected and found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_expected_months_follow_the_losses_ahead(spark, scale):
    subscribers = read_subscribers(spark, table_path(data_folder(scale), "subscribers"))
    tenures = defaultdict(list)
    for r in subscribers.select("contract", "tenure_in_months", "customer_status").collect():
        if r.customer_status in ("Stayed", "Churned", "Joined") and (r.tenure_in_months or 0) >= 1:
            tenures[r.contract].append((r.tenure_in_months, r.customer_status == "Churned"))
    known = {}

    def expected(contract, tenure):
        if (contract, tenure) not in known:
            staying, months = 1.0, 0.0
            for t in range(tenure + 1, tenure + 13):
                reached = sum(m >= t for m, _ in tenures[contract])
                staying *= 1 - (sum(m == t and lost for m, lost in tenures[contract]) / reached if reached else 0)
                months += staying
            known[contract, tenure] = months
        return known[contract, tenure]

    found = expected_revenue_next_year(subscribers).collect()
    assert len(found) == subscribers.where("customer_status = 'Stayed'").count()
    for r in found:
        if r.tenure_in_months is None:
            assert r.expected_months is None and r.expected_revenue is None
            continue
        assert r.expected_months == pytest.approx(expected(r.contract, r.tenure_in_months), rel=1e-9)
        if r.monthly_charge is not None:
            assert r.expected_revenue == pytest.approx(float(r.monthly_charge) * r.expected_months, rel=1e-9)
