"""Hazards and offer effects: the fits' conditions computed directly, and known effects recovered from made-up rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from churnlens.functions.labels import AGE_BANDS, AGE_OTHER
from churnlens.plans.models.effects import churn_hazard_by_attribute, offer_effect_among_comparable
from churnlens.schema import SUBSCRIBER_SCHEMA
from churnlens.sources import read_subscribers, table_path
from tests.conftest import data_folder

PLAIN = ["gender", "married", "contract", "offer", "internet_type", "premium_tech_support", "phone_service", "internet_service", "payment_method"]


def made_up(customer_id, status, tenure, **more):
    row = {"customer_id": customer_id, "customer_status": status, "tenure_in_months": tenure, "age": 40, "gender": "Female",
           "contract": "One Year", "offer": "None", "monthly_charge": Decimal("50.00"), **more}
    return tuple(row.get(f.name) for f in SUBSCRIBER_SCHEMA)


def segments(row):
    """A subscriber's attribute values, tenure and offer apart."""
    age = next((label for bound, label in AGE_BANDS if row.age is not None and row.age <= bound), AGE_OTHER)
    found = {"age_group": age, "dependents": "Has Dependents" if (row.number_of_dependents or 0) > 0 else "No Dependents",
             "referral_status": "Gave Referrals" if (row.number_of_referrals or 0) > 0 else "No Referrals"}
    return found | {name: row[name] for name in PLAIN}


def hazard_slope(rows, coefficients):
    """The slope of the penalised partial likelihood, straight from its definition."""
    seen = [r for r in rows if r.customer_status in ("Stayed", "Churned", "Joined") and (r.tenure_in_months or 0) >= 1]
    keys = {key: n for n, key in enumerate(coefficients)}
    has = np.zeros((len(seen), len(keys)))
    for i, r in enumerate(seen):
        for pair in segments(r).items():
            has[i, keys[pair]] = 1
    at = np.array(list(coefficients.values()))
    risk, tenure = np.exp(has @ at), np.array([r.tenure_in_months for r in seen])
    slope = -at
    for i, r in enumerate(seen):
        if r.customer_status == "Churned":
            there = tenure >= r.tenure_in_months
            slope = slope + has[i] - risk[there] @ has[there] / risk[there].sum()
    return slope


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hazards_are_at_the_maximum(spark, scale):
    table = read_subscribers(spark, table_path(data_folder(scale), "subscribers"))
    found = churn_hazard_by_attribute(table).collect()
    coefficients = {(r.attribute, r.value): math.log(r.hazard_ratio) for r in found}
    rows = table.collect()
    # The curvature is at least 1 everywhere, so no coefficient is further from the maximum's than the slope is long.
    assert np.linalg.norm(hazard_slope(rows[:], coefficients)) < 1e-3
    sums = defaultdict(float)
    for (attribute, _), c in coefficients.items():
        sums[attribute] += c
    assert max(map(abs, sums.values())) < 1e-3
    churned = sum(r.customer_status == "Churned" and (r.tenure_in_months or 0) >= 1 for r in rows)
    assert sum(r.churned for r in found if r.attribute == "gender") == churned


def test_a_known_hazard_is_recovered(spark):
    rng = random.Random(6)
    rows = []
    for n in range(6000):
        monthly = n % 2
        # One contract has three times the other's monthly risk; everyone is watched for 1 to 24 months.
        watched, risk = rng.randint(1, 24), 0.06 if monthly else 0.02
        left = next((m for m in range(1, watched + 1) if rng.random() < risk), None)
        rows.append(made_up(str(n), "Churned" if left else "Stayed", left or watched, contract="Month-to-Month" if monthly else "One Year"))
    found = {r.value: r.hazard_ratio for r in churn_hazard_by_attribute(spark.createDataFrame(rows, SUBSCRIBER_SCHEMA)).collect() if r.attribute == "contract"}
    assert 2.5 < found["Month-to-Month"] / found["One Year"] < 3.6


def test_hazards_without_churners_or_rows(spark):
    calm = churn_hazard_by_attribute(spark.createDataFrame([made_up("a", "Stayed", 3), made_up("b", "Joined", 1)], SUBSCRIBER_SCHEMA)).collect()
    assert {r.hazard_ratio for r in calm} == {1.0}
    assert churn_hazard_by_attribute(spark.createDataFrame([], SUBSCRIBER_SCHEMA)).count() == 0


def test_comparison_removes_a_planted_bias(spark, scratch):
    rng = random.Random(8)
    rows = []
    for n in range(8000):
        loyal = rng.random() < 0.5
        # The offer does nothing, but mostly loyal customers take it.
        offer = "Offer A" if rng.random() < (0.8 if loyal else 0.2) else "None"
        rows.append(made_up(str(n), "Stayed" if rng.random() < (0.9 if loyal else 0.5) else "Churned", 10, offer=offer,
                            contract="Two Year" if loyal else "Month-to-Month"))
    rows += [made_up(None, "Churned", 10, offer="Offer A"), made_up("x", "Stayed", 10, offer=None)]
    report = offer_effect_among_comparable(spark.createDataFrame(rows, SUBSCRIBER_SCHEMA), f"{scratch}/balance").first()
    without = [r for r in rows if r[SUBSCRIBER_SCHEMA.names.index("offer")] == "None"]
    plain = 100 * sum(r[1] == "Stayed" for r in without) / len(without)
    assert report.retention_rate_pct - plain > 15
    assert abs(report.retention_rate_pct - report.comparable_rate_pct) < 3
    balance = spark.read.parquet(f"{scratch}/balance").where("attribute = 'contract'").collect()
    assert len(balance) == 2 and all(abs(r.offer_share_pct - r.comparable_share_pct) < 1 for r in balance)


def test_offers_with_nobody_to_compare(spark):
    rows = [made_up("a", "Stayed", 5, offer="Offer B"), made_up("b", "Churned", 5, offer="Offer B"), made_up("c", None, 5, offer="Offer B")]
    found = offer_effect_among_comparable(spark.createDataFrame(rows, SUBSCRIBER_SCHEMA)).collect()
    assert [(r.offer, r.customers, round(r.retention_rate_pct, 3), r.comparable_rate_pct) for r in found] == [("Offer B", 3, 33.333, None)]
    assert offer_effect_among_comparable(spark.createDataFrame([], SUBSCRIBER_SCHEMA)).count() == 0
