"""Checks without an SQL statement: the survival curve against a direct
computation, and the quality gate's split against the input rows."""

from __future__ import annotations

from collections import Counter

import pandas as pd

from churnlens.plans.audit.checks import split_by_quality
from churnlens.plans.insight.reports import churn_survival_curve
from churnlens.schema import SUBSCRIBER_COLUMNS
from churnlens.sources import read_subscribers, table_path
from tests.conftest import data_folder


def _direct_survival(pdf: pd.DataFrame) -> list[tuple]:
    rows = pdf[pdf.tenure_in_months.notna() & (pdf.tenure_in_months >= 1)
               & pdf.customer_status.isin(["Stayed", "Churned", "Joined"])]
    top = int(rows.tenure_in_months.max())
    out, survival = [], 1.0
    for t in range(1, top + 1):
        at_risk = int((rows.tenure_in_months >= t).sum())
        churned = int(((rows.tenure_in_months == t) & (rows.customer_status == "Churned")).sum())
        if at_risk:
            survival *= 1 - churned / at_risk
        out.append((t, at_risk, churned, survival))
    return out


def test_survival_curve_matches_direct_computation(spark):
    subscribers = read_subscribers(spark, table_path(data_folder("odd"), "subscribers"))
    got = [tuple(r) for r in churn_survival_curve(subscribers).orderBy("tenure_in_months").collect()]
    want = _direct_survival(subscribers.toPandas())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) < 1e-12 for g, w in zip(got, want))
    assert all(a[3] >= b[3] for a, b in zip(got, got[1:]))


def test_quality_split_keeps_every_row_once(spark):
    subscribers = read_subscribers(spark, table_path(data_folder("odd"), "subscribers"))
    clean, quarantine = split_by_quality(subscribers)
    original = Counter(tuple(r) for r in subscribers.collect())
    passed = Counter(tuple(r) for r in clean.collect())
    held = Counter(tuple(r) for r in quarantine.select(*SUBSCRIBER_COLUMNS).collect())
    assert passed + held == original
    issues = quarantine.select("issues").collect()
    assert all(len(r.issues) >= 1 for r in issues)
