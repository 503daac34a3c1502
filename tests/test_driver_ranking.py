"""The ranking of churn drivers against a direct computation."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from churnlens.plans.insight.reports import churn_driver_ranking
from churnlens.sources import read_subscribers, table_path
from tests.conftest import data_folder


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_a_contingency_table(spark, scale):
    subscribers = read_subscribers(spark, table_path(data_folder(scale), "subscribers"))
    got = churn_driver_ranking(subscribers).collect()
    assert len(got) == 14
    assert [r.strength for r in got] == sorted((r.strength for r in got), reverse=True)
    assert all(0 <= r.strength <= 1 for r in got)
    pdf = subscribers.toPandas()
    pdf = pdf[pdf.customer_status.isin(["Stayed", "Churned"])]
    for attribute in ("city", "contract", "internet_type", "payment_method"):
        table = pd.crosstab(pdf[attribute].astype(object).where(pdf[attribute].notna(), "\0null"), pdf.customer_status)
        expected = table.sum(axis=1).to_numpy()[:, None] * table.sum().to_numpy() / len(pdf)
        chi = float(((table.to_numpy() - expected) ** 2 / expected).sum())
        row = next(r for r in got if r.attribute == attribute)
        assert row.distinct_values == len(table)
        assert math.isclose(row.chi_square, chi, rel_tol=1e-9)
        assert math.isclose(row.strength, math.sqrt(max(0, chi - len(table) + 1) / len(pdf)), rel_tol=1e-9, abs_tol=1e-12)


def test_one_status_gives_zero(spark):
    subscribers = read_subscribers(spark, table_path(data_folder("sf0.001"), "subscribers"))
    assert all(r.chi_square == r.strength == 0 for r in churn_driver_ranking(subscribers.where("customer_status = 'Stayed'")).collect())
