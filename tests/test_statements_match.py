"""Every query that has an SQL statement beside its code returns what the statement returns."""

from __future__ import annotations

import pytest

from churnlens.plans import runners
from churnlens.plans.statements import statement_files
from tests.conftest import data_folder
from tests.oracle import assert_same

# Queries with a defined order, and the keys that order fixes.
ORDERED = {
    "top_churn_cities": ("city",),
    "top_churn_reasons": ("churn_reason", "churn_category"),
    "city_revenue_loss": ("city",),
    "high_value_churners": ("total_revenue", "customer_id"),
    "busiest_customers": ("changes", "customer_id"),
}

# Jobs compared by their own tests instead.
WRITERS: set[str] = set()

NAMES = sorted(n for n in statement_files() if n not in WRITERS)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, scale, name):
    folder = data_folder(scale)
    run = getattr(runners, name)
    assert_same(run(spark, folder), folder, name, order_keys=ORDERED.get(name, ()))
