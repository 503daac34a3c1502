"""Plans that keep what one task holds and what is shuffled in bounds."""

from __future__ import annotations

from churnlens.operators import spread
from churnlens.plans.feed.attributes import attribute_change_log
from churnlens.plans.models.churn_models import split_rows
from churnlens.schema import CHANGE_SCHEMA, SUBSCRIBER_SCHEMA


def test_large_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 100)
    assert spread.spread(spark.range(5_000), "id").rdd.getNumPartitions() == 50
    few = spark.range(500)
    assert spread.spread(few, "id") is few


def test_held_out_rows_are_drawn_without_sorting(spark):
    rows = spark.range(20_000).selectExpr("id div 2 AS n")
    train, test = split_rows(rows, ["n"], 0.2, 42)
    assert "Sort" not in train._jdf.queryExecution().executedPlan().toString()
    assert train.count() + test.count() == 20_000 and 3_600 < test.count() < 4_400
    assert train.join(test, "n").count() == 0


def test_changes_are_ordered_without_their_states(spark):
    log = attribute_change_log(spark.createDataFrame([], SUBSCRIBER_SCHEMA), spark.createDataFrame([], CHANGE_SCHEMA))
    assert "lag(struct(customer_status" not in log._jdf.queryExecution().analyzed().toString()
