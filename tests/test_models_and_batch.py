"""Learned models meet their quality bars; the report set writes every report."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnlens.plans.batch.report_set import churn_report_batch
from churnlens.plans.churn.reports import REPORTS
from churnlens.plans.models import churn_models as models
from churnlens.sources import read_subscribers, table_path
from tests.conftest import data_folder


def _subscribers(spark, scale="sf0.01"):
    return read_subscribers(spark, table_path(data_folder(scale), "subscribers"))


def test_propensity_model_meets_holdout_bar(spark, scratch):
    df = _subscribers(spark)
    _, metrics = models.fit_propensity(df, seed=42)
    assert metrics["holdout_auc"] >= 0.70
    assert abs(metrics["holdout_mean_probability"] - metrics["holdout_churn_share"]) <= 0.05
    scored = models.churn_propensity_model(df, scratch)
    assert scored.columns == ["customer_id", "churn_probability"]
    assert scored.count() == df.where(F.col("customer_status") == "Stayed").count()
    bounds = scored.agg(F.min("churn_probability"), F.max("churn_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    assert spark.read.json(f"{scratch}/metrics").first().holdout_auc >= 0.70


def test_segmentation_assigns_every_row(spark):
    df = _subscribers(spark, "odd")
    seg = models.customer_segmentation(df, k=4)
    assert seg.count() == df.count()
    sizes = {r.segment: r.segment_rows for r in seg.select("segment", "segment_rows").distinct().collect()}
    assert set(sizes) <= {0, 1, 2, 3}
    assert sum(sizes.values()) == df.count()


def test_risk_weight_fit_has_one_row_per_condition(spark):
    fitted = models.risk_weight_fit(_subscribers(spark)).collect()
    assert [r.condition for r in fitted] == models.RISK_CONDITION_NAMES
    assert [r.hand_weight for r in fitted] == [3, 2, 2, 2, 1, 1]
    positive = sum(r.fitted_weight for r in fitted if r.fitted_weight > 0)
    assert abs(positive - 11) < 0.1


def test_report_set_writes_all_thirty(spark, scratch):
    df = _subscribers(spark, "sf0.001")
    index = {r.report: r for r in churn_report_batch(df, scratch).collect()}
    assert set(index) == set(REPORTS)
    for name, report in REPORTS.items():
        assert index[name].rows == report(df).count()
