"""The churn reports over a few made-up subscribers, with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.operators.shares import condition_counts, segment_profile, value_lost
from churnlens.plans.churn import reports
from churnlens.schema import SUBSCRIBER_SCHEMA

BASE = {"gender": "Female", "married": "Yes", "number_of_dependents": 0, "city": "Ashford", "number_of_referrals": 1,
        "offer": "None", "phone_service": "Yes", "internet_service": "Yes", "internet_type": "Cable",
        "premium_tech_support": "No", "contract": "One Year", "payment_method": "Credit Card"}


def subscriber(customer_id, status, age=40, tenure=10, charge="80.00", revenue="100.00", **more):
    row = {**BASE, "customer_id": customer_id, "customer_status": status, "age": age, "tenure_in_months": tenure,
           "monthly_charge": Decimal(charge), "total_revenue": Decimal(revenue), **more}
    return tuple(row.get(f.name) for f in SUBSCRIBER_SCHEMA)


@pytest.fixture(scope="module")
def table(spark):
    return lambda rows: spark.createDataFrame(rows, SUBSCRIBER_SCHEMA)


@pytest.fixture(scope="module")
def mixed(table):
    """Three churners, three active rows with a repeated one, one new and one without ID or status."""
    return table([
        subscriber("a", "Churned", revenue="100.01", churn_category="Price", churn_reason="Too dear"),
        subscriber("b", "Churned", revenue="200.00", churn_category="Price", churn_reason="Too dear", contract=None),
        subscriber("c", "Churned", revenue="0.00", churn_category="Attitude", number_of_dependents=2, number_of_referrals=0),
        subscriber("d", "Stayed", revenue="300.00"), subscriber("d", "Stayed", revenue="300.00"),
        subscriber("e", "Stayed", revenue="99.99", tenure=3), subscriber("f", "Joined", tenure=1, revenue="0.00"),
        subscriber(None, None, tenure=None, revenue="0.00")])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_data_checks(mixed):
    assert rows(reports.customer_count(mixed)) == [(6,)]
    assert rows(reports.duplicate_customers(mixed)) == [("d", 2)]
    assert rows(reports.null_audit(mixed)) == [(1, 1, 0, 0, 6, 1)]


def test_shares_round_half_up_and_null_is_a_group(mixed):
    assert set(rows(reports.status_distribution(mixed))) == {
        ("Churned", 3, 37.5), ("Stayed", 3, 37.5), ("Joined", 1, 12.5), (None, 1, 12.5)}
    assert set(rows(reports.revenue_by_status(mixed))) == {
        ("Churned", 3, 301, 30.0), ("Stayed", 3, 700, 70.0), ("Joined", 1, 0, 0.0), (None, 0, 0, 0.0)}
    assert {r.contract: r.churned for r in reports.churn_by_contract(mixed).collect()} == {"One Year": 2, None: 1}


def test_one_of_eight_and_seven_of_a_hundred(table):
    # 23 of 80 is 28.75 %, which rounds up to 28.8; 7 of 100 must not become 8 by a ceiling of 7.000000000000001.
    many = [subscriber(str(i), "Churned", gender="Female" if i < 23 else "Male") for i in range(80)]
    assert {r.gender: r.churn_pct for r in reports.churn_by_gender(table(many)).collect()} == {"Female": 28.8, "Male": 71.3}
    tenures = [subscriber(str(i), "Churned", tenure=6 if i < 7 else 7) for i in range(100)]
    assert {r[0]: r.churn_pct for r in reports.churn_by_tenure(table(tenures)).collect()} == {"0–6 months": 7, "7–12 months": 93}


def test_tenure_band_edges(table):
    edges = {0: "0–6 months", 6: "0–6 months", 7: "7–12 months", 12: "7–12 months", 13: "1–2 years", 24: "1–2 years",
             25: "> 2 years", None: "> 2 years"}
    for tenure, label in edges.items():
        assert reports.churn_by_tenure(table([subscriber("a", "Churned", tenure=tenure)])).first()[0] == label
    fresh = {1: "1 Month", 2: "1–6 Months", 6: "1–6 Months", 7: "1 Year", 12: "1 Year", 13: "1–2 Years", 25: "> 2 Years"}
    for tenure, label in fresh.items():
        assert reports.new_customer_tenure(table([subscriber("a", "Joined", tenure=tenure)])).first().tenure_band == label


def test_risk_card_and_conditions(table):
    worst = {"contract": "Month-to-Month", "internet_type": "Fiber Optic", "payment_method": "Electronic Check"}
    df = table([subscriber("top", "Stayed", tenure=11, charge="80.01", **worst),
                subscriber("edge", "Stayed", tenure=12, charge="80.00", **worst),
                subscriber("plain", "Stayed", tenure=12, premium_tech_support="Yes", offer="Offer A"),
                subscriber("gone", "Churned", **worst)])
    assert [(r.customer_id, r.churn_risk_score, r.risk_level) for r in reports.customer_risk_scores(df).collect()] == [
        ("top", 11, "High Risk"), ("edge", 7, "High Risk"), ("plain", 0, "Low Risk")]
    # Both risky customers meet all four conditions; the plain one meets none and is left out of the share.
    assert rows(reports.risk_level_summary(df)) == [("High Risk", 2, 100.0, 4)]


def test_executive_summary(mixed):
    assert rows(reports.executive_summary(mixed)) == [(8, 3, 37.5, 1000, 301, 30.0, 80.0, 80.0, "Price")]


def test_ranked_reports_are_ordered_with_ties_by_key(table):
    cities = [subscriber(f"{c}{i}", "Churned" if i < n else "Stayed", city=c)
              for c, n in (("B", 10), ("A", 10), ("C", 20), ("D", 5), ("E", 1)) for i in range(31)]
    assert [r.city for r in reports.top_churn_cities(table(cities)).collect()] == ["C", "A", "B", "D"]
    assert [r.city for r in reports.city_revenue_loss(table(cities)).collect()] == ["C", "A", "B", "D", "E"]


def test_every_report_runs_on_an_empty_table(table):
    empty = table([])
    for name, report in reports.REPORTS.items():
        assert len(rows(report(empty))) <= 1, name


def test_segment_operators_on_another_table(spark):
    orders = spark.createDataFrame([("n", 1, 10, True), ("n", 2, 30, False), ("s", 3, 5, False), ("s", 3, 5, True)],
                                   "region string, id int, amount int, returned boolean")
    orders = orders.withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    lost = value_lost(orders, ["region"], "amount", F.col("returned"), key="id", min_size=2, size_name="orders",
                      total_name="sold", lost_name="back", pct_name="back_pct")
    assert set(rows(lost)) == {("n", 2, 40, 10, 25.0), ("s", 2, 10, 5, 50.0)}
    assert set(rows(segment_profile(orders, ["region"], {"largest": F.max("id")}, key=None))) == {("n", 2, 2), ("s", 2, 3)}
    assert set(rows(condition_counts(orders, "id", [F.col("returned"), F.col("amount") > 9]))) == {(1, 2), (2, 1), (3, 1)}


def test_revenue_by_category_reads_the_table_once(spark, tmp_path):
    spark.createDataFrame([subscriber("a", "Churned", revenue="100.00", churn_category="Price")], SUBSCRIBER_SCHEMA).write.parquet(str(tmp_path / "s"))
    report = reports.revenue_lost_by_category(spark.read.parquet(str(tmp_path / "s")))
    report.collect()
    final = report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan") == 1
