"""Reports built on the risk card, over made-up subscribers with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from churnlens.plans.insight.reports import revenue_at_risk_by_city, risk_score_backtest
from churnlens.plans.insight.retention import next_best_offer
from churnlens.schema import SUBSCRIBER_SCHEMA
from tests.test_reports_by_hand import rows, subscriber

# A subscriber scores 3 unless told otherwise (under a year, no support); with these, 9, and 7 after a year.
RISKY = {"contract": "Month-to-Month", "internet_type": "Fiber Optic", "payment_method": "Electronic Check"}


def test_backtest_counts_both_outcomes_per_score(spark):
    people = [subscriber("a", "Stayed"), subscriber("b", "Churned"), subscriber("b", "Churned"), subscriber("n", "Joined"), subscriber("x", None),
              subscriber("c", "Churned", tenure=12, premium_tech_support=None), subscriber("d", "Stayed", **RISKY),
              subscriber(None, "Churned", tenure=12, **RISKY), subscriber("e", "Stayed", contract="Month-to-Month")]
    assert sorted(rows(risk_score_backtest(spark.createDataFrame(people, SUBSCRIBER_SCHEMA)))) == [
        (0, "Low Risk", 1, 1, 100.0), (3, "Low Risk", 3, 2, 66.67), (6, "Medium Risk", 1, 0, 0.0), (7, "High Risk", 1, 1, 100.0),
        (9, "High Risk", 1, 0, 0.0)]


def test_revenue_at_risk_is_a_share_of_the_city_s_active_charges(spark):
    people = [subscriber("a", "Stayed", charge="90.00", city="A", **RISKY), subscriber(None, "Stayed", charge="10.50", city="A", **RISKY),
              subscriber("b", "Stayed", charge="99.50", city="A"), subscriber("c", "Churned", charge="500.00", city="A", **RISKY),
              subscriber("d", "Stayed", charge="50.00", city="B"), subscriber("e", "Stayed", charge="30.00", city=None, tenure=12, **RISKY)]
    found = rows(revenue_at_risk_by_city(spark.createDataFrame(people, SUBSCRIBER_SCHEMA)))
    # 100.50 of 200.00 is 50.25 %, rounded away from zero.
    assert sorted(found, key=str) == [("A", 1, Decimal("100.50"), 50.3), (None, 1, Decimal("30.00"), 100.0)]


def test_best_offer_among_customers_like_them(spark):
    def group(offer, stayed, churned, **more):
        return [subscriber(f"{offer}{n}", "Stayed" if n < stayed else "Churned", offer=offer, **{**RISKY, "tenure": 8, **more})
                for n in range(stayed + churned)]
    people = group("Offer C", 2, 1) + group("Offer B", 4, 2) + group("None", 1, 2) + group("Offer A", 2, 0)
    # Offer D has kept everyone, but customers of another tenure; there is nobody to learn from for the last one.
    people += group("Offer D", 3, 0, tenure=3) + [subscriber("new", "Stayed", offer=None, tenure=30, **RISKY)]
    found = {r.customer_id: tuple(r)[1:] for r in next_best_offer(spark.createDataFrame(people, SUBSCRIBER_SCHEMA), min_customers=3).collect()}
    assert len(found) == 2 + 4 + 1 + 2 + 3 + 1
    # Offers B and C tie at two thirds, so the first name wins; Offer A had too few customers.
    assert found["None0"] == ("None", 33.3, "Offer B", 66.7)
    assert found["Offer C0"] == ("Offer C", 66.7, "Offer B", 66.7)
    assert found["Offer A0"] == ("Offer A", None, "Offer B", 66.7)
    assert found["Offer D1"] == ("Offer D", 100.0, "Offer D", 100.0)
    assert found["new"] == (None, None, None, None)
