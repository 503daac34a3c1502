"""Rule cards: additive scores from (predicate, weight) pairs, and tiers.

A NULL attribute satisfies no rule and adds 0; scores are sums of
``when(p, w).otherwise(0)``, never of boolean casts, which would turn the
whole score NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[Column, int]


def rule_score(rules: Sequence[Rule]) -> Column:
    """Sum of the weights of the rules whose predicate holds, as int."""
    total = None
    for predicate, weight in rules:
        term = F.when(predicate, F.lit(weight)).otherwise(F.lit(0))
        total = term if total is None else total + term
    return (F.lit(0) if total is None else total).cast("int")


def tier(score: Column | str, lower_bounds: Sequence[tuple[float, str]], other: str) -> Column:
    """Label of the first tier whose inclusive lower bound the score reaches."""
    s = F.col(score) if isinstance(score, str) else score
    expr = None
    for bound, label in lower_bounds:
        expr = F.when(s >= bound, label) if expr is None else expr.when(s >= bound, label)
    return F.lit(other) if expr is None else expr.otherwise(other)


def weighted_risk_rules() -> list[Rule]:
    """The fixed weighted risk card for active customers (scores 0 to 11)."""
    return [
        (F.col("contract") == "Month-to-Month", 3),
        (F.col("monthly_charge") > F.lit(Decimal("80")), 2),
        (F.col("tenure_in_months") < 12, 2),
        (F.col("internet_type") == "Fiber Optic", 2),
        (F.col("premium_tech_support") == "No", 1),
        (F.col("payment_method") == "Electronic Check", 1),
    ]


# Tiers of the weighted card: score >= 7 High, >= 4 Medium, else Low.
WEIGHTED_TIERS = ((7, "High Risk"), (4, "Medium Risk"))
WEIGHTED_OTHER = "Low Risk"


def condition_rules() -> list[Rule]:
    """The unweighted condition count used for high-value active customers."""
    return [
        (F.col("offer").isin("Offer E", "None"), 1),
        (F.col("contract") == "Month-to-Month", 1),
        (F.col("premium_tech_support") == "No", 1),
        (F.col("internet_type") == "Fiber Optic", 1),
    ]


def high_value_cohort() -> Column:
    """Active customers with charge above 70.05, a referral and tenure above 9 months."""
    return ((F.col("customer_status") == "Stayed")
            & (F.col("monthly_charge") > F.lit(Decimal("70.05")))
            & (F.col("number_of_referrals") > 0)
            & (F.col("tenure_in_months") > 9))


# Tiers of the condition count: 3 or more High, 2 Medium, else Low.
CONDITION_TIERS = ((3, "High Risk"), (2, "Medium Risk"))
CONDITION_OTHER = "Low Risk"
