"""What an attribute or an offer does by itself, with all other attributes held equal."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.attribute_fits import CodedRows, coded_rows, maximum
from churnlens.operators.shares import count_where, is_status
from churnlens.plans.churn.reports import CHURNED, JOINED, STAYED
from churnlens.plans.insight.reports import BREAKDOWN_DIMENSIONS


def attributes_without(*names: str) -> dict[str, Column]:
    """The segments of the churner breakdowns and the payment method, but for the named ones."""
    found = {name: segment() for name, segment in BREAKDOWN_DIMENSIONS} | {"payment_method": F.col("payment_method")}
    return {name: segment for name, segment in found.items() if name not in names}


# -- the monthly risk of churning ----------------------------------------------------------

def churn_hazard_by_attribute(subscribers: DataFrame) -> DataFrame:
    """How much each attribute value raises or lowers the monthly risk of churning, at equal tenure.

    Churners left in their last month of tenure; everyone else has only been seen so far.  The
    risks are proportional hazards: the coefficients maximise the log partial likelihood (ties
    by Breslow's form) minus half their sum of squares, so they are unique and an attribute's
    add up to 0.  ``hazard_ratio`` compares a value with its attribute's average value.
    """
    seen = subscribers.where((F.col("tenure_in_months") >= 1) & F.col("customer_status").isin(STAYED, CHURNED, JOINED))
    coded = coded_rows(seen, attributes_without("tenure_band"), {"tenure": F.col("tenure_in_months")},
                       {"customers": F.count(F.lit(1)), "churned": count_where(is_status(CHURNED))})
    size = len(coded.values)
    found = coded.summed(lambda has, rows: np.stack([rows["customers"] @ has, rows["churned"] @ has])) if size else np.zeros((2, 0))
    ratios = np.exp(hazard_coefficients(coded, found[1]))
    return subscribers.sparkSession.createDataFrame(
        [(*value, int(n), int(d), float(r)) for value, n, d, r in zip(coded.values, *found, ratios)],
        "attribute string, value string, customers bigint, churned bigint, hazard_ratio double")


def hazard_coefficients(coded: CodedRows, churned: np.ndarray) -> np.ndarray:
    """The coefficients, given how many with each value churned."""
    leavers = coded.rows.groupBy("tenure").agg(F.sum("churned").alias("n")).where("n > 0").orderBy("tenure").collect()
    if not leavers:
        return np.zeros(len(coded.values))
    months, left = np.array([r.tenure for r in leavers]), np.array([float(r.n) for r in leavers])
    values, first = len(coded.values), sum(name == coded.values[0][0] for name, _ in coded.values)

    def at_risk(at: np.ndarray) -> np.ndarray:
        """For each month in which someone left, the summed risk of all customers then there, by attribute value."""
        def part(has: np.ndarray, rows: pd.DataFrame) -> np.ndarray:
            last = np.searchsorted(months, rows["tenure"], side="right")
            total = np.zeros((len(months) + 1, values))
            np.add.at(total, last, has * (rows["customers"] * np.exp(has @ at)).to_numpy()[:, None])
            return total
        return coded.summed(part)[1:][::-1].cumsum(axis=0)[::-1]

    def height(at: np.ndarray) -> tuple[float, np.ndarray]:
        by_value = at_risk(at)
        # Everyone has one value of the first attribute, so these add up to all.
        everyone = by_value[:, :first].sum(axis=1)
        return churned @ at - left @ np.log(everyone) - at @ at / 2, churned - (left / everyone) @ by_value - at

    def curvature(at: np.ndarray) -> np.ndarray:
        by_value = at_risk(at)
        everyone = by_value[:, :first].sum(axis=1)
        so_far = np.concatenate([[0], np.cumsum(left / everyone)])

        def part(has: np.ndarray, rows: pd.DataFrame) -> np.ndarray:
            weight = rows["customers"] * np.exp(has @ at) * so_far[np.searchsorted(months, rows["tenure"], side="right")]
            return has.T @ (has * weight.to_numpy()[:, None])
        shares = by_value / everyone[:, None]
        return coded.summed(part) - shares.T @ (shares * left[:, None]) + np.eye(values)

    return maximum(values, height, curvature)


# -- offers among comparable customers ---------------------------------------------------------

NO_OFFER = "None"


def offer_effect_among_comparable(subscribers: DataFrame, balance_out: str | None = None) -> DataFrame:
    """Each offer's retention beside that of customers without an offer who are weighted to resemble its customers.

    Per offer, a logistic model tells its customers from those without an offer by their other
    attributes; it maximises the log-likelihood minus half the coefficients' sum of squares.  A customer
    without an offer then weighs exp(score), the odds of having it up to a constant.  ``balance_out``
    names where to store how alike the groups became (``attribute_balance``).
    """
    known = subscribers.where(F.col("customer_id").isNotNull() & F.col("offer").isNotNull())
    coded = coded_rows(known, attributes_without("offer"), {"offer": F.col("offer")},
                       {"customers": F.count(F.lit(1)), "stayed": count_where(is_status(STAYED))})
    groups = {r.offer: r for r in coded.rows.groupBy("offer").agg(F.sum("customers").alias("customers"), F.sum("stayed").alias("stayed")).collect()}
    offers = sorted(groups.keys() - {NO_OFFER})
    scores = {offer: offer_scores(coded, offer) for offer in offers} if NO_OFFER in groups else {}

    def part(has: np.ndarray, rows: pd.DataFrame) -> np.ndarray:
        without = (rows["offer"] == NO_OFFER).to_numpy()
        customers, stayed = rows["customers"].to_numpy() * without, rows["stayed"].to_numpy() * without
        weights = np.exp([has @ s for s in scores.values()])
        return np.column_stack([weights @ stayed, weights @ customers, (weights * customers) @ has])
    weighted = dict(zip(scores, coded.summed(part))) if scores else {}
    spark = subscribers.sparkSession
    if balance_out:
        attribute_balance(coded, weighted).write.mode("overwrite").parquet(balance_out)
    return spark.createDataFrame(
        [(offer, groups[offer].customers, 100 * groups[offer].stayed / groups[offer].customers,
          float(100 * weighted[offer][0] / weighted[offer][1]) if offer in weighted else None) for offer in offers],
        "offer string, customers bigint, retention_rate_pct double, comparable_rate_pct double")


def offer_scores(coded: CodedRows, offer: str) -> np.ndarray:
    """The coefficients that tell customers with ``offer`` from those without any."""
    size = len(coded.values) + 1

    def inputs(has: np.ndarray, rows: pd.DataFrame, at: np.ndarray):
        """Rows of the two groups with a constant, how many customers they stand for, whether they have the offer, and the odds' logarithm."""
        taking = rows["offer"].isin([offer, NO_OFFER]).to_numpy()
        x = np.column_stack([has[taking], np.ones(taking.sum())])
        return x, rows["customers"].to_numpy()[taking], (rows["offer"] == offer).to_numpy()[taking], x @ at

    def height(at: np.ndarray) -> tuple[float, np.ndarray]:
        def part(has: np.ndarray, rows: pd.DataFrame) -> np.ndarray:
            x, n, own, z = inputs(has, rows, at)
            return np.concatenate([[n @ (own * z - np.logaddexp(0, z))], (n * (own - np.exp(-np.logaddexp(0, -z)))) @ x])
        total, free = coded.summed(part), np.append(at[:-1], 0)
        return total[0] - free @ free / 2, total[1:] - free

    def curvature(at: np.ndarray) -> np.ndarray:
        def part(has: np.ndarray, rows: pd.DataFrame) -> np.ndarray:
            x, n, _, z = inputs(has, rows, at)
            return x.T @ (x * (n * np.exp(-np.logaddexp(0, z) - np.logaddexp(0, -z)))[:, None])
        return coded.summed(part) + np.diag([1.0] * (size - 1) + [0.0])

    return maximum(size, height, curvature)[:-1]


def attribute_balance(coded: CodedRows, weighted: dict[str, np.ndarray]) -> DataFrame:
    """Per offer and attribute value, its share among the offer's customers and among the weighted others, in percent."""
    offers = list(weighted)

    def part(has: np.ndarray, rows: pd.DataFrame) -> np.ndarray:
        return np.stack([(rows["customers"] * (rows["offer"] == offer)).to_numpy() @ has for offer in offers])
    own = coded.summed(part) if offers else []
    first = sum(name == coded.values[0][0] for name, _ in coded.values) if offers else 0
    rows = [(offer, *value, float(100 * a / mine[:first].sum()), float(100 * b / weighted[offer][1]))
            for offer, mine in zip(offers, own) for value, a, b in zip(coded.values, mine, weighted[offer][2:])]
    return coded.rows.sparkSession.createDataFrame(
        rows, "offer string, attribute string, value string, offer_share_pct double, comparable_share_pct double")
