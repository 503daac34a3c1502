"""Whom to keep, with what, and what it is worth: hot spots, offers and expected revenue."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions import labels
from churnlens.functions.exact import WIDE, money_ratio, round_ratio
from churnlens.operators.shares import count_where, is_status
from churnlens.plans.churn.reports import CHURNED, STAYED, score_rows
from churnlens.plans.insight.reports import BREAKDOWN_DIMENSIONS

MONEY = T.DecimalType(22, 2)


def _wider(segment: Column) -> Column:
    """The segments that lack one of the segment's attributes."""
    return F.transform(segment, lambda _, i: F.filter(segment, lambda __, j: i != j))


def churn_hotspots(subscribers: DataFrame, *, max_attributes: int = 3, min_customers: int = 31) -> DataFrame:
    """Customer groups in which churn is higher than in every wider group they belong to.

    A group is described by one to three attributes.  Rows are first counted per
    combination of all attributes, and only these counts are spread over the groups.
    """
    attributes = dict(sorted([*BREAKDOWN_DIMENSIONS, ("payment_method", lambda: F.col("payment_method"))]))
    lost = F.when(is_status(CHURNED), F.col("total_revenue"))
    cells = (subscribers.where(F.col("customer_id").isNotNull())
             .groupBy(*[value().cast("string").alias(f"__{name}") for name, value in attributes.items()])
             .agg(F.count(F.lit(1)).alias("customers"), count_where(is_status(CHURNED)).alias("churned"),
                  F.sum("total_revenue").alias("total_revenue"), F.sum(lost).alias("revenue_lost")))
    measures = ["customers", "churned", "total_revenue", "revenue_lost"]

    chosen = [c for n in range(max_attributes + 1) for c in combinations(range(len(attributes)), n)]
    places = [f"__at{n}" for n in range(max_attributes)]
    groups = F.array(*[F.struct(*[F.lit(c[n] if n < len(c) else None).cast("int").alias(place)
                                  for n, place in enumerate(places)]) for c in chosen])
    spread = cells.select(*measures, F.array(*[F.col(f"__{name}") for name in attributes]).alias("__values"), F.inline(groups))
    texts = [F.get("__values", F.col(place)).alias(f"{place}_value") for place in places]
    counted = (spread.select(*measures, *places, *texts).groupBy(*places, *[f"{p}_value" for p in places])
               .agg(*[F.sum(m).alias(m) for m in measures]))

    # A few thousand groups are left, whatever the number of customers.
    names = F.array(*[F.lit(name) for name in attributes])
    parts = F.array(*[F.when(F.col(p).isNotNull(), F.struct(F.get(names, F.col(p)).alias("attribute"),
                                                           F.col(f"{p}_value").alias("value"))) for p in places])
    segments = counted.select(F.filter(parts, lambda part: part.isNotNull()).alias("segment"), *measures)
    related = segments.withColumn("reference", F.explode(
        F.concat(_wider(F.col("segment")), F.array("segment"))))
    itself = F.col("reference") == F.col("segment")
    there = F.max(F.when(itself, F.struct("customers", "churned"))).over(Window.partitionBy("reference"))
    compared = related.withColumn("__there", there).where(~itself & (F.col("customers") >= min_customers))
    higher = (F.col("churned").cast(WIDE) * F.col("__there.customers").cast("decimal(19,0)")
              > F.col("__there.churned").cast(WIDE) * F.col("customers").cast("decimal(19,0)"))
    hot = compared.groupBy("segment", *measures).agg(F.every(higher).alias("__hot")).where("__hot")

    def money(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0)).cast(MONEY)

    described = [F.get("segment", F.lit(n))[field].alias(f"{field}_{n + 1}")
                 for n in range(max_attributes) for field in ("attribute", "value")]
    return hot.select(*described, "customers", "churned",
                      round_ratio("churned", "customers", 1).alias("churn_rate_pct"),
                      money("total_revenue").alias("total_revenue"), money("revenue_lost").alias("revenue_lost"),
                      money_ratio(money("revenue_lost"), money("total_revenue"), 1).alias("revenue_loss_pct"))


def next_best_offer(subscribers: DataFrame, *, high_risk_score: int = 7, min_customers: int = 31) -> DataFrame:
    """For each high-risk active customer the offer that has kept most of the customers like them.

    Customers are alike if contract, internet type and tenure band agree.  Only
    offers that enough of them have had are compared.
    """
    peers = {"contract": F.col("contract"), "internet_type": F.col("internet_type"), "tenure_band": labels.tenure_band()}
    offers = (subscribers.where(F.col("offer").isNotNull())
              .groupBy(*[value.alias(f"peer_{name}") for name, value in peers.items()], "offer")
              .agg(F.count("customer_id").alias("customers"), count_where(is_status(STAYED)).alias("stayed"))
              .where(F.col("customers") >= min_customers))
    rate = F.col("stayed").cast("decimal(20,0)") / F.col("customers").cast("decimal(20,0)")
    rated = offers.withColumn("pct", round_ratio("stayed", "customers", 1))
    # Offers are few, so a group's rates fit in one row.
    advice = rated.groupBy(*[f"peer_{name}" for name in peers]).agg(
        F.min_by(F.struct("offer", "pct"), F.struct(-rate, "offer")).alias("best"),
        F.map_from_entries(F.collect_list(F.struct("offer", "pct"))).alias("rates"))

    at_risk = score_rows(subscribers.where(is_status(STAYED))).where(F.col("churn_risk_score") >= high_risk_score)
    targets = at_risk.select("customer_id", F.col("offer").alias("current_offer"),
                             *[value.alias(name) for name, value in peers.items()])
    alike = [F.col(name).eqNullSafe(F.col(f"peer_{name}")) for name in peers]
    return targets.join(advice, alike, "left").select(
        "customer_id", "current_offer", F.try_element_at("rates", F.col("current_offer")).alias("current_rate_pct"),
        F.col("best.offer").alias("best_offer"), F.col("best.pct").alias("best_rate_pct"))


def expected_revenue_next_year(subscribers: DataFrame, *, horizon: int = 12) -> DataFrame:
    """Revenue that each active customer will bring within ``horizon`` months.

    The share of customers lost at each month of tenure, per contract, gives the
    months that a customer can be expected to stay.  It is worked out once per
    contract and month of tenure.
    """
    tenure = F.col("tenure_in_months")
    known = subscribers.where(F.col("customer_status").isin(STAYED, CHURNED, "Joined") & (tenure >= 1))
    months = known.groupBy("contract", "tenure_in_months").agg(
        F.count(F.lit(1)).alias("rows"), count_where(is_status(CHURNED)).alias("churned"))
    reached = Window.partitionBy("contract").orderBy(F.desc("tenure_in_months")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    loss = F.struct(tenure.cast("long").alias("month"), (F.col("churned") / F.col("at_risk")).alias("loss"))
    curves = (months.withColumn("at_risk", F.sum("rows").over(reached)).where("churned > 0")
              .groupBy(F.col("contract").alias("on_contract"))
              .agg(F.map_from_entries(F.collect_list(loss)).alias("losses")))

    def month(state: Column, k: Column) -> Column:
        lost = F.coalesce(F.try_element_at("losses", F.col("at_tenure").cast("long") + k), F.lit(0.0))
        staying = state["staying"] * (1 - lost)
        return F.struct(staying.alias("staying"), (state["months"] + staying).alias("months"))

    active = subscribers.where(is_status(STAYED)).select("customer_id", "contract", "tenure_in_months", "monthly_charge")
    starts = active.where(tenure.isNotNull()).select(F.col("contract").alias("of_contract"), tenure.alias("at_tenure")).distinct()
    ahead = F.aggregate(F.sequence(F.lit(1).cast("long"), F.lit(horizon).cast("long")),
                        F.struct(F.lit(1.0).alias("staying"), F.lit(0.0).alias("months")), month)["months"]
    forecast = (starts.join(curves, F.col("of_contract").eqNullSafe(F.col("on_contract")), "left")
                .select("of_contract", "at_tenure", ahead.alias("expected_months")))
    same = F.col("contract").eqNullSafe(F.col("of_contract")) & (tenure == F.col("at_tenure"))
    return active.join(forecast, same, "left").select(
        "customer_id", "contract", "tenure_in_months", "monthly_charge", "expected_months",
        (F.col("monthly_charge").cast("double") * F.col("expected_months")).alias("expected_revenue"))
