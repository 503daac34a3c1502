"""Further churn reports over the subscriber snapshot.

Same conventions as the thirty core reports (``churnlens.plans.churn.reports``):
churners are rows with status exactly 'Churned', headcounts count non-NULL
IDs unless stated, NULL is a group, rounding is exact and half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions import labels
from churnlens.functions.exact import WIDE, mean_money, money_ratio, round_ratio
from churnlens.operators.shares import (
    count_where,
    is_status,
    outcome_rate,
    rank_within,
    share_of_total,
    top_k,
)
from churnlens.operators.summary import kpi_summary
from churnlens.plans.churn.reports import CHURNED, STAYED, churners, score_rows

# The twelve single-attribute churner breakdowns: (dimension, segment expression).
BREAKDOWN_DIMENSIONS = (
    ("age_group", labels.age_group),
    ("gender", lambda: F.col("gender")),
    ("married", lambda: F.col("married")),
    ("dependents", labels.dependents_flag),
    ("referral_status", labels.referral_flag),
    ("contract", lambda: F.col("contract")),
    ("offer", lambda: F.col("offer")),
    ("internet_type", lambda: F.col("internet_type")),
    ("premium_tech_support", lambda: F.col("premium_tech_support")),
    ("phone_service", lambda: F.col("phone_service")),
    ("internet_service", lambda: F.col("internet_service")),
    ("tenure_band", labels.tenure_band),
)


def churn_breakdowns_all_dimensions(subscribers: DataFrame) -> DataFrame:
    """All twelve churner breakdowns as one long table, from one scan.

    Each churner row is expanded into its twelve (dimension, segment) pairs
    and counted in the same stage, so only aggregated rows are shuffled.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"),
                               segment().cast("string").alias("segment"))
                      for name, segment in BREAKDOWN_DIMENSIONS])
    exploded = churners(subscribers).select(
        "customer_id", F.inline(pairs))
    groups = exploded.groupBy("dimension", "segment").agg(
        F.count("customer_id").alias("churned"))
    return share_of_total(groups, "churned", "churn_pct", 1, within=["dimension"])


def city_churn_ranking(subscribers: DataFrame) -> DataFrame:
    """Churn rate of every city, ranked by the unrounded rate, without cut-off."""
    cities = subscribers.groupBy("city").agg(
        F.count("customer_id").alias("total_customers"),
        count_where(is_status(CHURNED), key="customer_id").alias("churned"))
    exact_rate = F.when(F.col("total_customers") > 0,
                        F.col("churned").cast(T.DecimalType(20, 0))
                        / F.col("total_customers").cast(T.DecimalType(20, 0)))
    # One row per city; the city list is bounded, so one ordered window is cheap.
    ranked = cities.withColumn("__rate", exact_rate).withColumn(
        "rate_rank", F.rank().over(Window.orderBy(F.col("__rate").desc_nulls_last())).cast("bigint"))
    return ranked.select("city", "total_customers", "churned",
                         round_ratio("churned", "total_customers", 2).alias("churn_rate_pct"),
                         "rate_rank")


def _churn_rate(subscribers: DataFrame, by) -> DataFrame:
    return outcome_rate(subscribers, by,
                        {"churned": count_where(is_status(CHURNED), key="customer_id")},
                        rate_name="churn_rate_pct", rate_of="churned", places=1)


def churn_rate_by_tenure_band(subscribers: DataFrame) -> DataFrame:
    """Churn rate within each tenure band of the churner profile (all customers of the band)."""
    return _churn_rate(subscribers, [labels.tenure_band().alias("tenure_band")])


def churn_rate_by_contract_and_internet_type(subscribers: DataFrame) -> DataFrame:
    """Churn rate for each (contract, internet type) pair."""
    return _churn_rate(subscribers, ["contract", "internet_type"])


def offer_uplift_by_contract(subscribers: DataFrame) -> DataFrame:
    """Retention rate of each offer within each contract, against the contract's no-offer rate.

    ``uplift_pts`` is the offer's retention rate minus the rate of customers on
    the same contract with offer 'None', in percentage points, computed from
    the counts before rounding.  The comparison runs over the small
    (contract, offer) aggregate, one window per contract.
    """
    cells = outcome_rate(subscribers, ["contract", "offer"],
                         {"stayed": count_where(is_status(STAYED))},
                         rate_name="retention_rate_pct", rate_of="stayed", places=1)
    per_contract = Window.partitionBy("contract")
    no_offer = F.col("offer") == "None"
    base_n = F.max(F.when(no_offer, F.col("total_customers"))).over(per_contract)
    base_st = F.max(F.when(no_offer, F.col("stayed"))).over(per_contract)
    with_base = cells.withColumn("__n0", base_n).withColumn("__s0", base_st)
    wide = [F.col(c).cast(WIDE) for c in ("stayed", "total_customers", "__s0", "__n0")]
    stayed, total, base_stayed, base_total = wide
    gap = stayed * base_total - base_stayed * total
    return with_base.select(
        "contract", "offer", "total_customers", "stayed", "retention_rate_pct",
        round_ratio("__s0", "__n0", 1).alias("baseline_rate_pct"),
        round_ratio(gap, total * base_total, 1).alias("uplift_pts"))


def demographic_churn_matrix(subscribers: DataFrame) -> DataFrame:
    """Churn rate by age band and gender together."""
    return _churn_rate(subscribers, [labels.age_group().alias("age_group"), "gender"])


def churn_rate_by_referral_count(subscribers: DataFrame) -> DataFrame:
    """Churn rate and mean lifetime revenue for each number of referrals."""
    out = outcome_rate(subscribers, ["number_of_referrals"],
                       {"churned": count_where(is_status(CHURNED), key="customer_id")},
                       rate_name="churn_rate_pct", rate_of="churned", places=1,
                       extra=[F.sum("total_revenue").alias("__rev"),
                              F.count("total_revenue").alias("__revs")])
    return out.select("number_of_referrals", "total_customers", "churned", "churn_rate_pct",
                      mean_money("__rev", "__revs", 2).alias("avg_total_revenue"))


def risk_score_backtest(subscribers: DataFrame) -> DataFrame:
    """The weighted risk card applied to stayed and churned rows, against actual churn."""
    scored = score_rows(subscribers.where(is_status(STAYED) | is_status(CHURNED)))
    return (scored.groupBy("churn_risk_score", "risk_level").agg(
        F.count(F.lit(1)).alias("customers"),
        count_where(is_status(CHURNED)).alias("churned"))
        .withColumn("churn_rate_pct", round_ratio("churned", "customers", 2)))


def revenue_at_risk_by_city(subscribers: DataFrame, *, high_risk_score: int = 7) -> DataFrame:
    """Monthly charges carried by high-risk active customers in each city."""
    active = score_rows(subscribers.where(is_status(STAYED)))
    high = F.col("churn_risk_score") >= high_risk_score
    cities = active.groupBy("city").agg(
        F.count(F.when(high, 1)).alias("__high_rows"),
        count_where(high, key="customer_id").alias("high_risk_customers"),
        F.sum(F.when(high, F.col("monthly_charge"))).alias("monthly_charge_at_risk"),
        F.sum("monthly_charge").alias("__city_charge"))
    return (cities.where(F.col("__high_rows") > 0)
            .select("city", "high_risk_customers",
                    F.col("monthly_charge_at_risk").cast(T.DecimalType(22, 2))
                    .alias("monthly_charge_at_risk"),
                    money_ratio("monthly_charge_at_risk", "__city_charge", 1).alias("at_risk_pct")))


def top_reasons_per_city(subscribers: DataFrame, *, min_customers: int = 31, k: int = 3) -> DataFrame:
    """The ``k`` commonest churn reasons within each city of at least ``min_customers``."""
    large = (subscribers.groupBy("city").agg(F.count("customer_id").alias("__size"))
             .where(F.col("__size") >= min_customers).select("city"))
    reasons = (subscribers.where(is_status(CHURNED) & F.col("churn_reason").isNotNull())
               .groupBy("city", "churn_reason").agg(F.count("customer_id").alias("churned")))
    in_large = reasons.join(large, reasons["city"].eqNullSafe(large["city"]), "left_semi")
    shared = share_of_total(in_large, "churned", "city_share_pct", 1, within=["city"])
    ranked = rank_within(shared, ["city"], [F.col("churned").desc(), F.col("churn_reason").asc()],
                         "reason_rank")
    return (ranked.where(F.col("reason_rank") <= k)
            .select("city", F.col("reason_rank").cast("int").alias("reason_rank"),
                    "churn_reason", "churned", "city_share_pct"))


def churn_survival_curve(subscribers: DataFrame) -> DataFrame:
    """Share of customers still retained at each month of tenure (Kaplan-Meier).

    Active and new customers are censored at their tenure.  Rows are first
    counted per tenure month, so the running products see one row per month.
    """
    rows = subscribers.where(F.col("tenure_in_months").isNotNull()
                             & (F.col("tenure_in_months") >= 1)
                             & F.col("customer_status").isin(STAYED, CHURNED, "Joined"))
    per_month = rows.groupBy("tenure_in_months").agg(
        F.count(F.lit(1)).alias("__rows"),
        count_where(is_status(CHURNED)).alias("churned"))
    months = (per_month.agg(F.max("tenure_in_months").alias("__max"))
              .where(F.col("__max").isNotNull())
              .select(F.explode(F.sequence(F.lit(1), F.col("__max"))).alias("tenure_in_months")))
    filled = (months.join(per_month, "tenure_in_months", "left")
              .fillna(0, subset=["__rows", "churned"]))
    # Months are few (one per month of tenure); ordered windows over them are cheap.
    later = Window.orderBy(F.col("tenure_in_months").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("tenure_in_months").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    at_risk = filled.withColumn("at_risk", F.sum("__rows").over(later).cast("bigint"))
    step = F.when(F.col("at_risk") > 0, 1 - F.col("churned") / F.col("at_risk")).otherwise(1.0)
    return (at_risk.withColumn("__step", step)
            .withColumn("survival", F.product("__step").over(earlier))
            .select(F.col("tenure_in_months").cast("int").alias("tenure_in_months"),
                    "at_risk", F.col("churned").cast("bigint").alias("churned"), "survival"))


def city_executive_summary(subscribers: DataFrame) -> DataFrame:
    """The executive headline figures for each city with at least one churner."""
    return kpi_summary(subscribers, ["city"], with_charges=False)


HIGH_VALUE_COLUMNS = ["customer_id", "city", "tenure_in_months", "contract", "total_revenue",
                      "churn_category", "churn_reason"]


def high_value_churners(subscribers: DataFrame, *, k: int = 100) -> DataFrame:
    """The ``k`` churned rows that had brought the most lifetime revenue."""
    rows = subscribers.where(is_status(CHURNED) & F.col("customer_id").isNotNull()
                             & F.col("total_revenue").isNotNull())
    rest = [c for c in subscribers.columns if c not in ("total_revenue", "customer_id")]
    order = [F.col("total_revenue").desc(), F.col("customer_id").asc()] + \
        [F.col(c).asc_nulls_first() for c in rest]
    return top_k(rows, order, k).select(*HIGH_VALUE_COLUMNS)


REPORTS = {
    "churn_breakdowns_all_dimensions": churn_breakdowns_all_dimensions,
    "city_churn_ranking": city_churn_ranking,
    "churn_rate_by_contract_and_internet_type": churn_rate_by_contract_and_internet_type,
    "demographic_churn_matrix": demographic_churn_matrix,
    "risk_score_backtest": risk_score_backtest,
    "revenue_at_risk_by_city": revenue_at_risk_by_city,
    "top_reasons_per_city": top_reasons_per_city,
    "churn_survival_curve": churn_survival_curve,
    "city_executive_summary": city_executive_summary,
    "high_value_churners": high_value_churners,
    "churn_rate_by_referral_count": churn_rate_by_referral_count,
    "churn_rate_by_tenure_band": churn_rate_by_tenure_band,
    "offer_uplift_by_contract": offer_uplift_by_contract,
}


def churn_driver_ranking(subscribers: DataFrame) -> DataFrame:
    """Customer attributes by how strongly each is associated with churn.

    Compares stayed and churned rows per attribute value with what independence
    would give (chi-square).  ``strength`` takes off what chance alone adds for
    attributes with many values, so a long city list does not win by its length.
    """
    known = subscribers.where(F.col("customer_status").isin(STAYED, CHURNED))
    attributes = [*BREAKDOWN_DIMENSIONS, ("payment_method", lambda: F.col("payment_method")), ("city", lambda: F.col("city"))]
    pairs = F.array(*[F.struct(F.lit(name).alias("attribute"), value().cast("string").alias("value"))
                      for name, value in attributes])
    counts = known.select("customer_status", F.inline(pairs)).groupBy("attribute", "value").agg(
        count_where(is_status(STAYED)).alias("stayed"), count_where(is_status(CHURNED)).alias("churned"))
    # One row per attribute value is left, so the window is small.
    whole = Window.partitionBy("attribute")
    totals = counts.withColumns({"all_stayed": F.sum("stayed").over(whole), "all_churned": F.sum("churned").over(whole)})
    rows = F.col("all_stayed") + F.col("all_churned")

    def excess(observed: str, total: str):
        expected = (F.col("stayed") + F.col("churned")) * F.col(total) / rows
        return F.when(F.col(total) > 0, F.pow(F.col(observed) - expected, F.lit(2)) / expected).otherwise(0.0)

    per_attribute = totals.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.max(rows).alias("__rows"),
        F.min(F.least("all_stayed", "all_churned")).alias("__fewer"),
        F.sum(excess("stayed", "all_stayed") + excess("churned", "all_churned")).alias("__chi"))
    chi = F.when((F.col("distinct_values") > 1) & (F.col("__fewer") > 0), F.col("__chi")).otherwise(0.0)
    beyond_chance = F.greatest(chi - F.col("distinct_values") + 1, F.lit(0.0))
    return per_attribute.select("attribute", "distinct_values", chi.alias("chi_square"),
                                F.sqrt(beyond_chance / F.col("__rows")).alias("strength")) \
        .orderBy(F.desc("strength"), "attribute")
