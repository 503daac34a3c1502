"""The thirty churn reports over a subscriber snapshot.

Each report takes the conformed snapshot (``churnlens.sources.read_subscribers``)
and returns a lazy DataFrame with fixed column names and types.  Counts and
ceilings are bigint, rounded figures double.  Rules shared by all reports:

* A churner is a row whose ``customer_status`` is exactly ``'Churned'``;
  NULL status is never a churner, an active customer is ``'Stayed'``.
* Headcounts count non-NULL ``customer_id`` values unless a report says it
  counts rows; repeated rows count each time.
* A NULL grouping value is a group of its own; text is grouped exactly.
* ``churn_pct`` is a group's share of the churners in the report, and
  ``churn_rate_pct`` is churners within a group; shares are taken before
  any limit.  Rounding is half away from zero and exact.
* "Revenue lost" is lifetime revenue already earned from churners.
* Where an order is given, ties are broken by the group keys ascending with
  NULL first, so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import labels
from churnlens.functions.exact import (
    ceil_mean_money,
    ceil_money,
    ceil_ratio,
    mean_money,
    round_money,
    round_ratio,
    truncated_mean,
)
from churnlens.functions.rules import (
    CONDITION_OTHER,
    CONDITION_TIERS,
    WEIGHTED_OTHER,
    WEIGHTED_TIERS,
    condition_rules,
    high_value_cohort,
    rule_score,
    tier,
    weighted_risk_rules,
)
from churnlens.operators.quality import distinct_count, duplicate_keys, null_counts
from churnlens.operators.shares import (
    condition_counts,
    count_share,
    count_where,
    is_status,
    outcome_rate,
    segment_profile,
    top_k,
    value_lost,
    value_share,
)
from churnlens.operators.summary import kpi_summary

CHURNED = "Churned"
STAYED = "Stayed"
JOINED = "Joined"


def churners(subscribers: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'Churned'."""
    return subscribers.where(is_status(CHURNED))


def _desc_then_keys(metric: str, *keys: str):
    return [F.col(metric).desc(), *[F.col(k).asc_nulls_first() for k in keys]]


# -- data validation ---------------------------------------------------------

def customer_count(subscribers: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL customer IDs."""
    return distinct_count(subscribers, "customer_id", "total_customers")


def duplicate_customers(subscribers: DataFrame) -> DataFrame:
    """Customer IDs found on more than one row, with their row counts."""
    return duplicate_keys(subscribers, "customer_id")


NULL_AUDIT_COLUMNS = (
    ("null_customer_id", "customer_id"),
    ("null_status", "customer_status"),
    ("null_monthly_charge", "monthly_charge"),
    ("null_total_revenue", "total_revenue"),
    ("null_churn_reason", "churn_reason"),
    ("null_tenure", "tenure_in_months"),
)


def null_audit(subscribers: DataFrame) -> DataFrame:
    """NULL counts of the six columns the analysis depends on, in one pass."""
    return null_counts(subscribers, dict(NULL_AUDIT_COLUMNS))


# -- overview and revenue ----------------------------------------------------

def status_distribution(subscribers: DataFrame) -> DataFrame:
    """Rows per status and their share of all rows (2 places)."""
    return count_share(subscribers, ["customer_status"], key=None,
                       count_name="customer_count", pct_name="percentage", rounding=2)


def revenue_by_status(subscribers: DataFrame) -> DataFrame:
    """Customers, ceiled revenue and share of all revenue per status."""
    return value_share(subscribers, ["customer_status"], "total_revenue",
                       count_name="customer_count", sum_name="total_revenue",
                       pct_name="revenue_percentage", places=1)


def churn_revenue_loss(subscribers: DataFrame) -> DataFrame:
    """Revenue already earned from churners, their number and mean charge."""
    return churners(subscribers).agg(
        ceil_money(F.sum("total_revenue")).alias("total_revenue_lost"),
        F.count("customer_id").alias("total_churned_customers"),
        ceil_mean_money(F.sum("monthly_charge"), F.count("monthly_charge"))
        .alias("avg_monthly_charge_churner"))


# -- geography ---------------------------------------------------------------

def top_churn_cities(subscribers: DataFrame, *, min_customers: int = 31, k: int = 4) -> DataFrame:
    """The ``k`` cities of at least ``min_customers`` customers with the highest churn rate."""
    cities = (subscribers.groupBy("city").agg(
        F.count("customer_id").alias("total_customers"),
        count_where(is_status(CHURNED), key="customer_id").alias("churned"))
        .where((F.col("total_customers") >= min_customers) & (F.col("churned") >= 1))
        .withColumn("churn_rate_pct", ceil_ratio("churned", "total_customers")))
    return top_k(cities, _desc_then_keys("churn_rate_pct", "city"), k)


# -- churner profiles --------------------------------------------------------

def _churn_profile(subscribers: DataFrame, name: str, segment, order_by: str | None,
                   rounding: int | str = 1) -> DataFrame:
    out = count_share(churners(subscribers), [segment.alias(name) if not isinstance(segment, str)
                                              else F.col(segment)], rounding=rounding)
    if order_by is not None:
        out = out.orderBy(*_desc_then_keys(order_by, name))
    return out


def churn_by_age(subscribers: DataFrame) -> DataFrame:
    """Churners per age band and their share of churners."""
    return _churn_profile(subscribers, "age_group", labels.age_group(), "churn_pct")


def churn_by_gender(subscribers: DataFrame) -> DataFrame:
    """Churners per gender and their share of churners."""
    return _churn_profile(subscribers, "gender", "gender", "churn_pct")


def churn_by_marital_status(subscribers: DataFrame) -> DataFrame:
    """Churners per marital status and their share of churners."""
    return _churn_profile(subscribers, "married", "married", "churn_pct")


def churn_by_dependents(subscribers: DataFrame) -> DataFrame:
    """Churners with and without dependents and their share of churners."""
    return _churn_profile(subscribers, "dependents", labels.dependents_flag(), "churn_pct")


def churn_by_referrals(subscribers: DataFrame) -> DataFrame:
    """Churners who did and did not refer anyone and their share of churners."""
    return _churn_profile(subscribers, "referral_status", labels.referral_flag(), None)


def churn_by_contract(subscribers: DataFrame) -> DataFrame:
    """Churners per contract type and their share of churners."""
    return _churn_profile(subscribers, "contract", "contract", "churned")


def churn_by_offer(subscribers: DataFrame) -> DataFrame:
    """Churners per last accepted offer ('None' is an offer value, not NULL)."""
    return _churn_profile(subscribers, "offer", "offer", "churn_pct")


def churn_by_internet_type(subscribers: DataFrame) -> DataFrame:
    """Churners per internet type; churners without internet form the NULL group."""
    return _churn_profile(subscribers, "internet_type", "internet_type", "churned")


def competitor_churn_by_internet_type(subscribers: DataFrame) -> DataFrame:
    """Churners lost to competitors, per internet type, with shares of that subset."""
    lost_to_rivals = subscribers.where(is_status(CHURNED)
                                       & (F.col("churn_category") == "Competitor"))
    return (count_share(lost_to_rivals, ["internet_type", "churn_category"])
            .orderBy(*_desc_then_keys("churn_pct", "internet_type")))


def churn_by_tech_support(subscribers: DataFrame) -> DataFrame:
    """Churners per premium tech support value and their share of churners."""
    return _churn_profile(subscribers, "premium_tech_support", "premium_tech_support", "churned")


def churn_by_phone_service(subscribers: DataFrame) -> DataFrame:
    """Share of churners with and without phone service (no count column)."""
    return _churn_profile(subscribers, "phone_service", "phone_service", None).drop("churned")


def churn_by_internet_service(subscribers: DataFrame) -> DataFrame:
    """Share of churners with and without internet service (no count column)."""
    return _churn_profile(subscribers, "internet_service", "internet_service", None).drop("churned")


def churn_by_tenure(subscribers: DataFrame) -> DataFrame:
    """Churners per tenure band with their share rounded up (shares may total over 100)."""
    return _churn_profile(subscribers, "tenure_band", labels.tenure_band(), "churned",
                          rounding="ceil")


def new_customer_tenure(subscribers: DataFrame) -> DataFrame:
    """Customers who joined this quarter, per onboarding tenure band."""
    return (subscribers.where(is_status(JOINED))
            .groupBy("customer_status", labels.new_customer_tenure_band().alias("tenure_band"))
            .agg(F.count("customer_id").alias("customer_count")))


# -- reasons and categories --------------------------------------------------

def top_churn_reasons(subscribers: DataFrame, *, k: int = 10) -> DataFrame:
    """The ``k`` commonest detailed reasons with their category and share of churners with a reason."""
    with_reason = subscribers.where(is_status(CHURNED) & F.col("churn_reason").isNotNull())
    reasons = count_share(with_reason, ["churn_reason", "churn_category"],
                          count_name="total_churned", rounding=2)
    return top_k(reasons, _desc_then_keys("total_churned", "churn_reason", "churn_category"), k)


def revenue_lost_by_category(subscribers: DataFrame) -> DataFrame:
    """Revenue of churners per category (rounded) and headcount share (rounded up)."""
    out = count_share(churners(subscribers), ["churn_category"], rounding="ceil",
                      extra=[F.sum("total_revenue").alias("__lost")])
    return (out.select("churn_category", round_money("__lost", 0).alias("revenue_lost"),
                       "churn_pct")
            .orderBy(*_desc_then_keys("churn_pct", "churn_category")))


# -- payment, offers, city revenue, contract value ---------------------------

def churn_rate_by_payment_method(subscribers: DataFrame) -> DataFrame:
    """Churn rate and mean monthly charge per payment method.

    The rate divides churned rows by non-NULL IDs, so NULL IDs can lift it
    above 100.
    """
    out = outcome_rate(subscribers, ["payment_method"],
                       {"churned": count_where(is_status(CHURNED))},
                       rate_name="churn_rate_pct", rate_of="churned", places=1,
                       extra=[F.sum("monthly_charge").alias("__charge"),
                              F.count("monthly_charge").alias("__charges")])
    return (out.select("payment_method", "total_customers", "churned", "churn_rate_pct",
                       mean_money("__charge", "__charges", 2).alias("avg_monthly_charge"))
            .orderBy(*_desc_then_keys("churn_rate_pct", "payment_method")))


def offer_retention(subscribers: DataFrame) -> DataFrame:
    """Stayed and churned customers per offer and the retention rate."""
    out = outcome_rate(subscribers, ["offer"],
                       {"stayed": count_where(is_status(STAYED)),
                        "churned": count_where(is_status(CHURNED))},
                       rate_name="retention_rate_pct", rate_of="stayed", places=1)
    return out.orderBy(*_desc_then_keys("retention_rate_pct", "offer"))


def city_revenue_loss(subscribers: DataFrame, *, min_customers: int = 31, k: int = 10) -> DataFrame:
    """The ``k`` cities of at least ``min_customers`` customers that lost the most revenue."""
    cities = value_lost(subscribers, ["city"], "total_revenue", is_status(CHURNED), min_size=min_customers)
    return top_k(cities, _desc_then_keys("revenue_lost", "city"), k)


def contract_value(subscribers: DataFrame, *, truncate_int_means: bool = True) -> DataFrame:
    """Size and mean tenure, charge, revenue and referrals per contract type.

    Tenure and referral means drop their fraction by default, as an integer
    mean does in SQL engines that average integers as integers; pass
    ``truncate_int_means=False`` for the true mean to 1 place.
    """
    def int_mean(col: str):
        if truncate_int_means:
            return truncated_mean(F.sum(col), F.count(col))
        return round_ratio(F.sum(col), F.count(col), 1, factor=1)

    def money_mean(col: str):
        return mean_money(F.sum(col), F.count(col), 2)

    return (segment_profile(subscribers, ["contract"], {
        "avg_tenure_months": int_mean("tenure_in_months"),
        "avg_monthly_charge": money_mean("monthly_charge"),
        "avg_lifetime_revenue": money_mean("total_revenue"),
        "avg_referrals": int_mean("number_of_referrals")})
        .orderBy(*_desc_then_keys("avg_lifetime_revenue", "contract")))


# -- risk ------------------------------------------------------------------------

RISK_SCORE_COLUMNS = ["customer_id", "tenure_in_months", "monthly_charge", "contract",
                      "internet_type", "premium_tech_support", "payment_method"]


def score_rows(df: DataFrame) -> DataFrame:
    """Add ``churn_risk_score`` (0 to 11) and ``risk_level`` from the weighted card."""
    return (df.withColumn("churn_risk_score", rule_score(weighted_risk_rules()))
            .withColumn("risk_level", tier("churn_risk_score", WEIGHTED_TIERS, WEIGHTED_OTHER)))


def customer_risk_scores(subscribers: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Every active row scored with the weighted risk card, highest risk first."""
    active = subscribers.where(is_status(STAYED)).select(*RISK_SCORE_COLUMNS)
    scored = score_rows(active).withColumn("monthly_charge", F.col("monthly_charge").cast("double"))
    if ordered:
        scored = scored.orderBy(F.col("churn_risk_score").desc(),
                                F.col("customer_id").asc_nulls_first())
    return scored


def risk_level_summary(subscribers: DataFrame) -> DataFrame:
    """High-value active customers by number of risk conditions met, in tiers.

    Conditions are summed over all of a customer's cohort rows, so repeated
    rows add up; customers meeting none are left out before shares are taken.
    """
    per_customer = condition_counts(subscribers.where(high_value_cohort()), "customer_id",
                                    [condition for condition, _ in condition_rules()])
    tiers = per_customer.withColumn(
        "risk_level", tier("num_conditions", CONDITION_TIERS, CONDITION_OTHER))
    out = count_share(tiers, ["risk_level", "num_conditions"], count_name="num_customers",
                      pct_name="cust_pct", rounding=1)
    return out.select("risk_level", "num_customers", "cust_pct", "num_conditions")


# -- executive summary ---------------------------------------------------------

def executive_summary(subscribers: DataFrame) -> DataFrame:
    """One row of headline KPIs; no row when there are no churners."""
    return kpi_summary(subscribers)


REPORTS = {
    "customer_count": customer_count,
    "duplicate_customers": duplicate_customers,
    "null_audit": null_audit,
    "status_distribution": status_distribution,
    "revenue_by_status": revenue_by_status,
    "churn_revenue_loss": churn_revenue_loss,
    "top_churn_cities": top_churn_cities,
    "churn_by_age": churn_by_age,
    "churn_by_gender": churn_by_gender,
    "churn_by_marital_status": churn_by_marital_status,
    "churn_by_dependents": churn_by_dependents,
    "churn_by_referrals": churn_by_referrals,
    "churn_by_contract": churn_by_contract,
    "churn_by_offer": churn_by_offer,
    "churn_by_internet_type": churn_by_internet_type,
    "competitor_churn_by_internet_type": competitor_churn_by_internet_type,
    "churn_by_tech_support": churn_by_tech_support,
    "churn_by_phone_service": churn_by_phone_service,
    "churn_by_internet_service": churn_by_internet_service,
    "churn_by_tenure": churn_by_tenure,
    "new_customer_tenure": new_customer_tenure,
    "top_churn_reasons": top_churn_reasons,
    "revenue_lost_by_category": revenue_lost_by_category,
    "churn_rate_by_payment_method": churn_rate_by_payment_method,
    "offer_retention": offer_retention,
    "city_revenue_loss": city_revenue_loss,
    "contract_value": contract_value,
    "customer_risk_scores": customer_risk_scores,
    "risk_level_summary": risk_level_summary,
    "executive_summary": executive_summary,
}
