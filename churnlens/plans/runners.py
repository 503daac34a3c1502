"""Run a report or job against a folder of stored input tables.

Each function here takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` with their declared schemas and returns the
report as a lazy DataFrame.  Jobs that must write tables (loads, merges,
streams) write below the session's checkpoint folder and return the written
table read back.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnlens.plans.audit import checks, cleaning
from churnlens.plans.batch import report_set
from churnlens.plans.churn import reports
from churnlens.plans.estimates import reports as estimates
from churnlens.plans.feed import attributes, city_shifts, daily_sketches, erasure, jobs, merges
from churnlens.plans.feed import reports as feed
from churnlens.plans.insight import reports as insight
from churnlens.plans.insight import rate_change, retention
from churnlens.plans.models import churn_models as models
from churnlens.plans.models import effects
from churnlens.session import scratch_path
from churnlens.streaming import jobs as streams
from churnlens.sources import read_changes, read_reasons, read_subscribers, table_path
from churnlens.sources.sinks import write_table

_READERS = {
    "subscribers": read_subscribers,
    "subscriber_changes": read_changes,
    "churn_reasons": read_reasons,
}


def on_folder(report: Callable[..., DataFrame], *tables: str) -> Callable[[SparkSession, str], DataFrame]:
    """Wrap ``report(*dataframes)`` as ``run(spark, folder)`` reading ``tables``."""
    tables = tables or ("subscribers",)

    def run(spark: SparkSession, folder: str) -> DataFrame:
        inputs = [_READERS[t](spark, table_path(folder, t)) for t in tables]
        return report(*inputs)

    run.__name__ = report.__name__
    run.__qualname__ = report.__name__
    run.__doc__ = report.__doc__
    return run


# -- the thirty churn reports -------------------------------------------------
customer_count = on_folder(reports.customer_count)
duplicate_customers = on_folder(reports.duplicate_customers)
null_audit = on_folder(reports.null_audit)
status_distribution = on_folder(reports.status_distribution)
revenue_by_status = on_folder(reports.revenue_by_status)
churn_revenue_loss = on_folder(reports.churn_revenue_loss)
top_churn_cities = on_folder(reports.top_churn_cities)
churn_by_age = on_folder(reports.churn_by_age)
churn_by_gender = on_folder(reports.churn_by_gender)
churn_by_marital_status = on_folder(reports.churn_by_marital_status)
churn_by_dependents = on_folder(reports.churn_by_dependents)
churn_by_referrals = on_folder(reports.churn_by_referrals)
churn_by_contract = on_folder(reports.churn_by_contract)
churn_by_offer = on_folder(reports.churn_by_offer)
churn_by_internet_type = on_folder(reports.churn_by_internet_type)
competitor_churn_by_internet_type = on_folder(reports.competitor_churn_by_internet_type)
churn_by_tech_support = on_folder(reports.churn_by_tech_support)
churn_by_phone_service = on_folder(reports.churn_by_phone_service)
churn_by_internet_service = on_folder(reports.churn_by_internet_service)
churn_by_tenure = on_folder(reports.churn_by_tenure)
new_customer_tenure = on_folder(reports.new_customer_tenure)
top_churn_reasons = on_folder(reports.top_churn_reasons)
revenue_lost_by_category = on_folder(reports.revenue_lost_by_category)
churn_rate_by_payment_method = on_folder(reports.churn_rate_by_payment_method)
offer_retention = on_folder(reports.offer_retention)
city_revenue_loss = on_folder(reports.city_revenue_loss)
contract_value = on_folder(reports.contract_value)
customer_risk_scores = on_folder(reports.customer_risk_scores)
risk_level_summary = on_folder(reports.risk_level_summary)
executive_summary = on_folder(reports.executive_summary)

# -- further reports ---------------------------------------------------------------
churn_breakdowns_all_dimensions = on_folder(insight.churn_breakdowns_all_dimensions)
city_churn_ranking = on_folder(insight.city_churn_ranking)
churn_rate_by_contract_and_internet_type = on_folder(insight.churn_rate_by_contract_and_internet_type)
demographic_churn_matrix = on_folder(insight.demographic_churn_matrix)
risk_score_backtest = on_folder(insight.risk_score_backtest)
revenue_at_risk_by_city = on_folder(insight.revenue_at_risk_by_city)
top_reasons_per_city = on_folder(insight.top_reasons_per_city)
churn_survival_curve = on_folder(insight.churn_survival_curve)
city_executive_summary = on_folder(insight.city_executive_summary)
high_value_churners = on_folder(insight.high_value_churners)
churn_rate_by_referral_count = on_folder(insight.churn_rate_by_referral_count)
churn_rate_by_tenure_band = on_folder(insight.churn_rate_by_tenure_band)
offer_uplift_by_contract = on_folder(insight.offer_uplift_by_contract)
churn_driver_ranking = on_folder(insight.churn_driver_ranking)
churn_hotspots = on_folder(retention.churn_hotspots)
next_best_offer = on_folder(retention.next_best_offer)
expected_revenue_next_year = on_folder(retention.expected_revenue_next_year)

# -- audits ----------------------------------------------------------------------
conflicting_customer_records = on_folder(checks.conflicting_customer_records)
value_range_audit = on_folder(checks.value_range_audit)
city_spelling_variants = on_folder(checks.city_spelling_variants)
reason_dictionary_check = on_folder(checks.reason_dictionary_check, "subscribers", "churn_reasons")

# -- change feed reports ---------------------------------------------------------
feed_quarantine_summary = on_folder(feed.feed_quarantine_summary, "subscriber_changes")
redelivery_by_source = on_folder(feed.redelivery_by_source, "subscriber_changes")
change_arrival_lag = on_folder(feed.change_arrival_lag, "subscriber_changes")
busiest_customers = on_folder(feed.busiest_customers, "subscriber_changes")
status_transition_counts = on_folder(feed.status_transition_counts, "subscriber_changes")
weekly_churn_events = on_folder(feed.weekly_churn_events, "subscriber_changes")
quarter_churn_by_category = on_folder(feed.quarter_churn_by_category, "subscriber_changes")
weekly_churn_by_category = on_folder(feed.weekly_churn_by_category, "subscriber_changes")
charge_change_before_churn = on_folder(feed.charge_change_before_churn, "subscriber_changes")
revenue_at_churn_by_month = on_folder(feed.revenue_at_churn_by_month, "subscriber_changes")
cohort_retention_by_join_week = on_folder(feed.cohort_retention_by_join_week, "subscriber_changes")
status_dwell_time = on_folder(feed.status_dwell_time, "subscriber_changes")
churn_by_source_system = on_folder(feed.churn_by_source_system, "subscriber_changes")
win_back_customers = on_folder(feed.win_back_customers, "subscriber_changes")
conflicting_source_updates = on_folder(attributes.conflicting_source_updates, "subscriber_changes")

# -- merges and stored tables ------------------------------------------------------
# Restatement point used by the registered snapshot_as_of query: mid-quarter,
# as known five days later.
SNAPSHOT_AS_OF = "2026-05-15T00:00:00"
SNAPSHOT_KNOWN_AT = "2026-05-20T00:00:00"

snapshot_feed_status_drift = on_folder(merges.snapshot_feed_status_drift, "subscribers", "subscriber_changes")
feed_snapshot_reconciliation = on_folder(merges.feed_snapshot_reconciliation, "subscribers", "subscriber_changes")
reason_category_drift = on_folder(merges.reason_category_drift, "subscribers", "subscriber_changes")
weekly_status_trend = on_folder(merges.weekly_status_trend, "subscribers", "subscriber_changes")
current_executive_summary = on_folder(merges.current_executive_summary, "subscribers", "subscriber_changes")
churn_shifts_by_city = on_folder(city_shifts.churn_shifts_by_city, "subscribers", "subscriber_changes")
churn_rate_change_explained = on_folder(rate_change.churn_rate_change_explained, "subscribers", "subscriber_changes")


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return _READERS[table](spark, table_path(folder, table))


def _stored(df: DataFrame, location: str) -> DataFrame:
    return df.sparkSession.read.parquet(write_table(df, location))


def subscriber_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Store passing and failing snapshot rows apart and report the failures."""
    return checks.subscriber_quality_gate(_read(spark, folder, "subscribers"), scratch_path(spark, "quality-gate"))


def churner_reason_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Store every churned row with its reason code and category check."""
    return _stored(checks.churner_reason_codes(_read(spark, folder, "subscribers"), _read(spark, folder, "churn_reasons")),
                   scratch_path(spark, "churner-reason-codes"))


def cleaned_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Store one repaired row per customer, and all other snapshot rows apart; the clean table."""
    return cleaning.cleaned_subscribers(_read(spark, folder, "subscribers"), _read(spark, folder, "churn_reasons"),
                                        scratch_path(spark, "cleaned-subscribers"))


def attribute_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Store every attribute that a change altered, with its old and new value."""
    return _stored(attributes.attribute_change_log(_read(spark, folder, "subscribers"), _read(spark, folder, "subscriber_changes")),
                   scratch_path(spark, "attribute-change-log"))


def subscriber_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the snapshot with its declared schema and store the conformed table."""
    return jobs.load_subscribers(_read(spark, folder, "subscribers"),
                                 scratch_path(spark, "subscriber-load"))


def change_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed, quarantine unusable deliveries and store each change once."""
    return jobs.load_change_feed(_read(spark, folder, "subscriber_changes"),
                                 scratch_path(spark, "change-feed-load"))


def subscriber_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the whole feed into the snapshot and store the current table."""
    return jobs.store_subscriber_upsert(_read(spark, folder, "subscribers"),
                                        _read(spark, folder, "subscriber_changes"),
                                        scratch_path(spark, "subscriber-upsert"))


def snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Restate the table mid-quarter as known five days later, and store it."""
    return jobs.store_snapshot_as_of(_read(spark, folder, "subscribers"),
                                     _read(spark, folder, "subscriber_changes"),
                                     scratch_path(spark, "snapshot-as-of"),
                                     SNAPSHOT_AS_OF, SNAPSHOT_KNOWN_AT)


def subscriber_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store every customer state of the feed with its validity interval."""
    return jobs.store_subscriber_history(_read(spark, folder, "subscriber_changes"),
                                         scratch_path(spark, "subscriber-history"))


def incremental_feed_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed day by day of arrival into the snapshot; the table after the last day."""
    return jobs.incremental_feed_merge(spark, _read(spark, folder, "subscribers"),
                                       _read(spark, folder, "subscriber_changes"),
                                       scratch_path(spark, "incremental-feed-merge"), finished=True)



def erase_deleted_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store snapshot, feed and log without deleted customers; the remaining feed."""
    return erasure.erase_deleted_customers(_read(spark, folder, "subscribers"), _read(spark, folder, "subscriber_changes"),
                                           scratch_path(spark, "erasure"))


def changed_customers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the feed per day and estimate from that how many customers changed in the last 7 and 28 days."""
    summaries = daily_sketches.add_deliveries(spark, _read(spark, folder, "subscriber_changes"),
                                              scratch_path(spark, "daily-sketches"), batch=0)
    return daily_sketches.changed_customers_by_period(summaries)


# -- estimates -----------------------------------------------------------------
approx_customer_count = on_folder(estimates.approx_customer_count)
approx_customers_per_city = on_folder(estimates.approx_customers_per_city)
monthly_charge_quantiles_by_status = on_folder(estimates.monthly_charge_quantiles_by_status)
city_heavy_hitters = on_folder(estimates.city_heavy_hitters)


def stratified_sample_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the one-percent sample and store it as a table."""
    return _stored(estimates.stratified_sample_by_status(_read(spark, folder, "subscribers")),
                   scratch_path(spark, "stratified-sample"))


# -- streaming jobs, run to the end of the stored feed -------------------------------


def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def change_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into a clean table, each change once; the final table."""
    out, checkpoint = _stream_folders(spark, "change-dedup-stream")
    streams.change_dedup_stream(spark, table_path(folder, "subscriber_changes"), out, checkpoint)
    return streams.read_deduplicated(spark, out)


def latest_status_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into customer counts by current status; the final counts."""
    out, checkpoint = _stream_folders(spark, "latest-status-counts-stream")
    streams.latest_status_counts_stream(spark, table_path(folder, "subscriber_changes"), out, checkpoint)
    return streams.read_status_counts(spark, out)


def change_bursts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into summaries of each customer's changes; the bursts at the end."""
    out, checkpoint = _stream_folders(spark, "change-bursts-stream")
    streams.change_bursts_stream(spark, table_path(folder, "subscriber_changes"), out, checkpoint)
    return streams.read_bursts(spark, out)


def daily_change_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into changes and customers per event day and op; the final counts."""
    out, checkpoint = _stream_folders(spark, "daily-change-counts-stream")
    streams.daily_change_counts_stream(spark, table_path(folder, "subscriber_changes"), out, checkpoint)
    return streams.read_daily_counts(spark, out)


def subscriber_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into a maintained subscriber table; the table at the end."""
    out, checkpoint = _stream_folders(spark, "subscriber-stream-upsert")
    snapshot = _read(spark, folder, "subscribers")
    streams.subscriber_stream_upsert(spark, snapshot, table_path(folder, "subscriber_changes"), out, checkpoint)
    return streams.read_maintained_table(spark, out)


def high_risk_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into alerts on customers who have newly become high risk; the alerts at the end."""
    out, checkpoint = _stream_folders(spark, "high-risk-alert-stream")
    streams.high_risk_alert_stream(spark, _read(spark, folder, "subscribers"), table_path(folder, "subscriber_changes"),
                                   out, checkpoint)
    return streams.read_alerts(spark, out)

# -- models and the report set --------------------------------------------------------


def churn_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the churn model (stored with its held-out metrics) and score active customers."""
    return models.churn_propensity_model(_read(spark, folder, "subscribers"),
                                         scratch_path(spark, "churn-propensity-model"))


customer_segmentation = on_folder(models.customer_segmentation)
risk_weight_fit = on_folder(models.risk_weight_fit)
churn_hazard_by_attribute = on_folder(effects.churn_hazard_by_attribute)


def offer_effect_among_comparable(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each offer's retention with that of comparable customers, and store how alike the groups are."""
    return effects.offer_effect_among_comparable(_read(spark, folder, "subscribers"), scratch_path(spark, "offer-balance"))


def churn_report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the thirty churn reports over one stored snapshot; the index of written tables."""
    return report_set.churn_report_batch(_read(spark, folder, "subscribers"),
                                         scratch_path(spark, "churn-report-batch"))
