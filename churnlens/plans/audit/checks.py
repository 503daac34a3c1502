"""Audits of the subscriber snapshot and its churn-reason dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.quality import (
    conflicting_records,
    duplicate_keys,
    failed_rules,
    row_copies,
    spelling_variants,
)
from churnlens.schema import SUBSCRIBER_COLUMNS
from churnlens.sources.sinks import write_table

KNOWN_STATUSES = ("Stayed", "Churned", "Joined")


def conflicting_customer_records(subscribers: DataFrame) -> DataFrame:
    """Customer IDs whose rows disagree, as opposed to harmless exact copies."""
    return conflicting_records(subscribers, "customer_id", SUBSCRIBER_COLUMNS)


def value_range_audit(subscribers: DataFrame) -> DataFrame:
    """Counts of implausible values in one pass; NULLs count nowhere unless stated."""
    status = F.col("customer_status")
    known = status.isin(*KNOWN_STATUSES)
    not_churned = F.coalesce(status != "Churned", F.lit(True))
    checks = {
        "negative_monthly_charge": F.col("monthly_charge") < 0,
        "negative_total_revenue": F.col("total_revenue") < 0,
        "age_out_of_range": (F.col("age") < 19) | (F.col("age") > 100),
        "tenure_out_of_range": F.col("tenure_in_months") < 1,
        "unknown_status": status.isNotNull() & ~known,
        "churn_fields_on_non_churner": not_churned & (
            F.col("churn_category").isNotNull() | F.col("churn_reason").isNotNull()),
    }
    return subscribers.agg(*[F.count(F.when(p, 1)).alias(n) for n, p in checks.items()])


def city_spelling_variants(subscribers: DataFrame) -> DataFrame:
    """City values that differ only by letter case or surrounding blanks."""
    return spelling_variants(subscribers, "city", "folded_city").select(
        "folded_city", "variants", "rows", "commonest")


def _quality_rules(id_rows: str):
    status = F.col("customer_status")
    return [
        ("null_customer_id", F.col("customer_id").isNull()),
        ("repeated_customer_id", F.col(id_rows) > 1),
        ("bad_status", status.isNull() | ~status.isin(*KNOWN_STATUSES)),
        ("null_monthly_charge", F.col("monthly_charge").isNull()),
        ("null_total_revenue", F.col("total_revenue").isNull()),
        ("null_tenure", F.col("tenure_in_months").isNull()),
    ]


def _rows_with_issues(subscribers: DataFrame) -> DataFrame:
    """Every input row with the rules it breaks.

    Only repeated IDs are joined back, and rows without an ID are set aside
    before the join, so they never gather in one task.
    """
    keyed = subscribers.where(F.col("customer_id").isNotNull())
    repeated = duplicate_keys(keyed, "customer_id", "__id_rows")
    unkeyed = subscribers.where(F.col("customer_id").isNull()).withColumn("__id_rows", F.lit(0).cast("bigint"))
    both = keyed.join(repeated, "customer_id", "left").unionByName(unkeyed)
    return (both.withColumn("__id_rows", F.coalesce("__id_rows", F.lit(1)))
            .withColumn("issues", failed_rules(_quality_rules("__id_rows"))).drop("__id_rows"))


def split_by_quality(subscribers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, quarantined rows with their ``issues``), every input row in one of them."""
    checked = _rows_with_issues(subscribers)
    return (checked.where(F.size("issues") == 0).select(*SUBSCRIBER_COLUMNS),
            checked.where(F.size("issues") > 0).select(*SUBSCRIBER_COLUMNS, "issues"))


def issues_per_row(quarantined: DataFrame) -> DataFrame:
    """One row per quarantined row and failed rule, with the row's number of exact copies.

    Identical rows break the same rules, so all copies of a quarantined row are
    quarantined too and are counted there.
    """
    row = F.xxhash64(*SUBSCRIBER_COLUMNS)
    copies = row_copies(quarantined.select(*SUBSCRIBER_COLUMNS), SUBSCRIBER_COLUMNS, "row_copies")
    copies = copies.select(row.alias("__row"), F.struct(*SUBSCRIBER_COLUMNS).alias("__same"), "row_copies")
    rows = quarantined.select("customer_id", "issues", row.alias("__row"), F.struct(*SUBSCRIBER_COLUMNS).alias("__is"))
    joined = rows.join(copies, (rows["__row"] == copies["__row"]) & F.col("__is").eqNullSafe(F.col("__same")))
    return joined.select("customer_id", F.explode("issues").alias("issue"), "row_copies")


def subscriber_quality_gate(subscribers: DataFrame, out: str) -> DataFrame:
    """Store the checked rows in ``out``, passing ones in ``passed=true`` and failing ones in ``passed=false``; report the failures.

    The report has one row per input row and failed rule.
    """
    checked = _rows_with_issues(subscribers).select(*SUBSCRIBER_COLUMNS, "issues", (F.size("issues") == 0).alias("passed"))
    write_table(checked, out, partition_by=["passed"])
    return issues_per_row(subscribers.sparkSession.read.schema(checked.schema).parquet(out).where("not passed"))


def reason_dictionary_check(subscribers: DataFrame, reasons: DataFrame) -> DataFrame:
    """Churner (reason, category) pairs that the dictionary does not list."""
    pairs = (subscribers.where((F.col("customer_status") == "Churned")
                               & F.col("churn_reason").isNotNull())
             .groupBy("churn_reason", "churn_category")
             .agg(F.count(F.lit(1)).alias("rows")))
    listed_pairs = reasons.select("churn_reason", "churn_category")
    unlisted = pairs.join(listed_pairs, ["churn_reason", "churn_category"], "left_anti")
    listed_text = reasons.select("churn_reason", F.col("churn_category").alias("listed_category"))
    return (unlisted.join(listed_text, "churn_reason", "left")
            .select("churn_reason", "churn_category", "rows", "listed_category"))


def churner_reason_codes(subscribers: DataFrame, reasons: DataFrame) -> DataFrame:
    """Every churned row with its reason code, category description and category check."""
    dictionary = reasons.select(
        "churn_reason", "reason_code", "category_description",
        F.col("churn_category").alias("__listed_category"))
    churned = subscribers.where(F.col("customer_status") == "Churned").select(
        "customer_id", "churn_category", "churn_reason")
    # The dictionary has one row per reason; Spark broadcasts it after checking its size.
    joined = churned.join(dictionary, "churn_reason", "left")
    matches = F.when(F.col("__listed_category").isNull(), F.lit(None).cast("boolean")) \
        .otherwise(F.col("__listed_category").eqNullSafe(F.col("churn_category")))
    return joined.select("customer_id", "churn_category", "churn_reason", "reason_code",
                         "category_description", matches.alias("category_matches"))
