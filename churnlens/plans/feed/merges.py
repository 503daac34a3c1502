"""The subscriber table after the change feed: merges, restatements, trends.

A customer's winning change is its latest usable change by event time, then
change_id; an upsert replaces all of the customer's snapshot rows by one row,
a delete removes them.  Customers without changes keep their snapshot rows
unchanged, NULL-ID and repeated rows included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.exact import round_ratio
from churnlens.functions.utc import utc_week_start
from churnlens.operators.changes import (
    distinct_changes,
    is_usable,
    latest_changes,
    merge_changes,
    winner_rank,
)
from churnlens.operators.summary import kpi_summary
from churnlens.schema import SUBSCRIBER_COLUMNS


def _ts(value: dt.datetime | str | Column | None) -> Column | None:
    if value is None or isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp")


def subscriber_upsert(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The current subscriber table after merging the whole feed."""
    return merge_changes(snapshot, changes)


def snapshot_as_of(snapshot: DataFrame, changes: DataFrame, as_of, known_at=None) -> DataFrame:
    """The subscriber table as it stood at event time ``as_of``, as known at ``known_at``.

    Changes take part when ``changed_at < as_of`` and one of their deliveries
    was received at or before ``known_at`` (no limit when omitted).
    """
    return merge_changes(snapshot, changes, as_of=_ts(as_of), known_at=_ts(known_at))


def snapshot_feed_status_drift(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Customers by snapshot status and status after the feed ('Deleted' when removed).

    Only customer IDs found on exactly one snapshot row take part.
    """
    single = (snapshot.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("__rows"),
                   F.max("customer_status").alias("old_status"))
              .where(F.col("__rows") == 1))
    winners = latest_changes(changes, columns=["customer_status"]).select(
        "customer_id", F.col("op").alias("__op"), F.col("customer_status").alias("__new"))
    joined = single.join(winners, "customer_id", "left")
    new_status = (F.when(F.col("__op").isNull(), F.col("old_status"))
                  .when(F.col("__op") == "delete", F.lit("Deleted"))
                  .otherwise(F.col("__new")))
    return (joined.groupBy("old_status", new_status.alias("new_status"))
            .agg(F.count(F.lit(1)).alias("customers")))


def reason_category_drift(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Churners whose snapshot churn category differs from their last churn change in the feed.

    Each usable change counts once (its earliest delivery); per customer the
    last upsert to 'Churned' (latest ``changed_at``, then largest
    ``change_id``) is found with a map-side combining aggregate; snapshot churners found on exactly one snapshot row
    are compared with it.  A NULL category differs from any text.  Counted
    per snapshot reason and the two categories.
    """
    single = (snapshot.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("__rows"),
                   F.max(F.struct("customer_status", "churn_reason", "churn_category")).alias("__s"))
              .where((F.col("__rows") == 1) & (F.col("__s.customer_status") == "Churned")))
    churn_upserts = distinct_changes(changes, ["customer_status", "churn_category"]).where(
        (F.col("op") == "upsert") & (F.col("customer_status") == "Churned"))
    last_churn = churn_upserts.groupBy("customer_id").agg(
        F.max_by(F.col("churn_category"), F.struct("changed_at", "change_id")).alias("feed_category"))
    joined = single.join(last_churn, "customer_id")
    drifted = joined.where(~F.col("__s.churn_category").eqNullSafe(F.col("feed_category")))
    return (drifted.groupBy(F.col("__s.churn_reason").alias("churn_reason"),
                            F.col("__s.churn_category").alias("snapshot_category"), "feed_category")
            .agg(F.count(F.lit(1)).alias("customers")))


def feed_snapshot_reconciliation(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Per state column, customers whose snapshot value differs from their last feed state.

    Customers found on exactly one snapshot row whose winning change
    (``latest_changes``) is an upsert are compared; NULL equals NULL.  One
    aggregate counts all nineteen columns at once and the single result row
    is unpivoted, so the work is one join and one scan of its output.
    """
    state = [c for c in SUBSCRIBER_COLUMNS if c != "customer_id"]
    single = (snapshot.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("__rows"),
                   F.max(F.struct(*[F.col(c) for c in state])).alias("__s"))
              .where(F.col("__rows") == 1))
    winners = latest_changes(changes).where(F.col("op") == "upsert").select(
        "customer_id", F.struct(*[F.col(c) for c in state]).alias("__f"))
    joined = single.join(winners, "customer_id")
    counts = joined.agg(F.count(F.lit(1)).alias("__compared"), *[
        F.count(F.when(~F.col(f"__s.{c}").eqNullSafe(F.col(f"__f.{c}")), 1)).alias(c) for c in state])
    pairs = ", ".join(f"'{c}', `{c}`" for c in state)
    long = counts.select("__compared", F.expr(f"stack({len(state)}, {pairs}) AS (column_name, differing)"))
    return long.select("column_name", F.col("__compared").alias("customers_compared"), "differing",
                       round_ratio("differing", "__compared", 2).alias("differing_pct"))


def current_executive_summary(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The executive headline figures over the table after the feed is merged."""
    return kpi_summary(merge_changes(snapshot, changes, columns=["customer_status", "total_revenue", "monthly_charge", "churn_category"]))


def _week_after(ts: Column) -> Column:
    """The first Monday 00:00 UTC strictly after ``ts``."""
    return utc_week_start(ts, weeks_later=1)


def weekly_status_trend(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Customers, churners and churn rate as the table stood at each Monday of the feed.

    Instead of rebuilding the table once per week, each customer contributes
    the change of its flags (present, churned, stayed) at the first Monday
    after each of its change weeks; running sums of those deltas over the
    Mondays give the counts.  Only per-customer and per-week aggregates are
    shuffled.
    """
    usable = changes.where(is_usable())
    ids = snapshot.where(F.col("customer_id").isNotNull())
    baseline = ids.groupBy("customer_id").agg(
        F.lit(1).alias("__present0"),
        F.max(F.coalesce((F.col("customer_status") == "Churned").cast("int"), F.lit(0))).alias("__churned0"),
        F.max(F.coalesce((F.col("customer_status") == "Stayed").cast("int"), F.lit(0))).alias("__stayed0"))
    base_totals = baseline.agg(
        F.coalesce(F.sum("__present0"), F.lit(0)).alias("__b_customers"),
        F.coalesce(F.sum("__churned0"), F.lit(0)).alias("__b_churned"),
        F.coalesce(F.sum("__stayed0"), F.lit(0)).alias("__b_stayed"))

    week_state = usable.groupBy("customer_id", _week_after(F.col("changed_at")).alias("as_of")).agg(
        F.min_by(F.struct("op", "customer_status"), winner_rank(["customer_status"])).alias("__w"))
    present = (F.col("__w.op") == "upsert").cast("int")
    flagged = week_state.select(
        "customer_id", "as_of",
        present.alias("__present"),
        (present * F.coalesce((F.col("__w.customer_status") == "Churned").cast("int"), F.lit(0)))
        .alias("__churned"),
        (present * F.coalesce((F.col("__w.customer_status") == "Stayed").cast("int"), F.lit(0)))
        .alias("__stayed"))
    # A customer has at most one row per week of changes, so this window stays small.
    earlier = Window.partitionBy("customer_id").orderBy("as_of")
    with_base = flagged.join(baseline, "customer_id", "left").fillna(
        0, subset=["__present0", "__churned0", "__stayed0"])
    deltas = with_base.select(
        "as_of",
        *[(F.col(f"__{k}") - F.coalesce(F.lag(f"__{k}").over(earlier), F.col(f"__{k}0")))
          .alias(f"__d_{k}") for k in ("present", "churned", "stayed")])
    per_week = deltas.groupBy("as_of").agg(
        *[F.sum(f"__d_{k}").alias(f"__d_{k}") for k in ("present", "churned", "stayed")])

    bounds = usable.agg(F.min("changed_at").alias("__lo"), F.max("changed_at").alias("__hi"))
    cutoffs = bounds.where(F.col("__lo").isNotNull()).select(F.explode(F.sequence(
        _week_after(F.col("__lo")), _week_after(F.col("__hi")), F.expr("INTERVAL 7 DAYS"))).alias("as_of"))
    running = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per week of the feed: the running window is tiny.
    trend = (cutoffs.join(per_week, "as_of", "left").fillna(0)
             .crossJoin(F.broadcast(base_totals))
             .select("as_of",
                     (F.col("__b_customers") + F.sum("__d_present").over(running)).cast("bigint")
                     .alias("customers"),
                     (F.col("__b_churned") + F.sum("__d_churned").over(running)).cast("bigint")
                     .alias("churned"),
                     (F.col("__b_stayed") + F.sum("__d_stayed").over(running)).cast("bigint")
                     .alias("stayed")))
    return trend.withColumn("churn_rate_pct", round_ratio("churned", "customers", 2))
