"""Reports over the change feed: feed health, status movements, churn events.

Unless stated otherwise a report considers usable changes once each
(``churnlens.operators.changes``), ordered per customer by event time and
then change_id, so late or repeated deliveries never change a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.exact import mean_money, round_ratio
from churnlens.functions.utc import utc_month_start, utc_week_start
from churnlens.operators.changes import (
    broken_rule,
    churn_events,
    distinct_changes,
    micros,
    time_slice,
    upserts_with_previous_status,
    usable_upserts,
    win_backs,
    with_neighbour,
)
from churnlens.operators.quality import row_copies, row_fingerprint
from churnlens.operators.shares import share_of_total, top_k
from churnlens.schema import CHANGE_COLUMNS

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def feed_quarantine_summary(changes: DataFrame) -> DataFrame:
    """Unusable deliveries per source system and first broken rule, with their share."""
    per_rule = changes.groupBy("source_system", broken_rule().alias("rule")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("change_id").alias("changes"))
    shared = share_of_total(per_rule, "deliveries", "share_pct", 3, within=["source_system"])
    return shared.where(F.col("rule").isNotNull()).select(
        "source_system", "rule", "deliveries", "changes", "share_pct")


def redelivery_by_source(changes: DataFrame) -> DataFrame:
    """How often each source delivers a change more than once, and how far apart.

    Three aggregation levels, each smaller than the last: distinct delivery
    rows (by their fingerprints), then change_ids, then sources.
    """
    versions = row_copies(changes.select("source_system", "change_id", "received_at", row_fingerprint(CHANGE_COLUMNS).alias("__row")),
                          ["source_system", "change_id", "received_at", "__row"], "__copies")
    per_change = versions.groupBy("source_system", "change_id").agg(
        F.sum("__copies").alias("__rows"),
        F.count(F.lit(1)).alias("__versions"),
        F.min("received_at").alias("__first"),
        F.max("received_at").alias("__last"))
    gap = F.call_function("div", micros("__last") - micros("__first"), F.lit(MICROS_PER_SECOND))
    return per_change.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("__rows") > 1, 1)).alias("redelivered"),
        (F.sum("__rows") - F.count(F.lit(1))).cast("bigint").alias("extra_deliveries"),
        F.coalesce(F.max(F.when(F.col("__rows") > 1, gap)), F.lit(0)).cast("bigint")
        .alias("max_gap_seconds"),
        F.sum(F.col("__rows") - F.col("__versions")).cast("bigint").alias("exact_copies"))


def change_arrival_lag(changes: DataFrame, *, late_after_seconds: int = 86_400) -> DataFrame:
    """Delivery lag (received minus changed) per source system.

    Lags are summed as whole microseconds, so the mean is the same however
    the rows are split across tasks.
    """
    timed = changes.where(F.col("changed_at").isNotNull()).withColumn(
        "__lag", micros("received_at") - micros("changed_at"))
    # A change can reach the feed through several sources; the later row is the redelivery.
    arrival = Window.partitionBy("change_id").orderBy("received_at", "source_system")
    timed = timed.select("source_system", "__lag", F.row_number().over(arrival).alias("__delivery"))
    per_source = timed.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("__lag") > late_after_seconds * MICROS_PER_SECOND, 1))
        .alias("late_deliveries"),
        F.count(F.when(F.col("__delivery") > 1, 1)).alias("redeliveries"),
        F.max("__lag").alias("__max"),
        F.sum(F.col("__lag").cast(T.DecimalType(38, 0))).alias("__sum"))
    return per_source.select(
        "source_system", "deliveries", "late_deliveries",
        "redeliveries",
        (F.col("__max").cast("double") / F.lit(1e6)).alias("max_lag_seconds"),
        (F.col("__sum").cast("double") / F.col("deliveries").cast("double") / F.lit(1e6))
        .alias("mean_lag_seconds"))


def busiest_customers(changes: DataFrame, *, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most usable changes."""
    per_customer = distinct_changes(changes, ["source_system"]).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("changed_at").alias("first_change"),
        F.max("changed_at").alias("last_change"),
        F.count_distinct("source_system").alias("sources"))
    return top_k(per_customer, [F.col("changes").desc(), F.col("customer_id").asc()], k)


def status_transition_counts(changes: DataFrame) -> DataFrame:
    """How often customers moved from one status to another over the feed."""
    moves = upserts_with_previous_status(changes, [])
    return (moves.groupBy(F.col("prev_customer_status").alias("from_status"),
                          F.col("customer_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("customer_id").alias("customers")))


def _churn_events(changes: DataFrame, columns: list[str]) -> DataFrame:
    moves = upserts_with_previous_status(changes, columns)
    return moves.where(churn_events(moves))


def weekly_churn_events(changes: DataFrame) -> DataFrame:
    """Customers turning into churners per week (Monday 00:00 UTC) of event time."""
    events = _churn_events(changes, ["total_revenue"])
    return (events.groupBy(utc_week_start("changed_at").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("churn_events"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("total_revenue").cast(T.DecimalType(22, 2)).alias("revenue_at_churn")))


def weekly_churn_by_category(changes: DataFrame) -> DataFrame:
    """Churn events per week of event time and churn category, with the category's share of the week."""
    events = _churn_events(changes, ["churn_category"])
    per_cell = events.groupBy(utc_week_start("changed_at").alias("week_start"), "churn_category").agg(
        F.count(F.lit(1)).alias("churn_events"),
        F.count_distinct("customer_id").alias("customers"))
    return share_of_total(per_cell, "churn_events", "share_pct", 1, within=["week_start"])


def revenue_at_churn_by_month(changes: DataFrame) -> DataFrame:
    """Churn events per calendar month (UTC) of event time and contract, with lifetime revenue at churn."""
    events = _churn_events(changes, ["contract", "total_revenue"])
    per_cell = events.groupBy(utc_month_start("changed_at").alias("month_start"), "contract").agg(
        F.count(F.lit(1)).alias("churn_events"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_revenue").cast(T.DecimalType(22, 2)).alias("revenue_at_churn"))
    return share_of_total(per_cell, "churn_events", "share_pct", 1, within=["month_start"])


def charge_change_before_churn(changes: DataFrame) -> DataFrame:
    """How the monthly charge moved into each churn event, per contract at churn.

    Each churn event is compared with the same customer's previous upsert.
    Events without a previous upsert, or with a NULL charge on either side,
    count in ``churn_events`` only; ``avg_charge_change`` is the exact mean
    of the compared changes.
    """
    moves = with_neighbour(usable_upserts(changes, ["customer_status", "monthly_charge", "contract"]),
                           ["customer_status", "monthly_charge"])
    events = moves.where(churn_events(moves))
    delta = F.col("monthly_charge") - F.col("prev_monthly_charge")
    per_contract = events.groupBy("contract").agg(
        F.count(F.lit(1)).alias("churn_events"),
        F.count(delta).alias("compared"),
        F.count(F.when(delta > 0, 1)).alias("rose"),
        F.count(F.when(delta < 0, 1)).alias("fell"),
        F.count(F.when(delta == 0, 1)).alias("unchanged"),
        F.sum(delta).alias("__delta"))
    return per_contract.select("contract", "churn_events", "compared", "rose", "fell", "unchanged",
                               round_ratio("rose", "compared", 1).alias("rose_pct"),
                               mean_money("__delta", "compared", 2).alias("avg_charge_change"))


def quarter_churn_by_category(changes: DataFrame) -> DataFrame:
    """Churn events of the feed per churn category, with revenue at churn and share."""
    events = _churn_events(changes, ["churn_category", "total_revenue"])
    per_category = events.groupBy("churn_category").agg(
        F.count(F.lit(1)).alias("churn_events"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_revenue").cast(T.DecimalType(22, 2)).alias("revenue_at_churn"))
    return share_of_total(per_category, "churn_events", "share_pct", 1)


def churn_by_source_system(changes: DataFrame) -> DataFrame:
    """Upserts, churn events and win-backs recorded by each source system."""
    moves = upserts_with_previous_status(changes, ["source_system"])
    per_source = moves.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("upserts"),
        F.count(F.when(churn_events(moves), 1)).alias("churn_events"),
        F.count(F.when(win_backs(moves), 1)).alias("win_backs"))
    return share_of_total(per_source, "churn_events", "churn_share_pct", 2)


def win_back_customers(changes: DataFrame) -> DataFrame:
    """Customers who churned during the feed and were later won back.

    If any churn is followed by a 'Stayed' upsert, the first one is.  The
    win-back is looked up among the first 'Stayed' upserts of each later hour and,
    within the hour of the churn, among its upserts; so a customer with very many
    changes never meets in one task.
    """
    ups = usable_upserts(changes, ["customer_status", "churn_category"]).where(
        F.col("customer_status").isin("Stayed", "Churned")).select(
        "customer_id", "customer_status", "churn_category", "changed_at",
        F.struct("changed_at", "change_id").alias("__pos"), time_slice("changed_at").alias("__hour"))
    stayed = F.col("customer_status") == "Stayed"
    churn = (ups.groupBy("customer_id").agg(
        F.min_by(F.when(~stayed, F.struct("changed_at", "churn_category", "__hour")),
                 F.when(~stayed, F.col("__pos"))).alias("__churn"),
        F.min(F.when(~stayed, F.col("__pos"))).alias("__churn_pos"),
        F.max(F.when(stayed, F.col("__pos"))).alias("__last_stayed"))
        .where(F.col("__churn_pos") < F.col("__last_stayed"))
        .select("customer_id", "__churn", "__churn_pos", F.col("__churn.__hour").alias("__churn_hour")))
    stays = ups.where(stayed).select("customer_id", "__hour", "__pos")
    hours = stays.groupBy("customer_id", "__hour").agg(F.min("__pos").alias("__pos"))
    later = hours.join(churn.select("customer_id", "__churn_hour"), "customer_id").where(
        F.col("__hour") > F.col("__churn_hour")).select("customer_id", "__pos")
    same_hour = stays.join(churn.select("customer_id", F.col("__churn_hour").alias("__hour"), "__churn_pos"),
                           ["customer_id", "__hour"]).where(
        F.col("__pos") > F.col("__churn_pos")).select("customer_id", "__pos")
    won = later.unionByName(same_hour).groupBy("customer_id").agg(F.min("__pos").alias("__won"))
    churned_at = F.col("__churn.changed_at")
    won_back_at = F.col("__won.changed_at")
    days = F.call_function("div", micros(won_back_at) - micros(churned_at), F.lit(MICROS_PER_DAY))
    return churn.join(won, "customer_id").select(
        "customer_id", churned_at.alias("churned_at"), won_back_at.alias("won_back_at"),
        F.col("__churn.churn_category").alias("churn_category"), days.cast("int").alias("days_away"))


def subscriber_history(changes: DataFrame) -> DataFrame:
    """Every recorded customer state with the event-time interval it was current.

    ``valid_to`` is the next usable change of the same customer (an upsert or
    a delete); the last state of a customer is current.
    """
    ordered = with_neighbour(distinct_changes(changes), ["changed_at"], direction="next")
    upserts = ordered.where(F.col("op") == "upsert")
    state = [c for c in CHANGE_COLUMNS if c not in ("change_id", "op", "changed_at",
                                                    "received_at", "source_system")]
    return upserts.select(
        "change_id", F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        F.col("next_changed_at").isNull().alias("is_current"), *state)


def cohort_retention_by_join_week(changes: DataFrame) -> DataFrame:
    """Retention of each weekly join cohort at every later week boundary.

    A customer joins in the week (Monday 00:00 UTC) of their first usable
    upsert when that upsert has status 'Joined'.  At a boundary a customer is
    lost when their latest change before it is a delete or an upsert to
    'Churned'; anyone else is retained, so a win-back counts again.

    Each stretch of time a customer spends lost adds +1 at the first boundary
    it covers and -1 at the first boundary after it; these deltas are summed
    per (customer, week) before joining the cohort table, so a customer with a
    very long history still shrinks to a few rows, and the running sum runs
    over the small (cohort week, boundary) grid.
    """
    week = F.expr("INTERVAL 7 DAYS")
    # Every branch below starts from the same plan, so its shuffles run once and are reused.
    spans = with_neighbour(distinct_changes(changes, ["customer_status"]), ["changed_at"], direction="next")
    firsts = (spans.where(F.col("op") == "upsert").groupBy("customer_id")
              .agg(F.min_by(F.struct("changed_at", "customer_status"),
                            F.struct("changed_at", "change_id")).alias("__first")))
    cohort = firsts.where(F.col("__first.customer_status") == "Joined").select(
        "customer_id", utc_week_start("__first.changed_at").alias("cohort_week"))

    lost = spans.where((F.col("op") == "delete") | (F.col("customer_status") == "Churned"))
    enter = lost.select("customer_id", utc_week_start("changed_at", weeks_later=1).alias("week_start"),
                        F.lit(1).alias("delta"))
    leave = lost.where(F.col("next_changed_at").isNotNull()).select(
        "customer_id", utc_week_start("next_changed_at", weeks_later=1).alias("week_start"),
        F.lit(-1).alias("delta"))
    per_customer = (enter.unionByName(leave).groupBy("customer_id", "week_start")
                    .agg(F.sum("delta").alias("delta")).where(F.col("delta") != 0))
    first_boundary = F.col("cohort_week") + week
    per_cohort = (per_customer.join(cohort, "customer_id")
                  .groupBy("cohort_week", F.greatest("week_start", first_boundary).alias("week_start"))
                  .agg(F.sum("delta").alias("delta")))

    last_boundary = spans.agg(utc_week_start(F.max("changed_at"), weeks_later=1).alias("__last"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_customers"))
    # One row per cohort week and boundary; the one-row bound is broadcast.
    grid = sizes.crossJoin(F.broadcast(last_boundary)).select(
        "cohort_week", "cohort_customers",
        F.explode(F.sequence(first_boundary, F.col("__last"), week)).alias("week_start"))
    running = Window.partitionBy("cohort_week").orderBy("week_start")
    filled = (grid.join(per_cohort, ["cohort_week", "week_start"], "left")
              .withColumn("__lost", F.sum(F.coalesce("delta", F.lit(0))).over(running)))
    retained = F.col("cohort_customers") - F.col("__lost")
    weeks_since = F.call_function("div", F.datediff("week_start", "cohort_week"), F.lit(7))
    return filled.select("cohort_week", "week_start", weeks_since.cast("int").alias("weeks_since_join"),
                         "cohort_customers", retained.cast("bigint").alias("retained_customers"),
                         round_ratio(retained, F.col("cohort_customers"), 1).alias("retention_pct"))


def status_dwell_time(changes: DataFrame) -> DataFrame:
    """How long a recorded state lasted before the customer's next change, per status and contract.

    Only states the feed closed (a later usable change of the same customer,
    upsert or delete) count.  ``avg_days`` is exact from summed microseconds;
    ``max_days`` is in whole days.
    """
    states = with_neighbour(distinct_changes(changes, ["customer_status", "contract"]), ["changed_at"], direction="next")
    closed = states.where((F.col("op") == "upsert") & F.col("next_changed_at").isNotNull())
    span = (micros("next_changed_at") - micros("changed_at")).cast(T.DecimalType(38, 0))
    per_cell = closed.groupBy("customer_status", "contract").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(span).alias("__total"),
        F.max(span).alias("__longest"))
    whole_days = F.call_function("div", F.col("__longest"), F.lit(MICROS_PER_DAY))
    return per_cell.select(
        "customer_status", "contract", "stays", "customers",
        round_ratio("__total", F.col("stays").cast(T.DecimalType(38, 0)) * F.lit(MICROS_PER_DAY), 2,
                    factor=1).alias("avg_days"),
        whole_days.cast("bigint").alias("max_days"))
