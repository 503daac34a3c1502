"""Operators over the subscriber change feed.

The feed holds one row per *delivery* of a change.  A change is usable when
it has a customer, an event time and an operation of exactly 'upsert' or
'delete'; redeliveries repeat its ``change_id`` and agree in every column
apart from ``received_at``.  A customer's changes are ordered by
``changed_at`` and then ``change_id``; arrival order never matters.

Everything here is keyed so that a very busy customer (a test account can
hold a large share of the feed) never lands whole in one task: per-customer
results come from aggregates that combine map-side, and ordered neighbours
are found within (customer, time bucket) slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.quality import first_failed_rule
from churnlens.schema import CHANGE_COLUMNS, SUBSCRIBER_COLUMNS

USABLE_OPS = ("upsert", "delete")
ORDER = ("changed_at", "change_id")
KEY_COLUMNS = ("change_id", "op", "changed_at", "received_at", "customer_id")


def quarantine_rules() -> list[tuple[str, Column]]:
    """Rules a delivery must pass, in the order they are checked."""
    op = F.col("op")
    return [
        ("null_customer_id", F.col("customer_id").isNull()),
        ("null_changed_at", F.col("changed_at").isNull()),
        ("bad_op", op.isNull() | ~op.isin(*USABLE_OPS)),
    ]


def broken_rule() -> Column:
    """The first rule a delivery breaks, NULL for usable deliveries."""
    return first_failed_rule(quarantine_rules())


def is_usable() -> Column:
    return (F.col("customer_id").isNotNull() & F.col("changed_at").isNotNull()
            & F.coalesce(F.col("op").isin(*USABLE_OPS), F.lit(False)))


def split_feed(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable deliveries, unusable deliveries with the ``rule`` they broke)."""
    return (changes.where(is_usable()),
            changes.withColumn("rule", broken_rule()).where(F.col("rule").isNotNull()))


def distinct_changes(changes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per usable change_id: its earliest-received delivery.

    ``columns`` names what the caller needs besides the change's key, operation,
    customer and times; nothing else is read or shuffled.  Deliveries are shuffled
    by change_id, which is nearly unique, so the shuffle is even whatever the
    customer skew.
    """
    if columns is not None:
        needed = {*KEY_COLUMNS, *columns}
        changes = changes.select(*[c for c in CHANGE_COLUMNS if c in needed])
    usable = changes.where(is_usable())
    # Deliveries of one change agree apart from received_at; should two equally
    # early ones disagree, the remaining columns decide, so the pick is stable.
    tie_break = [F.col(c).asc_nulls_first() for c in usable.columns
                 if c not in ("change_id", "received_at")]
    first = Window.partitionBy("change_id").orderBy(F.col("received_at").asc_nulls_last(), *tie_break)
    return (usable.withColumn("__delivery", F.row_number().over(first))
            .where(F.col("__delivery") == 1).drop("__delivery"))


def time_slice(ts: str | Column, seconds: int = 3_600) -> Column:
    """The number of the time slice, an hour by default, that holds a timestamp."""
    return F.floor(micros(ts) / (seconds * 1_000_000))


def with_neighbour(df: DataFrame, values: Sequence[str], *, direction: str = "previous",
                   key: str = "customer_id", order: Sequence[str] = ORDER,
                   slice_seconds: int = 3_600, prefix: str | None = None) -> DataFrame:
    """Add the previous (or next) row's ``values`` within each ``key``, in ``order``.

    Adds ``<prefix><value>`` columns and ``<prefix>exists``.  The first
    ordering column must be a timestamp.  Rows are ordered within
    (key, time slice) groups, so a key holding a large share of all
    rows is spread over many tasks; the boundary rows of each slice are then
    linked through a per-key table with one row per non-empty slice.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prefix = prefix if prefix is not None else ("prev_" if direction == "previous" else "next_")
    ts = F.col(order[0])
    ordered = [F.col(c) for c in order]
    shift = F.lag if direction == "previous" else F.lead
    sliced = df.withColumn("__slice", time_slice(ts, slice_seconds))
    within = Window.partitionBy(key, "__slice").orderBy(*ordered)
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    sliced = (sliced.withColumn("__inner", shift(packed).over(within))
              .withColumn("__pos", F.row_number().over(within))
              .withColumn("__count", F.count(F.lit(1)).over(Window.partitionBy(key, "__slice"))))
    edge_pos = F.lit(1) if direction == "previous" else F.col("__count")
    # One row per (key, slice): the slice's last row (for 'previous') or first row (for 'next').
    edge_at = F.col("__pos") == (F.col("__count") if direction == "previous" else F.lit(1))
    edges = sliced.where(edge_at).select(key, "__slice", packed.alias("__edge"))
    across = Window.partitionBy(key).orderBy("__slice")
    carried = edges.select(key, "__slice", shift("__edge").over(across).alias("__carry"))
    joined = sliced.join(carried, [key, "__slice"], "inner")
    at_edge = F.col("__pos") == edge_pos
    neighbour = F.when(at_edge, F.col("__carry")).otherwise(F.col("__inner"))
    out = joined.withColumn("__neighbour", neighbour)
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.col("__neighbour")[v])
    out = out.withColumn(f"{prefix}exists", F.col("__neighbour").isNotNull())
    return out.drop("__slice", "__inner", "__pos", "__count", "__carry", "__neighbour")


def usable_upserts(changes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct usable upserts, with the named ``columns`` only if given."""
    return distinct_changes(changes, columns).where(F.col("op") == "upsert")


def upserts_with_previous_status(changes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct usable upserts with the previous upsert's status of the same customer."""
    if columns is not None:
        columns = ["customer_status", *columns]
    return with_neighbour(usable_upserts(changes, columns), ["customer_status"])


def churn_events(upserts_with_prev: DataFrame) -> Column:
    """An upsert to 'Churned' whose previous upsert (if any) was not 'Churned'."""
    was_churned = F.coalesce(F.col("prev_customer_status") == "Churned", F.lit(False))
    return (F.col("customer_status") == "Churned") & ~(F.col("prev_exists") & was_churned)


def win_backs(upserts_with_prev: DataFrame) -> Column:
    """An upsert to 'Stayed' whose previous upsert was 'Churned'."""
    return (F.col("customer_status") == "Stayed") & F.col("prev_exists") & \
        F.coalesce(F.col("prev_customer_status") == "Churned", F.lit(False))


def winner_rank(columns: Sequence[str] | None = None) -> Column:
    """Sort key whose minimum is a customer's winning delivery.

    Latest ``changed_at``, then largest ``change_id``; among deliveries of
    that change the earliest received, then the remaining columns ascending
    with NULL first, so the pick is the same delivery ``distinct_changes``
    keeps and never depends on task order.  ``columns`` names those that the
    caller needs; no others are read then.
    """
    rest = [F.col(c) for c in CHANGE_COLUMNS
            if c not in ("change_id", "changed_at", "received_at", "customer_id")
            and (columns is None or c == "op" or c in columns)]
    return F.struct((-micros("changed_at")).alias("k1"), (-F.col("change_id")).alias("k2"),
                    F.col("received_at").alias("k3"), *rest)


def latest_first(columns: Sequence[str] | None = None) -> list[Column]:
    """The order of ``winner_rank`` as sort columns, for windows; it copies no values."""
    rest = [c for c in CHANGE_COLUMNS
            if c not in ("change_id", "changed_at", "received_at", "customer_id")
            and (columns is None or c == "op" or c in columns)]
    return [F.desc("changed_at"), F.desc_nulls_first("change_id"), *[F.asc_nulls_first(c) for c in ["received_at", *rest]]]


def latest_changes(changes: DataFrame, *, as_of: Column | None = None, known_at: Column | None = None,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Per customer, the winning usable change: latest ``changed_at``, then largest ``change_id``.

    Only changes with ``changed_at < as_of`` and a delivery received at or
    before ``known_at`` take part.  Returns ``customer_id``, ``op``,
    ``changed_at``, ``change_id`` and the other 19 state columns, or those of
    them that ``columns`` names, in which case no others are read.  Each task passes
    on only its first row per customer, so a busy customer costs one row per
    task in the shuffle; redeliveries tie with themselves and change nothing.
    """
    usable = changes.where(is_usable())
    if as_of is not None:
        usable = usable.where(F.col("changed_at") < as_of)
    if known_at is not None:
        usable = usable.where(F.col("received_at") <= known_at)
    state = [c for c in SUBSCRIBER_COLUMNS if c != "customer_id" and (columns is None or c in columns)]
    in_order = Window.partitionBy("customer_id").orderBy(*latest_first(columns))
    return (usable.withColumn("__place", F.row_number().over(in_order)).where(F.col("__place") == 1)
            .select("customer_id", "op", "changed_at", "change_id", *state))


def apply_winners(snapshot: DataFrame, winners: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The snapshot after applying per-customer winning changes, with the named ``columns`` only if given.

    Snapshot rows of customers without a winner stay as they are (NULL IDs
    and repeated rows included); each customer whose winner is an upsert gets
    exactly one row with the change's state; deleted customers have no row.
    Rows without an ID are set aside before the join, so they never gather
    in one task.
    """
    keys = winners.select("customer_id")
    untouched = (snapshot.where(F.col("customer_id").isNotNull())
                 .join(keys, "customer_id", "left_anti")
                 .unionByName(snapshot.where(F.col("customer_id").isNull())))
    kept = SUBSCRIBER_COLUMNS if columns is None else columns
    return untouched.select(*kept).unionByName(winners.where(F.col("op") == "upsert").select(*kept))


def merge_changes(snapshot: DataFrame, changes: DataFrame, *, as_of: Column | None = None,
                  known_at: Column | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """The subscriber table after the feed's changes (optionally as of a time, or with some ``columns`` only)."""
    return apply_winners(snapshot, latest_changes(changes, as_of=as_of, known_at=known_at, columns=columns), columns)


def micros(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c)


FEED_COLUMNS = CHANGE_COLUMNS
