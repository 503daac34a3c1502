"""What changes altered, and where source systems contradict each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.changes import micros, time_slice, usable_upserts, with_neighbour
from churnlens.schema import SUBSCRIBER_COLUMNS

STATE_COLUMNS = [c for c in SUBSCRIBER_COLUMNS if c != "customer_id"]


def attribute_change_log(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every customer attribute that a change altered, with its old and new value as text.

    A customer's first change is compared with the snapshot, unless the snapshot
    has no row for them or rows that disagree.  Changes are put in order by their keys alone; whole
    states then meet by change_id.
    """
    state = F.struct(*STATE_COLUMNS)
    known = (subscribers.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.min(state).alias("old"), F.max(state).alias("other"))
             .where(F.col("old").eqNullSafe(F.col("other"))).drop("other"))
    # With the same filter in every use of the changes, they are shuffled once for all.
    upserts = usable_upserts(changes.where(F.col("change_id").isNotNull())).select("change_id", "customer_id", "changed_at", "source_system", state.alias("new"))
    placed = with_neighbour(upserts.select("change_id", "customer_id", "changed_at"), ["change_id"])
    followed = placed.where("prev_exists").select("change_id", "prev_change_id")
    before = (upserts.select(F.col("change_id").alias("prev_change_id"), F.col("new").alias("old"))
              .join(followed, "prev_change_id").select("change_id", "old"))
    at_first = placed.where(~F.col("prev_exists")).select("change_id", "customer_id").join(known, "customer_id").select("change_id", "old")
    compared = upserts.join(before.unionByName(at_first), "change_id")
    altered = [F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")),
                      F.struct(F.lit(c).alias("attribute"), F.col(f"old.{c}").cast("string").alias("old_value"),
                               F.col(f"new.{c}").cast("string").alias("new_value"))) for c in STATE_COLUMNS]
    log = compared.select("change_id", "customer_id", "changed_at", "source_system",
                          F.inline(F.filter(F.array(*altered), lambda a: a.isNotNull())))
    return log.select("change_id", "attribute", "customer_id", "changed_at", "source_system", "old_value", "new_value")


def conflicting_source_updates(changes: DataFrame, *, seconds: int = 3_600) -> DataFrame:
    """Customers for whom two source systems recorded different statuses within an hour, per pair of sources.

    Deliveries are never paired with each other.  Each is compared with what the
    other sources recorded in its own time slice and the two beside it, of
    which the earliest and latest time of two different changes say enough.
    """
    recorded = changes.where((F.col("op") == "upsert") & F.col("customer_id").isNotNull() & F.col("changed_at").isNotNull()
                             & F.col("customer_status").isNotNull())
    entries = (recorded.select("customer_id", "source_system", "customer_status", "change_id", "changed_at").distinct()
               .withColumns({"slice": time_slice("changed_at", seconds),
                             "entry": F.struct(micros("changed_at").alias("at"), "change_id")}))
    group = ["customer_id", "slice", "source_system", "customer_status"]
    whole = Window.partitionBy(*group)
    ends = entries.withColumns({"first": F.min("entry").over(whole), "last": F.max("entry").over(whole)})

    def of_another(end: str):
        return F.when(F.col("change_id") != F.col(end)["change_id"], F.col("entry"))

    witnesses = ends.groupBy(*group, "first", "last").agg(
        F.min(of_another("first")).alias("second"), F.max(of_another("last")).alias("last_but_one"))
    nearby = witnesses.select(
        F.col("customer_id").alias("same_customer"), F.col("source_system").alias("other_source"),
        F.col("customer_status").alias("other_status"), F.array("first", "second", "last_but_one", "last").alias("others"),
        F.explode(F.array(F.col("slice") - 1, F.col("slice"), F.col("slice") + 1)).alias("near_slice"))
    conflicts = entries.join(nearby, [
        F.col("customer_id") == F.col("same_customer"), F.col("slice") == F.col("near_slice"),
        F.col("source_system") != F.col("other_source"), F.col("customer_status") != F.col("other_status"),
        F.exists("others", lambda other: F.coalesce(
            (other["change_id"] != F.col("change_id"))
            & (F.abs(other["at"] - F.col("entry.at")) <= seconds * 1_000_000), F.lit(False)))])
    return (conflicts.groupBy("customer_id", F.least("source_system", "other_source").alias("source_a"),
                              F.greatest("source_system", "other_source").alias("source_b"))
            .agg(F.count_distinct("change_id").alias("changes"), F.min("changed_at").alias("first_at"),
                 F.max("changed_at").alias("last_at")))
