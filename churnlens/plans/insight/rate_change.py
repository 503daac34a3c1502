"""Why the churn rate moved: other customers, or the same kinds of customers churning more or less."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.shares import count_where, is_status
from churnlens.plans.churn.reports import CHURNED
from churnlens.plans.feed.merges import subscriber_upsert
from churnlens.plans.insight.reports import BREAKDOWN_DIMENSIONS


def churn_rate_change_explained(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The churn rate's change over the feed, split by the values of each attribute.

    ``mix_points`` is what a value's new share of all customers added, measured by how far its churn
    rate lies from the overall one; ``rate_points`` is what its own new rate added.  Summed over an
    attribute's values, both give the change of the overall rate, in percentage points.
    """
    return rate_change(snapshot, subscriber_upsert(snapshot, changes))


def rate_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """The same for any two subscriber tables; no rows if one of them is empty."""
    attributes = [*BREAKDOWN_DIMENSIONS, *[(name, lambda name=name: F.col(name)) for name in ("payment_method", "city")]]
    pairs = F.array(*[F.struct(F.lit(name).alias("attribute"), value().cast("string").alias("value")) for name, value in attributes])
    both = before.select("customer_status", F.lit(False).alias("late"), F.inline(pairs)).unionByName(
        after.select("customer_status", F.lit(True).alias("late"), F.inline(pairs)))
    late, churned = F.col("late"), is_status(CHURNED)
    counts = both.groupBy("attribute", "value").agg(
        count_where(~late).alias("rows_before"), count_where(late).alias("rows_after"),
        count_where(~late & churned).alias("churned_before"), count_where(late & churned).alias("churned_after"))
    # One row per attribute value is left, so the window is small.
    whole = Window.partitionBy("attribute")
    counts = counts.withColumns({f"all_{c}": F.sum(c).over(whole) for c in counts.columns[2:]}).where("all_rows_before > 0 and all_rows_after > 0")

    def rate(time: str, prefix: str = "") -> Column:
        rows = F.col(f"{prefix}rows_{time}")
        return F.when(rows > 0, 100.0 * F.col(f"{prefix}churned_{time}") / rows)

    own = {time: F.coalesce(rate(time), rate(other)) for time, other in (("before", "after"), ("after", "before"))}
    share = {time: F.col(f"rows_{time}") / F.col(f"all_rows_{time}") for time in own}
    overall = (rate("before", "all_") + rate("after", "all_")) / 2
    return counts.select(
        "attribute", "value", "rows_before", "rows_after", rate("before").alias("rate_before_pct"), rate("after").alias("rate_after_pct"),
        ((share["after"] - share["before"]) * ((own["before"] + own["after"]) / 2 - overall)).alias("mix_points"),
        ((own["after"] - own["before"]) * (share["before"] + share["after"]) / 2).alias("rate_points"))
