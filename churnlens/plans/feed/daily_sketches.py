"""How many different customers changed in any period, from one small stored summary per day.

A day's summary is a distinct-count sketch of its customers, some kilobytes however many
they are.  Sketches of several days merge into that of the period, in which a customer
who changed on many days counts once; so no question about a period reads the feed again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.utc import utc_day
from churnlens.operators.changes import is_usable
from churnlens.operators.estimates import SKETCH_LOG2_BUCKETS
from churnlens.streaming import versions

SUMMARIES = "day date, customers binary"


def _merged(sketch: str | Column) -> Column:
    return F.hll_union_agg(sketch)


def add_deliveries(spark: SparkSession, changes: DataFrame, root: str, batch: int) -> DataFrame:
    """Add a batch of deliveries to the summaries below ``root`` and return all of them.

    Each change counts on the UTC day on which it happened, however late it arrives.  Redeliveries and
    batches that are added again change nothing.  Only the new deliveries are read, and one row per day is written.
    """
    fresh = changes.where(is_usable()).groupBy(utc_day("changed_at").alias("day")).agg(
        F.hll_sketch_agg("customer_id", SKETCH_LOG2_BUCKETS).alias("customers"))
    before = versions.last_committed(spark, root, before=batch)
    if before is not None:
        stored = versions.read_version(spark, root, before)
        fresh = stored.unionByName(fresh).groupBy("day").agg(_merged("customers").alias("customers"))
    versions.write_version(fresh, root, batch)
    return versions.read_version(spark, root, batch)


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The stored summaries, one row per day with a usable change."""
    found = versions.read_latest(spark, root)
    return spark.createDataFrame([], SUMMARIES) if found is None else found


def changed_customers(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row with ``customers``, an estimate of how many changed from ``first`` to ``last``, both included."""
    estimate = F.hll_sketch_estimate(_merged("customers"))
    return summaries.where(F.col("day").between(first, last)).agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias("customers"))


def changed_customers_by_period(summaries: DataFrame, lengths: Sequence[int] = (7, 28)) -> DataFrame:
    """For every summarised day, estimates of the customers changed in the periods of ``lengths`` days that end with it.

    The columns are called ``customers_7d`` and so on.  A day's sketch is handed to the days after it, at most as
    many as the longest period has.
    """
    ends = summaries.select("day", F.explode(F.sequence(F.lit(0), F.lit(max(lengths) - 1))).alias("ago"), "customers").select(
        F.date_add("day", F.col("ago")).alias("day"), "ago", "customers")
    periods = [F.hll_sketch_estimate(_merged(F.when(F.col("ago") < days, F.col("customers")))).cast("bigint").alias(f"customers_{days}d")
               for days in lengths]
    # The day's own sketch has come no days ago, so only days with changes stay.
    return ends.groupBy("day").agg(F.min("ago").alias("ago"), *periods).where("ago = 0").drop("ago")
