"""Erase what was recorded about deleted customers before they left."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.changes import distinct_changes, is_usable
from churnlens.operators.spread import spread
from churnlens.schema import CHANGE_COLUMNS, SUBSCRIBER_COLUMNS
from churnlens.sources import write_table


def erase_deleted_customers(snapshot: DataFrame, changes: DataFrame, out: str) -> DataFrame:
    """Store snapshot, feed and log without erased customers below ``out``; return the remaining feed.

    An erased customer is one with a usable delete.  ``out/erased`` lists them with the time of their
    last delete.  Their changes up to it go, with every delivery, and so do their snapshot rows; what was
    recorded after they came back stays.  A delivery whose change never came in usable form goes
    if it names an erased customer.  The remaining tables merge into the same subscriber table as before, and
    erasing again finds nothing more.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        return df.sparkSession.read.schema(df.schema).parquet(write_table(df, os.path.join(out, name)))

    changes = spread(changes.select(*CHANGE_COLUMNS), "change_id")
    known = stored(distinct_changes(changes, []).select("change_id", "customer_id", "op", "changed_at"), "change_index")
    place = F.struct("changed_at", "change_id")
    last = known.where("op = 'delete'").groupBy("customer_id").agg(F.max(place).alias("last"))
    erased = stored(last.select("customer_id", F.col("last.changed_at").alias("deleted_at"), F.col("last.change_id").alias("change_id")), "erased")
    until = erased.select("customer_id", F.struct(F.col("deleted_at").alias("changed_at"), "change_id").alias("until"))
    gone = known.join(until, "customer_id").where(place <= F.col("until")).select("change_id")

    left = changes.join(gone, "change_id", "left_anti")
    # Only deliveries that are unusable themselves can belong to a change without a usable one.
    unusable = left.where(~is_usable())
    nameless = unusable.where(F.col("customer_id").isNull())
    named = (unusable.where(F.col("customer_id").isNotNull())
             .join(known.select("change_id", F.lit(True).alias("known")), "change_id", "left")
             .join(erased.select("customer_id", F.lit(True).alias("erased")), "customer_id", "left")
             .where(F.col("known").isNotNull() | F.col("erased").isNull()))
    remaining = left.where(is_usable())
    for part in (nameless, named):
        remaining = remaining.unionByName(part.select(*CHANGE_COLUMNS))
    owned, ownerless = snapshot.where(F.col("customer_id").isNotNull()), snapshot.where(F.col("customer_id").isNull())
    write_table(owned.join(erased, "customer_id", "left_anti").unionByName(ownerless).select(*SUBSCRIBER_COLUMNS), os.path.join(out, "subscribers"))
    return stored(remaining, "subscriber_changes")
