"""Jobs that store tables: loads, merges, history and the day-by-day merge.

Each job writes below an output folder it is given and returns the stored
table read back, so later steps read files rather than a long lineage.
Writes overwrite, so a rerun with the same inputs leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.utc import MICROS_PER_DAY, utc_day
from churnlens.operators.changes import distinct_changes, is_usable, split_feed
from churnlens.plans.feed.maintained import apply_batch, current_subscribers, maintained_table, start_from
from churnlens.plans.feed.merges import snapshot_as_of, subscriber_upsert
from churnlens.plans.feed.reports import subscriber_history
from churnlens.schema import CHANGE_COLUMNS, SUBSCRIBER_COLUMNS
from churnlens.sources import write_table
from churnlens.sources.bucketed import ROWS_PER_BUCKET


def _store(df: DataFrame, location: str) -> DataFrame:
    write_table(df, location)
    return df.sparkSession.read.parquet(location)


def load_subscribers(subscribers: DataFrame, out: str) -> DataFrame:
    """Store the conformed snapshot as the table every report reads."""
    return _store(subscribers.select(*SUBSCRIBER_COLUMNS), os.path.join(out, "subscribers"))


def load_change_feed(changes: DataFrame, out: str) -> DataFrame:
    """Store usable changes once each (earliest delivery) and quarantine the rest with their rule."""
    _, quarantined = split_feed(changes)
    write_table(quarantined, os.path.join(out, "quarantine"))
    return _store(distinct_changes(changes).select(*CHANGE_COLUMNS), os.path.join(out, "changes"))


def store_subscriber_upsert(snapshot: DataFrame, changes: DataFrame, out: str) -> DataFrame:
    """Quarantine unusable changes and store the merged snapshot."""
    _, quarantined = split_feed(changes)
    write_table(quarantined, os.path.join(out, "quarantine"))
    return _store(subscriber_upsert(snapshot, changes), os.path.join(out, "subscribers"))


def store_snapshot_as_of(snapshot: DataFrame, changes: DataFrame, out: str, as_of,
                         known_at=None) -> DataFrame:
    """Store the table restated as of ``as_of`` (known at ``known_at``)."""
    return _store(snapshot_as_of(snapshot, changes, as_of, known_at),
                  os.path.join(out, "subscribers_as_of"))


def store_subscriber_history(changes: DataFrame, out: str) -> DataFrame:
    """Store every recorded customer state with its validity interval."""
    return _store(subscriber_history(changes), os.path.join(out, "subscriber_history"))


# -- day-by-day merge ---------------------------------------------------------------

def arrival_days(changes: DataFrame) -> list[dt.date]:
    """The UTC days of ``received_at`` present in the feed, in order (a short list)."""
    days = (changes.select(utc_day("received_at").alias("d"))
            .where(F.col("d").isNotNull()).distinct().orderBy("d").collect())
    return [r.d for r in days]


def _received_on(day: dt.date) -> Column:
    """Whether a delivery came on a UTC day, as bounds that a scan of the feed can use to skip files."""
    start = (day - dt.date(1970, 1, 1)).days * MICROS_PER_DAY
    return (F.col("received_at") >= F.timestamp_micros(F.lit(start))) & (
        F.col("received_at") < F.timestamp_micros(F.lit(start + MICROS_PER_DAY)))


def incremental_feed_merge(spark: SparkSession, snapshot: DataFrame, changes: DataFrame, out: str,
                           *, days: list[dt.date] | None = None, stop_after: int | None = None,
                           finished: bool = False, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Merge the feed into the snapshot one arrival day at a time, resuming after a stop.

    The table is kept in buckets of customers below ``out/table``
    (``plans.feed.maintained``); a day adds the customers that changed on it
    and is committed as one version, numbered by the day.  That version is
    also the progress mark: a run resumes at the day after it, and reruns change nothing.
    Unusable deliveries go to ``out/quarantine``.  ``stop_after`` ends the run after that
    many days (to resume later).

    The feed's newest arrival day may still receive deliveries, so it waits
    until a later day has begun; ``finished`` says that nothing more will come.
    ``days`` names the complete days to merge instead.
    """
    if days is None:
        days = arrival_days(changes)
        days = days if finished else days[:-1]
    table = maintained_table(spark, os.path.join(out, "table"))
    newest = start_from(table, snapshot, rows_per_bucket)
    numbered = [(day, (day - dt.date(1970, 1, 1)).days) for day in days]
    todo = [(day, number) for day, number in numbered if number > newest.version]
    todo = todo[:stop_after]
    if not todo:
        return current_subscribers(table, newest)
    # Several days share one pass over the feed; each then reads only the parts that hold its deliveries.
    shared = changes.repartitionByRange("received_at").persist() if len(todo) > 1 else changes
    _quarantine(shared, [day for day, _ in todo], os.path.join(out, "quarantine"))
    for day, number in todo:
        newest = apply_batch(table, shared.where(_received_on(day) & is_usable()), newest, number)
    if shared is not changes:
        shared.unpersist()
    return current_subscribers(table, newest)


def _quarantine(changes: DataFrame, days: list[dt.date], root: str) -> None:
    """Store the unusable deliveries of some arrival days with the rule they broke, in one folder per day."""
    _, quarantined = split_feed(changes)
    # The first day's folder is there even if it is empty, so that the table can always be read.
    write_table(quarantined.where(_received_on(days[0])), os.path.join(root, f"day={days[0]}"))
    if days[1:]:
        (quarantined.withColumn("day", utc_day("received_at")).where(F.col("day").isin(days[1:]))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(root))
