"""The subscriber table, maintained from batches of changes.

Besides a customer's state each row holds the change that set it, so a late or
repeated change is recognised from the table alone.  A deleted customer leaves a row that
says so, lest an older change bring them back.  A batch adds its rows to the table and
rewrites no others; of a customer's rows, the one with the latest change counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators.changes import apply_winners, latest_changes
from churnlens.schema import CHANGE_SCHEMA, SUBSCRIBER_COLUMNS, SUBSCRIBER_SCHEMA
from churnlens.sources.bucketed import ROWS_PER_BUCKET, BucketedTable, Version

APPLIED = ["op", "changed_at", "change_id"]
MAINTAINED_SCHEMA = T.StructType([*SUBSCRIBER_SCHEMA.fields, *[CHANGE_SCHEMA[c] for c in APPLIED]])
#: Version of the table before any change.
SNAPSHOT = -1
#: Batches that a bucket takes before their rows are merged, so that a customer never has more rows than that.
BATCHES_APART = 32


def maintained_table(spark: SparkSession, root: str) -> BucketedTable:
    """The maintained table stored below ``root``."""
    return BucketedTable(spark, root, "customer_id", MAINTAINED_SCHEMA)


def start_from(table: BucketedTable, snapshot: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> Version:
    """The table's newest version; the snapshot is stored as the first one if there is none."""
    unchanged = [F.lit(None).cast(MAINTAINED_SCHEMA[c].dataType).alias(c) for c in APPLIED]
    return table.newest() or table.create(snapshot.select(*SUBSCRIBER_COLUMNS, *unchanged), SNAPSHOT, rows_per_bucket)


def apply_batch(table: BucketedTable, changes: DataFrame, after: Version, version: int,
                columns: Sequence[str] | None = None) -> Version:
    """Apply a batch of usable changes to the version ``after`` and commit the result as ``version``.

    Per customer the latest change wins, whether it came with this batch or an earlier one.
    ``columns`` names the state columns of a table that keeps only some.
    """
    newest = latest_changes(changes, columns=columns).select(*table.schema.names)
    full = [b for b, versions in after.earlier.items() if len(versions) >= BATCHES_APART]
    if full:
        added = table.read(after, full, first=1).unionByName(newest.withColumn("version", F.lit(version).cast("long")))
        newest = _latest(added)
    return table.add(newest, after, version, merged=full)


def _latest(applied: DataFrame) -> DataFrame:
    """Of each customer's applied changes the latest; of two deliveries of it, the one applied first."""
    order = Window.partitionBy("customer_id").orderBy(F.desc("changed_at"), F.desc("change_id"), "version")
    return applied.withColumn("place", F.row_number().over(order)).where("place = 1").drop("place", "version")


def latest_applied(table: BucketedTable, at: Version, only: Iterable[int] | None = None) -> DataFrame:
    """The latest change of every customer who had one, deletes included, or just of those in some buckets."""
    return _latest(table.read(at, only).where(F.col("op").isNotNull()))


def current_subscribers(table: BucketedTable, at: Version) -> DataFrame:
    """The subscribers in a version."""
    return apply_winners(table.read(at).where(F.col("op").isNull()), latest_applied(table, at))
