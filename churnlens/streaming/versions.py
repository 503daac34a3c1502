"""Tables rewritten once per micro-batch, kept as one folder per batch.

A micro-batch writes ``<root>/batch_id=N`` (overwriting it, so a replayed
batch writes the same files) and then records ``N`` under
``<root>/_commits``.  Readers take the highest committed version, so a
batch that failed half-way is never read.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def version_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def last_committed(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The highest committed batch id (below ``before`` when given)."""
    try:
        commits = spark.read.schema("batch_id long").json(os.path.join(root, "_commits"))
    except AnalysisException:
        return None
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    row = commits.agg(F.max("batch_id").alias("b")).first()
    return None if row is None or row.b is None else int(row.b)


def read_version(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(version_path(root, batch_id))


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write version ``batch_id`` and then commit it."""
    df.write.mode("overwrite").parquet(version_path(root, batch_id))
    (df.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))
     .write.mode("overwrite").json(os.path.join(root, "_commits", f"b={batch_id}")))


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    last = last_committed(spark, root)
    return None if last is None else read_version(spark, root, last)
