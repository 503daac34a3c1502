"""Read the three input tables with their declared schemas.

Parquet files carry their own schema; it is checked against the declared one
and conformed (``schema.conform``), so a missing or mistyped column fails the
read instead of turning into NULLs.  CSV files are read with the declared
schema and a header check, never with type inference.  A name without a path
separator or suffix is taken as a catalog table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnlens.schema import CHANGE_SCHEMA, REASON_SCHEMA, SUBSCRIBER_SCHEMA, conform


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, schema: T.StructType,
               fmt: str | None = None) -> DataFrame:
    """Read ``location`` (file, folder or catalog table) conformed to ``schema``."""
    if fmt is None:
        lowered = location.lower().rstrip("/")
        if lowered.endswith(".csv"):
            fmt = "csv"
        elif "/" not in location and "." not in os.path.basename(location):
            fmt = "table"
        else:
            fmt = "parquet"
    if fmt == "table":
        df = spark.table(location)
    elif fmt == "csv":
        # Empty fields are NULL; the text 'None' stays text.
        df = (spark.read.schema(schema)
              .option("header", True)
              .option("enforceSchema", False)
              .option("mode", "FAILFAST")
              .csv(location))
    else:
        df = spark.read.format(fmt).load(location)
    return conform(df, schema)


def read_subscribers(spark: SparkSession, location: str, fmt: str | None = None) -> DataFrame:
    """The subscriber snapshot: one row per customer, key not enforced."""
    return read_table(spark, location, SUBSCRIBER_SCHEMA, fmt)


def read_changes(spark: SparkSession, location: str, fmt: str | None = None) -> DataFrame:
    """The subscriber change feed, one row per delivery of a change."""
    return read_table(spark, location, CHANGE_SCHEMA, fmt)


def read_reasons(spark: SparkSession, location: str, fmt: str | None = None) -> DataFrame:
    """The churn-reason dictionary."""
    return read_table(spark, location, REASON_SCHEMA, fmt)
