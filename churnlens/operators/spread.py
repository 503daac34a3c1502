"""Shares of large tables that a task can hold in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task gets at most, about.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as its rows need, or as it is if the session's usual number will do."""
    needed = df.count() // ROWS_PER_TASK
    return df.repartition(needed, *keys) if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df
