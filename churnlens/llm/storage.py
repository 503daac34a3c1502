"""Reading corpus tables and storing intermediate results where every executor can see them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The corpus table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names, as this session has it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for intermediate tables")
    return root.rstrip("/")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    The table stays until the shared folder is cleaned, because the returned
    DataFrame reads it lazily.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/corpus-{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_of(column: str) -> F.Column:
    """A text column in which NULL reads as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def bounded_sample(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """At most ``rows`` rows, chosen by a hash of ``key`` and so the same in every run.

    On a large table only about twice as many rows are looked at once the hash is
    known, so what all tasks together hand on is bounded, not only the result.
    """
    share = min(1.0, (2 * rows + 1_000) / max(1, df.count()))
    order = F.pmod(F.xxhash64(*key), F.lit(1 << 40))
    return df.where(order < int(share * (1 << 40))).orderBy(order, *key).limit(rows)
