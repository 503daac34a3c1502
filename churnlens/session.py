"""Spark session construction and shared-storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "churnlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the reports rely on.

    Timestamps are handled in UTC and adaptive query execution stays on, so
    skewed partitions are split and small shuffles coalesced at run time.  On
    a cluster ``master`` is left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it, so that the
    files outlive any single executor.  The setting is read from the session;
    it must be configured (for example in ``spark-defaults.conf``).
    """
    current = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    if not current:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark).rstrip("/"),
                        f"churnlens-{purpose}-{uuid.uuid4().hex}")
