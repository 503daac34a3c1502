"""Run all thirty churn reports over one stored snapshot and write each as a table.

The snapshot is stored once, conformed, and each report reads from it just the
few columns it needs, so no executor has to hold a copy.  Reports are submitted from a small thread pool: each is a separate
Spark job, and running several at once keeps the cluster busy while the
small final stages of others finish.  Every report table is overwritten, so
a rerun writes the same tables.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from churnlens.plans.churn.reports import REPORTS
from churnlens.schema import SUBSCRIBER_COLUMNS
from churnlens.sources import write_table


def churn_report_batch(subscribers: DataFrame, out: str, *, parallelism: int = 4,
                       reports: dict | None = None) -> DataFrame:
    """Write every report to ``out/reports/<name>`` and return an index of the tables.

    The index has one row per report: its name, the number of rows written
    and where the table lies.
    """
    spark = subscribers.sparkSession
    reports = reports or REPORTS
    stored_at = os.path.join(out, "snapshot")
    write_table(subscribers.select(*SUBSCRIBER_COLUMNS), stored_at)
    snapshot = spark.read.parquet(stored_at)

    def run(item):
        name, report = item
        location = os.path.join(out, "reports", name)
        write_table(report(snapshot), location)
        return name, spark.read.parquet(location).count(), location

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        index = list(pool.map(run, sorted(reports.items())))
    return spark.createDataFrame(index, "report string, rows bigint, location string")
