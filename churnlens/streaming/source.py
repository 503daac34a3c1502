"""The change feed as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnlens.schema import CHANGE_SCHEMA


#: Bytes of files that one micro-batch takes, about, unless their number is given.
BYTES_PER_TRIGGER = 512 << 20


def change_stream(spark: SparkSession, location: str, *, files_per_trigger: int | None = None) -> DataFrame:
    """Read the feed at ``location`` (a folder of Parquet files, or one file) as a stream.

    New files dropped into the folder are picked up in later micro-batches.  One micro-batch is bounded
    by size, so that many small files do not make many batches, or by ``files_per_trigger``.
    """
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    if "://" not in location and os.path.isfile(location):
        folder, name = os.path.split(location)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)
