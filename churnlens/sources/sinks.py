"""Write report and state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, location: str, *, mode: str = "overwrite",
                fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``location`` (a path, or a catalog name when ``fmt='table'``).

    Overwrite is the default so that a rerun with the same inputs writes the
    same table instead of appending a second copy.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "table":
        writer.saveAsTable(location)
    else:
        writer.format(fmt).save(location)
    return location
