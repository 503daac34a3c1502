"""A table stored in buckets of its key, to which a version adds only the rows it brings.

Rows lie in ``<root>/rows/version=N/bucket=B``, where N is the version that wrote them.
``<root>/current`` gets one small file per version that says which folders hold the rows of each
bucket.  A version counts once that file is there, so a write that failed half-way is
never read, and earlier versions stay readable.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that a bucket holds when the table is created, about.
ROWS_PER_BUCKET = 1_000_000
#: With more buckets than this, what a version adds is gathered by bucket first, so that each task doesn't write a file for every bucket.
FEW_BUCKETS = 16
#: The bucket of rows without a key; no change ever finds them.
KEYLESS = -1


class Version(NamedTuple):
    """A committed version: its number, how many buckets keys are dealt to, and which versions wrote each bucket's rows.

    ``written`` has the last of them, ``earlier`` the others, oldest first.
    """

    version: int
    buckets: int
    written: dict[int, int]
    earlier: dict[int, list[int]]


_VERSION = ("version long, buckets int, written array<struct<bucket:int,version:long>>, "
            "earlier array<struct<bucket:int,versions:array<bigint>>>")


class BucketedTable:
    """The table below ``root`` with the given key and schema; ``create`` must have run once."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: T.StructType):
        self.spark, self.root, self.key, self.schema = spark, root, key, schema

    def newest(self, before: int | None = None) -> Version | None:
        """The newest version, below ``before`` if given; None when there is none."""
        try:
            found = self.spark.read.schema(_VERSION).json(os.path.join(self.root, "current", "*"))
        except AnalysisException:
            return None
        found = found if before is None else found.where(F.col("version") < before)
        rows = found.orderBy(F.col("version").desc()).limit(1).collect()
        return Version(rows[0].version, rows[0].buckets, dict(rows[0].written), dict(rows[0].earlier or [])) if rows else None

    def create(self, rows: DataFrame, version: int, rows_per_bucket: int = ROWS_PER_BUCKET, expected_rows: int = 0) -> Version:
        """Store ``rows`` as the first version, in buckets for ``expected_rows`` if the table will grow to that."""
        return self._write(rows, Version(version, max(1, max(rows.count(), expected_rows) // rows_per_bucket), {}, {}))

    def touched(self, changes: DataFrame, at: Version) -> list[int]:
        """The buckets that hold the keys of ``changes``."""
        return [r.b for r in changes.select(self._bucket(at.buckets).alias("b")).distinct().collect()]

    def read(self, at: Version, only: Iterable[int] | None = None, *, first: int = 0) -> DataFrame:
        """The rows of a version, or just those in some of its buckets, with the ``version`` that wrote them.

        ``first`` passes over that many of the oldest folders of each bucket.
        """
        wanted = at.written.keys() if only is None else at.written.keys() & set(only)
        paths = [os.path.join(self._rows(v), f"bucket={b}") for b in sorted(wanted) for v in [*at.earlier.get(b, []), at.written[b]][first:]]
        schema = T.StructType([*self.schema.fields, T.StructField("version", T.LongType())])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", os.path.join(self.root, "rows")).parquet(*paths).select(*schema.names)

    def add(self, rows: DataFrame, after: Version, version: int, merged: Iterable[int] = ()) -> Version:
        """Commit ``version``, which holds ``rows`` besides those of ``after``.

        In the buckets named ``merged``, ``rows`` take the place of all but the oldest folder.
        Doing it again with the same input gives the same version.
        """
        return self._write(rows, after._replace(version=version), set(merged))

    def _bucket(self, count: int) -> Column:
        return F.when(F.col(self.key).isNull(), KEYLESS).otherwise(F.pmod(F.xxhash64(self.key), F.lit(count)).cast("int"))

    def _rows(self, version: int) -> str:
        return os.path.join(self.root, "rows", f"version={version}")

    def _write(self, rows: DataFrame, after: Version, merged: Iterable[int] = ()) -> Version:
        dealt = rows.select(*self.schema.names, self._bucket(after.buckets).alias("bucket"))
        if merged or not after.written or after.buckets > FEW_BUCKETS:
            # Small buckets share a task, large ones are split over several.  What a batch adds to few buckets is not worth that.
            dealt = dealt.hint("rebalance", "bucket")
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(self._rows(after.version))
        # A bucket that got no rows has no file.
        files = self.spark.read.schema(self.schema).parquet(self._rows(after.version)).inputFiles()
        filled = {int(f.rsplit("/bucket=", 1)[1].split("/")[0]) for f in files}
        earlier = {b: [*after.earlier.get(b, []), after.written[b]][:1 if b in merged else None] for b in filled & after.written.keys()}
        made = after._replace(written={**after.written, **dict.fromkeys(filled, after.version)}, earlier={**after.earlier, **earlier})
        # A single file appears as a whole or not at all.
        stored = json.dumps({"version": made.version, "buckets": made.buckets,
                             "written": [{"bucket": b, "version": v} for b, v in made.written.items()],
                             "earlier": [{"bucket": b, "versions": v} for b, v in made.earlier.items()]})
        (self.spark.range(0, 1, 1, 1).select(F.lit(stored).alias("value"))
         .write.mode("overwrite").text(os.path.join(self.root, "current", f"of={made.version}")))
        return made
