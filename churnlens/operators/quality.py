"""Data-quality operators: keys, NULLs, conflicts, ranges, spellings, gates.

None of them drops or merges rows silently: audits count, gates split rows
into a passing and a quarantined set with the rule each row broke.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading and trailing white space, as removed when folding text for comparison.
_EDGE_SPACE = r"^\s+|\s+$"


def distinct_count(df: DataFrame, key: str, name: str = "distinct") -> DataFrame:
    """Exact number of distinct non-NULL values of ``key`` (one row)."""
    return df.agg(F.count_distinct(key).alias(name))


def duplicate_keys(df: DataFrame, key: str, name: str = "duplicate_count") -> DataFrame:
    """Non-NULL keys found on more than one row, with their row counts."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(key).alias(name)).where(F.col(name) > 1))


def null_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row: output name to number of NULLs in the column, in one pass."""
    return df.agg(*[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint").alias(n)
                    for n, c in columns.items()])


def row_copies(df: DataFrame, columns: Sequence[str], name: str = "row_copies") -> DataFrame:
    """Distinct rows over ``columns`` (NULLs equal) with their number of copies.

    Copies are combined before the shuffle, so a row repeated many times
    costs one row per task.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Two independent hashes, 96 bits in all, that tell rows apart by ``columns``; NULLs count as equal.

    Shuffling it instead of wide rows makes comparing them cheap.
    """
    # Hashes skip NULLs, so where they are is hashed as well.
    parts = [*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]]
    return F.struct(F.xxhash64(*parts).alias("long"), F.hash(*parts).alias("short"))


def conflicting_records(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys whose rows disagree in some column, with row and version counts."""
    rows = df.where(F.col(key).isNotNull()).select(key, row_fingerprint(columns).alias("__row"))
    versions = row_copies(rows, [key, "__row"], "__copies")
    return (versions.groupBy(key)
            .agg(F.sum("__copies").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2))


def trim_text(value: Column | str) -> Column:
    """Text without its leading and trailing white space."""
    return F.regexp_replace(value, _EDGE_SPACE, "")


def fold_text(value: Column | str) -> Column:
    """Lower-case text without its leading and trailing white space."""
    return F.lower(trim_text(value))


def spelling_variants(df: DataFrame, column: str, folded_name: str) -> DataFrame:
    """Folded values that come from at least two distinct raw values.

    ``commonest`` is the raw value with the most rows, ties to the smallest
    value in binary order.
    """
    raw = (df.where(F.col(column).isNotNull())
           .groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
           .withColumn(folded_name, fold_text(column)))
    return (raw.groupBy(folded_name).agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("__n").cast("bigint").alias("rows"),
        F.min_by(F.col(column), F.struct(-F.col("__n"), F.col(column))).alias("commonest"))
        .where(F.col("variants") >= 2))


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure predicate holds, else NULL."""
    expr = None
    for name, failed in rules:
        expr = F.when(failed, name) if expr is None else expr.when(failed, name)
    return expr


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of all rules whose failure predicate holds."""
    return F.filter(F.array(*[F.when(failed, F.lit(name)) for name, failed in rules]),
                    lambda x: x.isNotNull())
