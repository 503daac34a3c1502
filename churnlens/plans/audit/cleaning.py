"""Turn the raw snapshot into a table with one trustworthy row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.quality import fold_text, trim_text
from churnlens.operators.spread import spread
from churnlens.schema import SUBSCRIBER_COLUMNS
from churnlens.sources.sinks import write_table

#: Rows of one customer that are ranked in one task, at most.
ROWS_PER_CUSTOMER = 10_000


def city_spellings(subscribers: DataFrame) -> DataFrame:
    """``(raw_city, spelling)``: for every city value the commonest trimmed spelling of the same city."""
    raw = (subscribers.where(F.col("city").isNotNull()).groupBy(F.col("city").alias("raw_city"))
           .agg(F.count(F.lit(1)).alias("rows"))
           .withColumns({"folded": fold_text("raw_city"), "trimmed": trim_text("raw_city")}))
    used = raw.groupBy("folded", "trimmed").agg(F.sum("rows").alias("rows"))
    best = used.groupBy("folded").agg(F.min_by("trimmed", F.struct(-F.col("rows"), "trimmed")).alias("spelling"))
    return raw.join(best, "folded").select("raw_city", "spelling")


def cleaned_subscribers(subscribers: DataFrame, reasons: DataFrame, out: str) -> DataFrame:
    """Store one repaired row per customer in ``out/clean`` and all other rows in ``out/set_aside``.

    Of a customer's rows the one with the longest tenure survives, then the one
    with the highest revenue; the remaining columns decide ties.  Its city gets the
    commonest spelling, and its churn category follows the reason dictionary.
    All rows are stored in ``out/judged`` first, with a column that says whether they survive.
    """
    spark = subscribers.sparkSession
    rows = subscribers.select(*SUBSCRIBER_COLUMNS)
    judged = spark.read.parquet(write_table(_judged(rows, out), f"{out}/judged"))
    write_table(judged.where("not survives").select(*SUBSCRIBER_COLUMNS), f"{out}/set_aside")

    # Stored, so that its size is known when it is joined: the table of rows need not be dealt by city then.
    spellings = spark.read.parquet(write_table(city_spellings(rows), f"{out}/spellings"))
    listed = reasons.select("churn_reason", F.col("churn_category").alias("listed_category"))
    repaired = (judged.where("survives").join(spellings, F.col("city") == F.col("raw_city"), "left")
                .join(listed, "churn_reason", "left")
                .withColumns({"city": F.col("spelling"), "churn_category": F.coalesce("listed_category", "churn_category")}))
    return spark.read.parquet(write_table(repaired.select(*SUBSCRIBER_COLUMNS), f"{out}/clean"))


def _judged(rows: DataFrame, out: str) -> DataFrame:
    """``rows`` and whether each ``survives``.

    Rows are dealt once by customer and ranked.  Customers with too many rows for one task are found first. Their
    rows are numbered in ``out/busy``, so that exact copies can be told apart, and the best is found by an aggregate.
    """
    order = ["tenure_in_months", "total_revenue"]
    order += [c for c in SUBSCRIBER_COLUMNS if c not in ("customer_id", *order)]
    keyless = rows.where(F.col("customer_id").isNull()).withColumn("survives", F.lit(False))
    known = rows.where(F.col("customer_id").isNotNull())
    busy = known.groupBy("customer_id").count().where(F.col("count") > ROWS_PER_CUSTOMER).select("customer_id")
    # Few enough to broadcast: each has that many rows.
    busy = F.broadcast(rows.sparkSession.read.parquet(write_table(busy, f"{out}/busy_customers")))

    best_first = Window.partitionBy("customer_id").orderBy(*[F.desc_nulls_last(c) for c in order])
    usual = spread(known.join(busy, "customer_id", "left_anti"), "customer_id")
    judged = keyless.unionByName(usual.withColumn("survives", F.row_number().over(best_first) == 1))
    if busy.isEmpty():
        return judged
    numbered = known.join(busy, "customer_id", "left_semi").withColumn("row_number", F.monotonically_increasing_id())
    numbered = rows.sparkSession.read.parquet(write_table(numbered, f"{out}/busy"))
    best = numbered.groupBy("customer_id").agg(F.max(F.struct(*order, "row_number")).alias("best")).select("best.row_number", F.lit(True).alias("found"))
    return judged.unionByName(numbered.join(F.broadcast(best), "row_number", "left")
                              .select(*SUBSCRIBER_COLUMNS, F.coalesce("found", F.lit(False)).alias("survives")))
