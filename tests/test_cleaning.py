"""The cleaned snapshot and the rows set aside together hold every input row once."""

from __future__ import annotations

from collections import Counter

from churnlens.plans.audit import cleaning
from churnlens.plans.audit.cleaning import cleaned_subscribers
from churnlens.schema import SUBSCRIBER_COLUMNS
from churnlens.sources import read_reasons, read_subscribers, table_path
from churnlens.sources.sinks import write_table
from tests.conftest import data_folder


def test_rows_that_do_not_survive_are_set_aside(spark, scratch):
    folder = data_folder("odd")
    subscribers = read_subscribers(spark, table_path(folder, "subscribers"))
    clean = cleaned_subscribers(subscribers, read_reasons(spark, table_path(folder, "churn_reasons")), scratch)
    before, aside = (Counter(map(tuple, df.select(*SUBSCRIBER_COLUMNS).collect()))
                     for df in (subscribers, spark.read.parquet(f"{scratch}/set_aside")))
    assert not aside - before
    survivors = before - aside
    repaired = [SUBSCRIBER_COLUMNS.index(c) for c in ("city", "churn_category")]

    def unrepaired(rows):
        return Counter(tuple(v for i, v in enumerate(row) if i not in repaired) for row in rows)

    assert unrepaired(survivors.elements()) == unrepaired(map(tuple, clean.collect()))
    assert clean.select("customer_id").distinct().count() == clean.count()


def test_customers_with_many_rows_are_judged_alike(spark, scratch, monkeypatch):
    folder = data_folder("odd")
    subscribers, reasons = (read(spark, table_path(folder, name)) for read, name in ((read_subscribers, "subscribers"), (read_reasons, "churn_reasons")))
    found = []
    for rows in (cleaning.ROWS_PER_CUSTOMER, 1):
        monkeypatch.setattr(cleaning, "ROWS_PER_CUSTOMER", rows)
        clean = cleaned_subscribers(subscribers, reasons, f"{scratch}/{rows}")
        aside = spark.read.parquet(f"{scratch}/{rows}/set_aside")
        found.append([Counter(map(tuple, df.collect())) for df in (clean, aside)])
    assert found[0] == found[1] and spark.read.parquet(f"{scratch}/1/busy").count() > 1


def test_rows_are_dealt_once_by_customer_and_never_by_city(spark, scratch, monkeypatch):
    folder = data_folder("sf0.001")
    written = {}

    def write(df, location, **options):
        written[location.rsplit("/", 1)[1]] = df._jdf.queryExecution().executedPlan().toString()
        return write_table(df, location, **options)
    monkeypatch.setattr(cleaning, "write_table", write)
    cleaned_subscribers(read_subscribers(spark, table_path(folder, "subscribers")), read_reasons(spark, table_path(folder, "churn_reasons")), scratch)
    assert written["judged"].count("Exchange hashpartitioning") == 1
    assert "hashpartitioning" not in written["clean"] + written["set_aside"]
