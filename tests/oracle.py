"""Compare a Spark report with the SQL statement kept beside it, run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

from churnlens.plans.statements import statement

TABLES = ("subscribers", "subscriber_changes", "churn_reasons")


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and value == 0.0:
        return 0.0
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def sql_rows(folder: str, name: str, views: dict | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    for table, frame in (views or {}).items():
        con.register(table, frame)
    cur = con.execute(statement(name))
    columns = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in row) for row in cur.fetchall()]
    return columns, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same(df, folder: str, name: str, order_keys: tuple[str, ...] = ()):
    """Same columns and the same multiset of rows; with ``order_keys``, also
    the same sequence of those key values (ties beyond them may differ)."""
    s_cols, s_rows = spark_rows(df)
    o_cols, o_rows = sql_rows(folder, name)
    assert s_cols == o_cols, (s_cols, o_cols)
    if order_keys:
        idx = [s_cols.index(k) for k in order_keys]
        assert [tuple(r[i] for i in idx) for r in s_rows] == \
            [tuple(r[i] for i in idx) for r in o_rows], f"{name}: order differs"
    if True:
        missing = Counter(o_rows) - Counter(s_rows)
        extra = Counter(s_rows) - Counter(o_rows)
        assert not missing and not extra, (
            f"{name}: {len(s_rows)} vs {len(o_rows)} rows; "
            f"missing {list(missing.items())[:5]}, extra {list(extra.items())[:5]}")
