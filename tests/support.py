"""Helpers for comparing Spark results with DuckDB or with Python brute force."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

TABLES = ["pos_lines", "pos_reexports", "txn_changes", "retail_txn", "wh_customer", "wh_product", "wh_date", "wh_fact"]


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canonical(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return ("d", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int,)):
        return ("d", str(decimal.Decimal(value).normalize()) if value != 0 else "0")
    if isinstance(value, float):
        return ("f", round(value, 6))
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, datetime.date):
        return ("t", value.isoformat())
    return ("s", str(value))


def row_multiset(rows) -> Counter:
    return Counter(tuple(canonical(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, duck_con, sql: str):
    expected = duck_con.execute(sql).fetchall()
    expected_cols = [d[0] for d in duck_con.description]
    actual = spark_rows(spark_df)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in expected_cols]
    a, e = row_multiset(actual), row_multiset(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
