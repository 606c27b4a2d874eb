"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["raw_transactions", "raw_customers", "raw_accounts", "raw_credits", "raw_watchlists",
          "staged_transactions", "staged_customers", "staged_accounts", "staged_credits", "staged_watchlists",
          "role_mapping", "country_ref", "feed_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    expected_rel = con.execute(sql)
    expected_cols = [d[0] for d in expected_rel.description]
    expected = expected_rel.fetchall()
    assert df.columns == expected_cols, (df.columns, expected_cols)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(norm(x) for x in r) for r in got] == [tuple(norm(x) for x in r) for r in expected]
    g, e = bag(got), bag(expected)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
