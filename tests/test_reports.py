"""Reports checked against brute-force Python over the given tables."""

import os
from collections import Counter

import duckdb
import pytest

from bankflow.plans import customers, scoring, staging
from tests.compare import norm
from tests.conftest import data_root

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "date_of_birth", "gender", "email", "phone_number",
                    "address", "city", "country", "occupation", "income_bracket", "customer_since"]


def _rows(folder, table, cols="*"):
    con = duckdb.connect()
    return con.execute(f"SELECT {cols} FROM read_parquet('{folder}/{table}.parquet')").fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_table_changes(spark, scale):
    folder = os.path.join(data_root(), scale)
    cols = ", ".join(CUSTOMER_COLUMNS)
    old, new = Counter(_rows(folder, "staged_customers", cols)), Counter(_rows(folder, "raw_customers", cols))
    expected = Counter()
    for row in set(old) | set(new):
        d = new[row] - old[row]
        if d:
            expected[(row, "INSERT" if d > 0 else "DELETE")] += abs(d)
    ins = {r[0] for (r, a) in expected if a == "INSERT" and r[0] is not None}
    dels = {r[0] for (r, a) in expected if a == "DELETE" and r[0] is not None}
    want = Counter({tuple(norm(x) for x in r) + (a, r[0] in ins and r[0] in dels): n for (r, a), n in expected.items()})
    got = Counter(tuple(norm(x) for x in r) for r in staging.customer_table_changes(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_watchlist_screening(spark, scale):
    import re

    folder = os.path.join(data_root(), scale)

    def key(s):
        return None if s is None else re.sub(r"\s+", " ", s.lower()).strip()

    names = {}
    for cid, first, last in _rows(folder, "raw_customers", "customer_id, first_name, last_name"):
        if first is not None and last is not None:
            names.setdefault(key(first + " " + last), set()).add(cid)
    want = {}
    for eid, name, risk in _rows(folder, "raw_watchlists", "entity_id, entity_name, risk_category"):
        for cid in names.get(key(name), ()) if name is not None else ():
            prev = want.get((cid, eid), None)
            want[(cid, eid)] = risk if prev is None else (max(prev, risk) if risk is not None else prev)
    got = {(r.customer_id, r.entity_id): r.risk_category
           for r in customers.watchlist_name_screening(spark, folder).collect()}
    assert got == want
    assert len(want) > 0


def test_profile_accuracy(spark, sf001):
    exact = {}
    con = duckdb.connect()
    path = f"{sf001}/raw_transactions.parquet"
    cols = [r[0] for r in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall()]
    for c in cols:
        nulls, distinct = con.execute(f"SELECT count(*) - count({c}), count(DISTINCT {c}) FROM '{path}'").fetchone()
        exact[c] = (nulls, distinct)
    got = {r.column_name: (r.null_count, r.distinct_estimate)
           for r in scoring.approx_transaction_profile(spark, sf001).collect()}
    assert set(got) == set(cols)
    for c, (nulls, distinct) in exact.items():
        assert got[c][0] == nulls
        if distinct < 100:
            assert got[c][1] == distinct
        else:
            assert abs(got[c][1] - distinct) <= 0.05 * distinct


def test_inject_missing_ignores_partitioning(spark, sf001):
    from bankflow.operators.cleansing import inject_missing

    df = customers.inject_missing_values(spark, sf001, rate=0.1, seed=3)
    src = spark.read.parquet(f"{sf001}/raw_customers.parquet")
    again = inject_missing(src.repartition(5), ["first_name", "date_of_birth"], 0.1, 3)
    assert df.exceptAll(again).count() == 0 and again.exceptAll(df).count() == 0
    kept = df.drop("first_name", "date_of_birth").exceptAll(src.drop("first_name", "date_of_birth"))
    assert kept.count() == 0


def test_inject_missing_shares(spark):
    from bankflow.operators.cleansing import inject_missing

    df = spark.range(40000).selectExpr("cast(id as string) AS first_name", "date_add(DATE'2000-01-01', cast(id % 9000 as int)) AS date_of_birth", "id")
    out = inject_missing(df, ["first_name", "date_of_birth"], 0.1, 11)
    r = out.selectExpr("avg(cast(first_name IS NULL AS int)) f", "avg(cast(date_of_birth IS NULL AS int)) d",
                       "avg(cast(first_name IS NULL AND date_of_birth IS NULL AS int)) b").collect()[0]
    assert abs(r.f - 0.1) <= 0.01 and abs(r.d - 0.1) <= 0.01 and abs(r.b - 0.01) <= 0.005
