"""Transactions in the light of their time."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from bankflow.operators.history import known_at, past_activity
from bankflow.plans.activity import TRANSACTION_FRAUD_FEATURES_SQL, transaction_fraud_features
from tests.compare import duck
from tests.conftest import data_root


def _same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, (int, float))
                      and (math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) or (math.isnan(a) and math.isnan(b))))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fraud_features_match_sql(spark, scale):
    folder = os.path.join(data_root(), scale)
    want = {row[0]: row for row in duck(folder).execute(TRANSACTION_FRAUD_FEATURES_SQL).fetchall()}
    got = transaction_fraud_features(spark, folder).collect()
    assert len(got) == len(want)
    wrong = [(tuple(row), want[row[0]]) for row in got if not all(map(_same, row, want[row[0]]))]
    assert not wrong, wrong[:5]


def test_past_covers_24_hours_and_only_earlier_rows(spark):
    day = dt.datetime(2025, 3, 30)
    hours = [("a", 1, 5.0), ("a", 25, 7.0), ("a", 25, None), ("a", 49, 1.0), ("b", 25, 3.0), (None, 25, 9.0), ("a", None, 2.0)]
    rows = spark.createDataFrame([(k, h if h is None else day + dt.timedelta(hours=h), x) for k, h, x in hours],
                                 "k string, t timestamp_ntz, x double")
    got = {(r.k, r.t, r.x): (r.count_24h, r.amount_24h, r.seconds_since_last, r.usual_amount)
           for r in past_activity(rows, "k", "t", "x").collect()}
    at = lambda h: day + dt.timedelta(hours=h)
    assert got == {
        ("a", at(1), 5.0): (0, 0.0, None, None),
        ("a", at(25), 7.0): (1, 5.0, 86400.0, 5.0),
        ("a", at(25), None): (1, 5.0, 86400.0, 5.0),
        ("a", at(49), 1.0): (2, 7.0, 86400.0, 6.0),
        ("b", at(25), 3.0): (0, 0.0, None, None),
        (None, at(25), 9.0): (0, 0.0, None, None),
        ("a", None, 2.0): (0, 0.0, None, None),
    }


def test_a_later_version_leaves_earlier_rows_alone(spark):
    day = dt.datetime(2025, 1, 1)
    rows = spark.createDataFrame([("a", day + dt.timedelta(days=d)) for d in (0, 1, 1, 5, 40)] + [(None, day), ("b", day), ("a", None)],
                                 "k string, t timestamp_ntz")
    versions = spark.createDataFrame([("a", day + dt.timedelta(days=d), v) for d, v in ((1, "x"), (1, "w"), (6, None), (50, "z"))],
                                     "k string, s timestamp_ntz, v string")
    got = sorted((r.k or "", r.t or dt.datetime.max, r.version and r.version.v, r.version and (r.version.s - day).days)
                 for r in known_at(rows, versions, "k", "t", "s", ["v"]).collect())
    assert [(k, v, s) for k, _, v, s in got] == [
        ("", None, None), ("a", None, None), ("a", "x", 1), ("a", "x", 1), ("a", "x", 1), ("a", None, 6), ("a", None, None), ("b", None, None)]


def test_a_busy_customer_is_shared_by_several_tasks(spark):
    """With all rows on one customer, no task of the last stage gets more than a few of its days."""
    rows = spark.range(4000).select(F.lit("a").alias("k"), (F.col("id") % 50).cast("double").alias("x"),
                                    F.expr("timestamp_ntz'2025-01-01' + make_dt_interval(id % 40)").alias("t"))
    spread = past_activity(rows, "k", "t", "x").groupBy(F.spark_partition_id()).count().collect()
    assert len(spread) > 1 and max(r["count"] for r in spread) < 2500
