"""Repaired staging tables, linked customers and segments, on rows made up for the tests and on the given tables."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bankflow.operators.components import linked_groups
from bankflow.operators.repair import repaired
from bankflow.operators.segments import assign_segments, segment_centres
from bankflow.operators.versions import split_by_hash
from bankflow.plans.groups import CREDIT_BEHAVIOUR, customer_segments
from bankflow.plans.quality import repair_staging
from bankflow.schemas import FEED_SCHEMAS, columns
from tests.compare import duck
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repaired_files_hold_their_raw_rows(spark, scale):
    folder = os.path.join(data_root(), scale)
    con, want, old = duck(folder), Counter(), Counter()
    for feed, schema in FEED_SCHEMAS.items():
        key = columns(schema)[0]
        want.update(con.execute(f"""
            SELECT '{feed}', {key}, _file FROM raw_{feed} WHERE _file IN (SELECT _file FROM staged_{feed})
            UNION ALL SELECT '{feed}', {key}, _file FROM staged_{feed} WHERE _file NOT IN (SELECT _file FROM raw_{feed})""").fetchall())
        old.update(con.execute(f"SELECT '{feed}', {key}, _file, _promoted_at FROM staged_{feed}").fetchall())
    got = [tuple(r) for r in repair_staging(spark, folder).collect()]
    assert Counter(r[:3] for r in got) == want
    restored = Counter(got) - old
    assert len({r[3] for r in restored}) <= len(FEED_SCHEMAS)


def test_repair_keeps_rows_that_agree_out_of_the_shuffle(spark):
    raw = spark.range(2000).selectExpr("'f' AS _file", "id")
    staged = raw.where("id != 7").withColumn("_promoted_at", F.lit("2025-01-01").cast("timestamp_ntz"))
    fixed = repaired(raw, staged, ["id"])
    assert fixed.count() == fixed.select("id").distinct().count() == 2000
    assert fixed.where("_promoted_at != timestamp_ntz'2025-01-01'").select("id").collect() == [(7,)]
    compared, _ = split_by_hash(raw, F.xxhash64("_file", "id"), raw.where("id = 7").select(F.xxhash64("_file", "id").alias("_hash")))
    assert 1 <= compared.count() < 10
    assert fixed._jdf.queryExecution().analyzed().toString().count("_bits") > 0


def test_repair_drops_the_latest_copies_and_changes_nothing_twice(spark):
    raw = spark.createDataFrame(
        [("f1", "a", "Ann ", 1.0), ("f1", "a", "Ann ", 1.0), ("f1", "b", None, None), ("f1", "c", "Cy", 3.0), ("f3", "p", "P", 0.0)],
        "_file string, id string, name string, x double")
    staged = spark.createDataFrame(
        [("f1", "a", "Ann", 1.0, d) for d in (1, 2, 3)] + [("f1", "b", None, None, 1), ("f1", "c", "Cy", 4.0, 1), ("f2", "o", "O", 9.0, 1)],
        "_file string, id string, name string, x double, d int").selectExpr(
        "_file", "id", "name", "x", "timestamp_ntz'2025-01-01' + make_dt_interval(d) AS _promoted_at")
    once = repaired(raw, staged, ["id", "x"])
    rows = sorted((r._file, r.id, r.name, r.x, r._promoted_at.day if r._promoted_at.year == 2025 and r._promoted_at.month == 1 else "now")
                  for r in once.collect())
    assert Counter(rows) == Counter([("f1", "a", "Ann", 1.0, 2), ("f1", "a", "Ann", 1.0, 3), ("f1", "b", None, None, 2),
                                     ("f1", "c", "Cy", 3.0, "now"), ("f2", "o", "O", 9.0, 2)])
    fixed = spark.createDataFrame(once.collect(), once.schema)
    assert Counter(repaired(raw, fixed, ["id", "x"]).collect()) == Counter(fixed.collect())


def test_links_carry_on_along_chains(spark):
    chain = [(f"c{i:02}", f"{i}") for i in range(20)] + [(f"c{i + 1:02}", f"{i}") for i in range(19)]
    rows = spark.createDataFrame(chain + [("z", None), ("y", None), ("y", None), (None, "3")], "id string, mail string")
    got = {r.id: (r.group_id, r.group_size) for r in linked_groups(rows, "id", [rows["mail"]]).collect()}
    assert got == {f"c{i:02}": ("c00", 20) for i in range(20)} | {"z": ("z", 1), "y": ("y", 1)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customers_lie_nearest_their_own_segment(spark, scale):
    got = customer_segments(spark, os.path.join(data_root(), scale)).collect()
    usable = [r for r in got if all(r[c] is not None and np.isfinite(r[c]) for c in CREDIT_BEHAVIOUR)]
    assert all((r.segment is not None) == (r in usable) for r in got[:200])
    x = np.array([[float(r[c]) for c in CREDIT_BEHAVIOUR] for r in usable])
    own = np.array([r.segment for r in usable])
    assert set(own) == {1, 2, 3, 4, 5}
    x = (x - x.mean(0)) / x.std(0)
    centres = np.array([x[own == s].mean(0) for s in range(1, 6)])
    nearest = ((x[:, None] - centres) ** 2).sum(2).argmin(1) + 1
    assert (nearest != own).mean() <= 0.01


@pytest.mark.parametrize("points", [[], [(1.0, 2.0)] * 3, [(float(i), 0.0) for i in range(5)] * 2 + [(float("nan"), 1.0)],
                                    [(float(i % 6), 0.0) for i in range(30)]])
def test_segments_of_few_combinations(spark, points):
    rows = spark.createDataFrame(points, "a double, b double")
    got = assign_segments(rows, ["a", "b"], segment_centres(rows, ["a", "b"], 5)).collect()
    assert len(got) == len(points)
    distinct = {p for p in points if p[0] == p[0]}
    assert len({r.segment for r in got if r.segment is not None}) == min(5, len(distinct))
