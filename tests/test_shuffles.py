"""What jobs over large tables send across the network: small keys and counts, not whole tables or all pairs."""

import datetime as dt
import re

import numpy as np

from bankflow.llm import jaccard_join
from bankflow.operators import fraud_model, risk, screening, versions
from bankflow.plans import promotions
from bankflow.schemas import FEED_SCHEMAS, columns, raw_schema
from bankflow.streaming import upserts


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def people(spark, rows):
    """Made-up customers: id, first and last name, day of loading."""
    schema = raw_schema("customers")
    blank = dict.fromkeys(schema.names)
    return spark.createDataFrame([tuple((blank | {"customer_id": key, "first_name": first, "last_name": last, "_file": "f",
                                                  "_loaded_at": dt.datetime(2025, 1, day)}).values())
                                  for key, first, last, day in rows], schema)


def entities(spark, rows):
    return spark.createDataFrame(rows, "entity_id string, entity_name string, risk_category string")


def test_only_pairs_with_several_names_are_grouped(spark):
    customers = people(spark, [("c1", "Ann", "Lee", 1), ("c1", "Ann", "Ray", 2), ("c2", "Ann", "Lee", 1), ("c3", "Bo", "Z", 1)])
    found = screening.watchlist_name_screening(customers, entities(spark, [
        ("e1", "ann lee", "Low"), ("e1", "Ann  Ray", "Medium"), ("e2", "ANN LEE", None), ("e3", "Cy", "High")]))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("c1", "e1", "Medium"), ("c1", "e2", None), ("c2", "e1", "Low"), ("c2", "e2", None)], key=str)
    assert plan(found).startswith("Union")


def test_entities_are_counted_before_they_meet_customers(spark):
    tx = spark.createDataFrame([("c1", 5.0, True, None), ("c2", None, None, None)],
                               "customer_id string, amount double, is_flagged boolean, transaction_date timestamp_ntz")
    customers = people(spark, [("c1", "Ann", "Lee", 1), ("c2", "Bo", "Z", 1)])
    found = risk.customer_risk_profile(tx, customers, entities(spark, [("e1", "ann lee", "Low"), ("e1", "Ann Lee", "High"),
                                                                      ("e2", "ANN LEE", None)]))
    assert {r["customer_id"]: r["watchlist_hits"] for r in found.collect()} == {"c1": 2, "c2": 0}
    assert "count(distinct" not in found._jdf.queryExecution().analyzed().toString().lower()


def test_pending_rows_are_compared_by_hashes(spark, tmp_path):
    # Made-up rows of all feeds, of which each has one column set besides its id.
    for feed, schema in FEED_SCHEMAS.items():
        names, number = columns(schema), next((f.name for f in schema.fields if f.dataType.typeName() == "double"), None)

        def row(key, value, file):
            values = dict.fromkeys(names) | {names[0]: key} | ({number: value} if number else {})
            return (*values.values(), file, dt.datetime(2025, 1, 1))

        raw = spark.createDataFrame([row("a", float("nan"), "new"), row("b", -0.0, "new"), row("c", 1.0, "new"), row("d", None, "new"),
                                     row("x", 1.0, "old")], raw_schema(feed))
        staged = spark.createDataFrame([row("a", float("nan"), "old"), row("b", 0.0, "old"), row("c", None, "old"), row("c", 2.0, "old")],
                                       raw_schema(feed)).withColumnRenamed("_loaded_at", "_promoted_at")
        raw.write.parquet(f"{tmp_path}/raw_{feed}.parquet")
        staged.write.parquet(f"{tmp_path}/staged_{feed}.parquet")
    found = promotions.pending_feed_changes(spark, str(tmp_path))
    got = {r["record_id"]: r["change"] for r in found.where("feed = 'transactions'").collect()}
    assert got == {"a": "UNCHANGED", "b": "UNCHANGED", "c": "CHANGED", "d": "NEW"}
    assert not re.search(r"hashpartitioning\([^)]*merchant_name", found._jdf.queryExecution().executedPlan().toString())


def test_training_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(fraud_model, "ROWS_PER_TASK", 100)
    assert fraud_model.dealt(spark.range(0, 1000, 1, 1)).rdd.getNumPartitions() == 10
    assert fraud_model.dealt(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == 1


def test_sketches_tell_large_sets_apart():
    draw = np.random.default_rng(1)
    sets = draw.integers(0, 1 << 63, 6000).astype(np.uint64)
    one, near, far = (jaccard_join.sketch(part).tobytes() for part in (sets[:3000], sets[200:3300], sets[1500:4500]))
    assert jaccard_join.close_sketches(one, near, 500)
    assert not jaccard_join.close_sketches(one, far, 6000 * 20 // 180)
    small = jaccard_join.sketch(sets[:2000]).tobytes()  # has half the bits
    assert jaccard_join.close_sketches(one, small, 1000) and not jaccard_join.close_sketches(one, small, 300)


def test_short_sketches_tell_apart_sets_just_below_the_limit(spark):
    draw = np.random.default_rng(2)

    def short(shingles):
        return jaccard_join.folded(jaccard_join.sketch(shingles), jaccard_join.SHORT_SKETCH).view(np.int64).tolist()

    def pairs(shared):
        """Fifty pairs of made-up sets of 400 shingles, of which ``shared`` are in both."""
        for _ in range(50):
            both = draw.integers(0, 1 << 63, 800 - shared).astype(np.uint64)
            yield 400, 400, short(both[:400]), short(both[-400:])

    def kept(shared):
        found = spark.createDataFrame(list(pairs(shared)), "left_size long, right_size long, left_sketch array<long>, right_sketch array<long>")
        return found.where(jaccard_join.may_be_similar(80)).count()

    assert kept(356) == 50  # 80.2 % of the union
    assert kept(330) == 0  # 70.2 %


def test_only_rows_of_repeated_keys_are_grouped(spark):
    rows = people(spark, [("a", "Old", "Lee", 1), ("a", "New", "Lee", 2), ("a", "New", "Lee", 2), ("b", "Bo", "Z", 1),
                          (None, "No", "Id", 1), (None, "No", "Id", 1)])
    found = versions.latest_rows(rows, "customer_id")
    assert sorted([(r["customer_id"], r["first_name"]) for r in found.collect()], key=str) == sorted(
        [("a", "New"), ("b", "Bo"), (None, "No"), (None, "No")], key=str)
    assert plan(found).startswith("Union")


def test_a_table_of_versions_is_rewritten_less_often_as_it_grows():
    assert [batch for batch in range(100) if upserts.compaction_due(batch, 10)] == [9, 19, 39, 79]
    assert not any(upserts.compaction_due(batch, 0) for batch in range(100))
