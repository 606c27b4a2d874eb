"""One staging table through promotion, cleansing, truncation and refilling."""

import pytest
from pyspark.sql import functions as F

from bankflow.operators.changes import changes_since, hot_keys, join_per_key
from bankflow.operators.cleansing import cleanse_customers
from bankflow.operators.joins import join_changes_literal
from bankflow.operators.refresh import refresh
from bankflow.plans import REPORT_DATE, staging
from bankflow.schemas import staged_schema
from bankflow.sources.staged import StagedTable
from bankflow.sources.tables import read_table
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_refreshed_customers_match_sql(spark, scale, request):
    folder = request.getfixturevalue(scale)
    got = staging.refresh_staging_customers(spark, folder)
    assert got.schema == staged_schema("customers")
    assert_same_rows(got.drop("_promoted_at"), duck(folder), staging.REFRESHED_CUSTOMERS_SQL)
    kept = read_table(spark, folder, "staged_customers").select("customer_id", "_file", "_promoted_at")
    assert kept.exceptAll(got.select(*kept.columns)).count() == 0


def test_table_refills_after_truncation(spark, odd, tmp_path):
    raw = read_table(spark, odd, "raw_customers")
    table = staging.customer_staging(spark, odd, str(tmp_path))

    def run():
        return refresh(table, raw, lambda rows: cleanse_customers(rows, REPORT_DATE))

    assert run()
    before, reader = table.state(), table.read()
    rows = reader.count()
    assert not run() and table.state() == before
    table.truncate()
    assert table.read().count() == 0 and table.read().schema == staged_schema("customers")
    assert reader.count() == rows  # a reader keeps what it began with
    assert run() and not run()
    assert table.read().count() == raw.count()
    assert table.files().exceptAll(raw.select("_file").distinct()).count() == 0


def test_new_rows_leave_clean_buckets_in_place(spark, odd, tmp_path):
    raw = read_table(spark, odd, "raw_customers")
    files = sorted(row["_file"] for row in raw.select("_file").distinct().collect())
    table = StagedTable(spark, str(tmp_path), staged_schema("customers"), "customer_id", buckets=4)
    refresh(table, raw.where(raw["_file"] != files[-1]), cleanse_customers)
    before = table.state()["parts"]
    refresh(table, raw, cleanse_customers)
    after = table.state()["parts"]
    assert all(after[bucket][:len(folders)] == folders for bucket, folders in before.items())
    assert table.read().count() == raw.count()


def test_two_writers_do_not_overwrite_each_other(spark, odd, tmp_path):
    table = staging.customer_staging(spark, odd, str(tmp_path))
    state = table.state()
    with pytest.raises(OSError):
        table._record(state)
    assert table.state() == state


def test_changes_between_versions_read_changed_buckets_only(spark, tmp_path):
    rows = [(f"c{i}", "A", "B", None, "F", "e", "1", "x", "y", "z", "job", "Low", None, "f1", None) for i in range(200)]
    start = spark.createDataFrame(rows, staged_schema("customers"))
    table = StagedTable(spark, str(tmp_path), start.schema, "customer_id", buckets=16)
    table.change(start)
    bucket = start.where("customer_id = 'c7'").select(table.bucket()).first()[0]
    moved = table.read([bucket]).withColumn("city", F.when(F.col("customer_id") == "c7", "new").otherwise(F.col("city")))
    table.change(moved, replaced=[bucket])
    changes = changes_since(table, 1)
    assert sorted((r["customer_id"], r["city"], r["action"], r["is_update"]) for r in changes.collect()) == [
        ("c7", "new", "INSERT", True), ("c7", "y", "DELETE", True)]
    assert {part.split("_bucket=")[1].split("/")[0] for part in changes.inputFiles()} == {str(bucket)}
    assert changes_since(table, 2).count() == 0


def test_a_hot_key_is_joined_by_several_tasks(spark):
    # Made-up rows: one key holds half of them, and many are equal.
    rows = spark.range(40_000).select(F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("key"))
    pending = spark.createDataFrame([("hot",), ("hot",), ("1",), (None,)], "key string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        per_key = pending.where("key is not null").groupBy("key").count()
        assert hot_keys(rows, "key") == ["hot"]
        joined = join_per_key(rows, per_key, "key", ["hot"], F.monotonically_increasing_id()).withColumn(
            "task", F.spark_partition_id())
        tasks = joined.where("key = 'hot'").groupBy("task").count().collect()
        assert len(tasks) > 3 and max(row["count"] for row in tasks) < 10_000
        assert joined.count() == 40_000 and joined.where("key = 'hot' and count = 2").count() == 20_000
        assert join_changes_literal(rows, pending, "key").count() == 60_000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
