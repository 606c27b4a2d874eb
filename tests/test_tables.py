"""Table store snapshots, clustered layout and the CSV round trip."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from bankflow.sources.layout import write_clustered
from bankflow.sources.tables import TableStore, read_table


def test_snapshot_publish_append_truncate(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    store.publish(df, "staging", "t")
    old_location = store.location("staging", "t")
    store.append_rows(spark.createDataFrame([(3, "c")], "x bigint, y string"), "staging", "t", ["v", "k"])
    assert sorted(tuple(r) for r in store.read("staging", "t").collect()) == [("a", 1), ("b", 2), ("c", 3)]
    store.insert_values("staging", "t", [("d", 4)])
    assert store.read("staging", "t").count() == 4
    emptied = store.truncate_table("staging", "t")
    assert emptied.count() == 0 and emptied.schema == df.schema
    assert store.location("staging", "t") != old_location
    assert spark.read.parquet(old_location).count() == 4
    store.append_rows(df, "staging", "t")
    assert store.read("staging", "t").count() == 2


def _ranges(path, column):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "*.parquet"))):
        meta = pq.ParquetFile(f).metadata
        idx = meta.schema.names.index(column)
        stats = [meta.row_group(i).column(idx).statistics for i in range(meta.num_row_groups)]
        stats = [s for s in stats if s is not None and s.has_min_max]
        if stats:
            out.append((min(s.min for s in stats), max(s.max for s in stats)))
    return out


def test_clustered_files_hold_disjoint_ranges(spark, sf001, tmp_path):
    tx = read_table(spark, sf001, "raw_transactions")
    path = str(tmp_path / "clustered")
    write_clustered(tx, path, ["customer_id", "to_date(transaction_date)"], num_partitions=8)
    ranges = sorted(_ranges(path, "customer_id"))
    assert len(ranges) >= 4
    overlaps = sum(1 for a, b in zip(ranges, ranges[1:]) if b[0] < a[1])
    assert overlaps == 0
    back = spark.read.parquet(path)
    assert back.exceptAll(tx).count() == 0 and tx.exceptAll(back).count() == 0


def test_materialize_permanent_and_temporary(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    df = spark.createDataFrame([("a", 1)], "k string, v bigint")
    assert store.materialize(df, "analytics", "kept").collect() == df.collect()
    temp = store.materialize(df, "analytics", "scratch", temporary=True)
    assert spark.catalog.tableExists("analytics_scratch") and temp.collect() == df.collect()


def test_registered_data_is_never_written(spark, tmp_path):
    given = str(tmp_path / "given.parquet")
    spark.createDataFrame([("a", 1)], "k string, v bigint").write.parquet(given)
    before = sorted(os.listdir(given))
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.register(given, "staging", "t").count() == 1
    store.append_rows(spark.createDataFrame([("b", 2)], "k string, v bigint"), "staging", "t")
    assert sorted(tuple(r) for r in store.read("staging", "t").collect()) == [("a", 1), ("b", 2)]
    assert store.truncate_table("staging", "t").count() == 0
    assert sorted(os.listdir(given)) == before
    assert spark.read.parquet(given).count() == 1
