"""Adding deliveries to a clustered table."""

from pyspark.sql import functions as F

from bankflow.schemas import FILE_COL
from bankflow.sources.clustered import ClusteredTable


def test_additions_leave_other_files_in_place(spark, tmp_path):
    # Made-up rows: 400 customers, one of whom has a third of all rows.
    rows = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, "c200").otherwise(F.format_string("c%03d", F.col("id") % 400)).alias("customer"),
        F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 50).cast("int")).alias("day"), "id",
        F.lit("f1").alias(FILE_COL))
    table = ClusteredTable(spark, str(tmp_path), rows.schema, ["customer", "day"], partitions=20)
    assert table.add_deliveries(rows) and not table.add_deliveries(rows)
    before = table.state()["parts"]
    new = spark.createDataFrame([("c007", "2025-03-01", 1, "f2"), ("c007", "2025-03-01", 1, "f2"), ("c390", None, 2, "f2"),
                                 ("d", "2025-03-01", 3, "f2"), (None, None, 4, "f2"), ("skip", None, 5, "f1")],
                                f"customer string, day string, id long, {FILE_COL} string").withColumn(
                                    "day", F.col("day").cast("date"))
    assert table.add_deliveries(new)
    after = table.state()["parts"]
    assert len(before) >= 15 and len(before.keys() - after.keys()) <= 2
    assert table.read().exceptAll(rows.unionByName(new.where("id < 5"))).count() == 0
    assert table.read().count() == 6005
    ranges = sorted(after.values())
    assert all(low >= high for (_, high), (low, _) in zip(ranges, ranges[1:]))


def test_empty_table_and_truncation(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, "f")], f"customer string, id int, {FILE_COL} string")
    table = ClusteredTable(spark, str(tmp_path), rows.schema, ["customer"])
    assert table.read().count() == 0 and not table.add_deliveries(rows.limit(0))
    assert table.add_deliveries(rows)
    table.truncate()
    assert table.read().count() == 0 and table.add_deliveries(rows) and table.read().count() == 1
