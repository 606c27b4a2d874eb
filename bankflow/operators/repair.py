"""Repair of staging tables after faulty promotions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankflow.operators.changes import repeat_rows
from bankflow.operators.versions import split_by_hash
from bankflow.schemas import FILE_COL, PROMOTED_AT


def repaired(raw: DataFrame, staged: DataFrame, compared: Sequence[str]) -> DataFrame:
    """The staging table with each row as often as the raw table holds it, for all files that both hold.

    Rows are equal if ``_file`` and the columns ``compared`` are (NULL equal to
    NULL).  Surplus rows go, the latest promoted first; lost rows come back from
    the raw table with the time of this run.  Files found only in staging stay
    as they are, and those found only in the raw table stay pending.

    Rows are first counted by hash.  Those that both tables hold equally often
    stay as they are, and only the others are compared whole.  Exact copies are
    counted before the shuffle, so a row promoted very often weighs no more than others.
    """
    columns = staged.columns
    both = raw.select(FILE_COL).distinct().join(staged.select(FILE_COL).distinct(), FILE_COL)
    hashed = F.xxhash64(FILE_COL, *compared)
    uneven = (staged.select(hashed.alias("_hash"), F.lit(1).alias("_n")).unionByName(raw.select(hashed.alias("_hash"), F.lit(-1).alias("_n")))
              .groupBy("_hash").agg(F.sum("_n").alias("_n")).where("_n != 0"))
    staged, right = split_by_hash(staged, hashed, uneven)
    raw, _ = split_by_hash(raw, hashed, uneven)
    now = F.current_timestamp().cast("timestamp_ntz")
    sides = (staged.withColumn("_in_raw", F.lit(False))
             .unionByName(raw.withColumn(PROMOTED_AT, F.lit(None).cast("timestamp_ntz")).select(*columns, F.lit(True).alias("_in_raw"))))
    counted = sides.join(both, FILE_COL, "left_semi").groupBy(*columns, "_in_raw").agg(F.count("*").alias("_n"))
    same = Window.partitionBy(FILE_COL, *compared)
    # Staged rows come first, the earliest promoted before others; raw rows fill what is left.
    rest = [c for c in columns if c not in (FILE_COL, PROMOTED_AT, *compared)]
    before = same.orderBy("_in_raw", PROMOTED_AT, *rest).rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.coalesce(F.sum(F.when(F.col("_in_raw"), F.col("_n"))).over(same), F.lit(0))
    placed = F.coalesce(F.sum("_n").over(before), F.lit(0))
    kept = (counted.withColumn("_times", F.greatest(F.least("_n", wanted - placed), F.lit(0))).where("_times > 0")
            .withColumn(PROMOTED_AT, F.when(F.col("_in_raw"), now).otherwise(F.col(PROMOTED_AT))))
    return (repeat_rows(kept.select(*columns, "_times"), "_times")
            .unionByName(staged.join(both, FILE_COL, "left_anti").select(*columns)).unionByName(right))
