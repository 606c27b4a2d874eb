"""Changes between raw and staging tables: pending rows and net differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankflow.schemas import FILE_COL
from bankflow.sources.staged import StagedTable


# Copies of one row generated by a single task before the work is spread.
COPIES_PER_TASK = 100_000


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Each row of ``df`` repeated ``times`` times (a column of counts), that column dropped.

    Rows needing more than ``COPIES_PER_TASK`` copies are first split into
    chunks, and the chunks are spread across tasks before expansion, so a row
    repeated a very large number of times never lands its copies in one task.
    """
    n = F.col(times)
    small = df.where(n <= COPIES_PER_TASK)
    small = small.select(*df.columns, F.explode(F.array_repeat(F.lit(0), n.cast("int"))).alias("_copy"))
    large = df.where(n > COPIES_PER_TASK)
    chunks = large.select(*df.columns, F.explode(F.sequence(F.lit(0), ((n - 1) / COPIES_PER_TASK).cast("long")))
                          .alias("_chunk"))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    size = F.least(n - F.col("_chunk") * COPIES_PER_TASK, F.lit(COPIES_PER_TASK))
    large = spread.select(*df.columns, F.explode(F.array_repeat(F.lit(0), size.cast("int"))).alias("_copy"))
    return small.unionByName(large).drop("_copy", times)


def hot_keys(rows: DataFrame, key: str, share: float = 0.01) -> list:
    """Keys that hold more than ``share`` of all rows; there are at most ``1 / share`` of them."""
    least = share * rows.count()
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    return [row[key] for row in counts.where(F.col("count") > least).select(key).collect()]


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, hot: list, deal: Column) -> DataFrame:
    """Left join of many rows to one row for each key, which no key can slow down.

    Adaptive execution can't split a join whose other side was grouped by the
    key.  So the rows of ``hot`` keys are dealt by the number ``deal`` to as many
    parts as the session has shuffle partitions, and what is known of these
    keys is copied to each part.  ``deal`` must be the same if a lost task runs again.
    """
    if not hot:
        return rows.join(per_key, key, "left")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.col(key).isin(hot)
    dealt = rows.withColumn("_part", F.when(is_hot, F.pmod(deal, F.lit(parts))).otherwise(0))
    last = F.when(is_hot, F.lit(parts - 1)).otherwise(0).cast("long")
    copied = per_key.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return dealt.join(copied, [key, "_part"], "left").drop("_part")


def pending_changes(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Raw rows of files not yet promoted: their ``_file`` occurs in no staged row.

    Whole files are promoted together, so the staged side reduces to its
    distinct file names (one row per delivery) before the anti join.
    Looking does not consume anything.
    """
    promoted = staged.select(FILE_COL).distinct()
    return raw.join(promoted, FILE_COL, "left_anti").select(*raw.columns)


def table_changes(old: DataFrame, new: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Net row changes from ``old`` to ``new`` as INSERT and DELETE rows.

    Rows compare on ``columns`` with NULL equal to NULL.  A row occurring n
    times in new and m times in old yields n-m INSERT rows or m-n DELETE rows.
    ``is_update`` marks rows whose non-NULL key occurs among both INSERT and
    DELETE rows.  Both sides are counted per distinct row with partial
    aggregation, so repeated rows cross the shuffle as counts.
    """
    cols = list(columns)
    signed = (new.select(*cols, F.lit(1).alias("_d"))
              .unionByName(old.select(*cols, F.lit(-1).alias("_d"))))
    net = signed.groupBy(*cols).agg(F.sum("_d").alias("_net")).where(F.col("_net") != 0)
    per_key = (net.where(F.col(key).isNotNull()).groupBy(key)
               .agg((F.max("_net") > 0).alias("_ins"), (F.min("_net") < 0).alias("_del"))
               .select(key, (F.col("_ins") & F.col("_del")).alias("is_update")))
    hot = hot_keys(new.select(key).unionByName(old.select(key)), key)
    flagged = join_per_key(net, per_key, key, hot, F.xxhash64(*cols)).select(
        *cols,
        F.when(F.col("_net") > 0, F.lit("INSERT")).otherwise(F.lit("DELETE")).alias("action"),
        F.coalesce(F.col("is_update"), F.lit(False)).alias("is_update"),
        F.abs(F.col("_net")).alias("_times"))
    return repeat_rows(flagged, "_times")


def changes_since(table: StagedTable, version: int) -> DataFrame:
    """Net row changes of a staging table since one of its versions, as :func:`table_changes` reports them.

    Only folders that one version has and the other lacks are read, so what
    did not change costs nothing.
    """
    before, now = table.folders(version), table.folders()
    return table_changes(table.read_folders(before - now), table.read_folders(now - before), table.schema.names, table.key)
