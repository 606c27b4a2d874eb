"""Bringing a staging table up to date, and merging deliveries into it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.operators import merge, versions
from bankflow.schemas import FILE_COL, LOADED_AT, PROMOTED_AT
from bankflow.sources.staged import StagedTable


def refresh(table: StagedTable, raw: DataFrame, cleanse: Callable[[DataFrame], DataFrame] | None = None) -> bool:
    """Promote the raw rows of files that the table lacks, and cleanse the whole table if asked to, as one change.

    New rows are added beside the others.  Of the rows already there, only
    buckets that hold a row which ``cleanse`` alters are written again.
    Returns whether anything changed.
    """
    pending = raw.join(table.files(), FILE_COL, "left_anti")
    names, buckets = table.schema.names, []
    if cleanse:
        cleansed = cleanse(table.read().withColumn("_before", F.struct(*names)))
        altered = cleansed.where(~F.col("_before").eqNullSafe(F.struct(*names))).select(table.bucket().alias("bucket"))
        buckets = [row["bucket"] for row in altered.distinct().collect()]
    if not buckets and pending.isEmpty():
        return False
    rows = pending.withColumn(PROMOTED_AT, F.current_timestamp().cast("timestamp_ntz")).select(*names)
    if cleanse:
        rows = cleanse(table.read(buckets).unionByName(rows))
    table.change(rows, replaced=buckets, files=pending)
    return True


def merge_deliveries(table: StagedTable, delivered: DataFrame, stream: str, batch_id: int) -> None:
    """Merge a batch of raw rows into the table by its key, once for each batch of a stream.

    Rows of the table whose key is delivered take the newest delivered version,
    also if an older one arrives later; new keys are inserted once.  Only
    buckets with a delivered key are read and written.  The table's column
    ``_loaded_at`` is null in rows that no delivery has changed.
    """
    if batch_id <= table.state()["progress"].get(stream, -1):
        return
    names = table.schema.names
    delivered = delivered.select(*names)
    buckets = [row["bucket"] for row in delivered.select(table.bucket().alias("bucket")).distinct().collect()]
    target = table.read(buckets)
    known = delivered.unionByName(target.where(F.col(LOADED_AT).isNotNull()))
    newest = versions.latest_per_key(known, table.key, output=names)
    unkeyed = delivered.where(F.col(table.key).isNull())
    merged = merge.merge_upsert(target, newest.unionByName(unkeyed), table.key, names, validate=False)
    table.change(merged, replaced=buckets, progress={stream: batch_id})
