"""Promotion of newly landed raw rows into staging tables.

A promotion streams the raw table's files and appends each new raw row to
the staging table exactly once, stamped with the run time in
``_promoted_at``.  It neither deduplicates nor updates: repeats and
corrections stay separate rows.  Progress lives in the promotion's own
checkpoint, so every feed promotes independently and restarts resume where
they stopped; a trigger with no new raw files runs nothing and records no run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankflow.schemas import FEED_SCHEMAS, FILE_COL, PROMOTED_AT, columns, raw_schema
from bankflow.streaming import FILES_PER_TRIGGER

# The schedule of the continuous transaction promotion.
PROMOTION_INTERVAL = "1 minute"


def raw_stream(spark: SparkSession, raw_dir: str, feed: str,
               max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The raw table of ``feed`` as a stream of its files, oldest first."""
    return (spark.readStream.schema(raw_schema(feed)).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(raw_dir))


def staged_rows(raw: DataFrame, feed: str) -> DataFrame:
    """Raw rows in staging layout: business columns, ``_file`` and the run time."""
    return raw.select(*columns(FEED_SCHEMAS[feed]), FILE_COL,
                      F.current_timestamp().cast("timestamp_ntz").alias(PROMOTED_AT))


def start_promotion(spark: SparkSession, feed: str, raw_dir: str, staging_dir: str, checkpoint_dir: str,
                    trigger: dict | None = None, max_files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Start appending new raw rows of ``feed`` to its staging table.

    The Parquet file sink commits each micro-batch atomically through its
    log, so readers of ``staging_dir`` see whole runs only.  Every row of one
    run carries the same ``_promoted_at``.
    """
    rows = staged_rows(raw_stream(spark, raw_dir, feed, max_files_per_trigger), feed)
    return (rows.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True}))
            .start(staging_dir))


def promote(spark: SparkSession, feed: str, raw_dir: str, staging_dir: str, checkpoint_dir: str) -> None:
    """Promote everything pending now, then stop."""
    start_promotion(spark, feed, raw_dir, staging_dir, checkpoint_dir, {"availableNow": True}).awaitTermination()


def promote_feeds(spark: SparkSession, folders: dict[str, tuple[str, str, str]]) -> None:
    """Promote everything pending for several feeds at once, then stop.

    ``folders`` maps each feed to its (raw, staging, checkpoint) folders; each
    feed keeps its own progress, and the streams run concurrently.
    """
    queries = [start_promotion(spark, feed, raw, staging, checkpoint, {"availableNow": True})
               for feed, (raw, staging, checkpoint) in folders.items()]
    for query in queries:
        query.awaitTermination()


def promote_continuously(spark: SparkSession, feed: str, raw_dir: str, staging_dir: str,
                              checkpoint_dir: str, every: str = PROMOTION_INTERVAL) -> StreamingQuery:
    """Promote on a processing-time schedule; ticks with nothing pending do no work."""
    return start_promotion(spark, feed, raw_dir, staging_dir, checkpoint_dir, {"processingTime": every})


def read_staging(spark: SparkSession, staging_dir: str, feed: str) -> DataFrame:
    """The staging table written by a promotion (committed runs only)."""
    return spark.read.parquet(staging_dir).select(*columns(FEED_SCHEMAS[feed]), FILE_COL, PROMOTED_AT)


def promotion_history(staged: DataFrame) -> DataFrame:
    """Past runs in time order with the rows and files each appended."""
    return (staged.groupBy(PROMOTED_AT)
            .agg(F.count(F.lit(1)).alias("rows_promoted"), F.count_distinct(FILE_COL).alias("files_promoted"))
            .orderBy(PROMOTED_AT))
