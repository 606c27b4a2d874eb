"""Structured Streaming jobs: feed ingestion, promotion, scoring and upserts.

Every stream keeps its progress in its own checkpoint folder, so it can be
stopped and restarted without losing or repeating input.  Sinks are either
Spark's Parquet file sink, whose commit log makes each micro-batch visible
exactly once, or ``foreachBatch`` writers that put each batch in a folder
named by its batch id and overwrite it when a batch is replayed.  Each
micro-batch takes at most ``FILES_PER_TRIGGER`` new files, so catching up on
a large backlog runs as a series of bounded batches.
"""

FILES_PER_TRIGGER = 1000
