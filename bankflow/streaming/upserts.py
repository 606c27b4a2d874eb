"""Streams that keep the latest version of each key: upserts by key.

Customers are merged into their staging table, of which each batch rewrites
the buckets it touches.  Transactions are kept as a change log: Parquet files cannot be updated in place, so each micro-batch first reduces
its rows to the latest version per key and appends that to a change log,
one folder per batch id (replays overwrite their own folder).  The current
table is the latest version per key over a compacted base and the changes
after it.  The stream writes a new base after ``compact_every`` batches, and
again each time their number has doubled.  So no read takes more batches of
changes than the base and ``compact_every`` hold, and all bases together are
no larger than twice the changes.  Picking the
latest version is order independent (greatest load time, then file, then
row), so the result does not depend on how input was split into batches or
on stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankflow.operators import versions
from bankflow.operators.refresh import merge_deliveries
from bankflow.schemas import CUSTOMERS, FILE_COL, LOADED_AT, TRANSACTIONS, columns, raw_schema
from bankflow.sources.staged import StagedTable
from bankflow.sources.tables import committed_folders
from bankflow.streaming import FILES_PER_TRIGGER
from bankflow.streaming.promote import raw_stream

COMPACT_EVERY = 10


class LatestVersionTable:
    """A table of the latest row per ``key``, kept as a compacted base plus a change log."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.schema = schema

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}/batch={batch_id:012d}"

    def _committed(self, kind: str) -> list[int]:
        folders = committed_folders(self.spark, f"{self.path}/{kind}/batch=*")
        return sorted(int(f.rstrip("/").rsplit("=", 1)[1]) for f in folders)

    def append_changes(self, rows: DataFrame, batch_id: int, order=(LOADED_AT, FILE_COL)) -> None:
        """Append the latest version per key among ``rows`` as change batch ``batch_id``."""
        latest = versions.latest_rows(rows.select(*self.schema.names), self.key, order)
        latest.write.mode("overwrite").parquet(self._folder("changes", batch_id))

    def read_changes(self, batch_id: int) -> DataFrame:
        """The rows that one batch appended."""
        return self.spark.read.schema(self.schema).parquet(self._folder("changes", batch_id))

    def read(self, order=(LOADED_AT, FILE_COL), before: int | None = None, last: int | None = None,
             among: DataFrame | None = None) -> DataFrame:
        """The current rows: latest per key over the last base and the committed changes after it.

        Only folders whose write committed are read, so a batch that failed
        half-way (and will be replayed into the same folder) is never seen.
        With ``before``, only bases of earlier batches count, with ``last`` only
        changes up to that batch, and with ``among`` only keys that those rows have.
        """
        bases = [b for b in self._committed("base") if before is None or b < before]
        since = bases[-1] if bases else -1
        folders = ([self._folder("base", since)] if bases else []) + [
            self._folder("changes", b) for b in self._committed("changes") if b > since and (last is None or b <= last)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*folders)
        if among is None:
            return versions.latest_rows(rows, self.key, order)
        rows = rows.join(among.select(self.key), self.key, "left_semi")
        names = self.schema.names
        keyed = versions.latest_per_key(rows, self.key, order, output=names)
        return keyed.unionByName(rows.where(F.col(self.key).isNull()).select(*names))

    def compact(self, batch_id: int) -> None:
        """Write the current rows as a new base, so later reads skip the older changes.

        A replayed batch writes its base again from older ones, never from the one it replaces.
        """
        self.read(before=batch_id).write.mode("overwrite").parquet(self._folder("base", batch_id))


def compaction_due(batch_id: int, compact_every: int) -> bool:
    """Whether a new base follows this batch: after ``compact_every`` batches, twice as many, four times as many and so on.

    With 0 there is none.
    """
    times, rest = divmod(batch_id + 1, compact_every) if compact_every else (0, 1)
    return not rest and times & (times - 1) == 0


def start_latest_versions(source: DataFrame, table: LatestVersionTable, checkpoint_dir: str,
                          trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Stream ``source`` into ``table``: each micro-batch appends its latest versions, and the
    table is compacted into a new base when :func:`compaction_due` says so."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.append_changes(batch, batch_id)
        if compaction_due(batch_id, compact_every):
            table.compact(batch_id)

    return (source.writeStream.foreachBatch(upsert)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def current_transactions_table(spark: SparkSession, path: str) -> LatestVersionTable:
    """The latest version of each transaction id, kept under ``path``."""
    return LatestVersionTable(spark, path, "transaction_id", raw_schema("transactions"))


def start_current_transactions(spark: SparkSession, raw_dir: str, table_dir: str, checkpoint_dir: str,
                               trigger: dict | None = None, max_files_per_trigger: int = FILES_PER_TRIGGER,
                               compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep the latest version of each transaction id as raw transactions arrive."""
    table = current_transactions_table(spark, table_dir)
    source = raw_stream(spark, raw_dir, "transactions", max_files_per_trigger)
    return start_latest_versions(source, table, checkpoint_dir, trigger, compact_every)


def read_current_transactions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 12 business columns and ``_loaded_at`` of the latest version of each transaction."""
    return current_transactions_table(spark, table_dir).read().select(*columns(TRANSACTIONS), LOADED_AT)


def customer_table(spark: SparkSession, path: str, staged: DataFrame | None = None) -> StagedTable:
    """The staging customers that deliveries are merged into, beginning as ``staged`` if the table is new."""
    table = StagedTable(spark, path, raw_schema("customers"), "customer_id")
    if staged is not None and not table.state()["version"]:
        table.change(staged.withColumn(LOADED_AT, F.lit(None).cast("timestamp_ntz")))
    return table


def start_customer_merge(spark: SparkSession, raw_dir: str, table: StagedTable, checkpoint_dir: str,
                         trigger: dict | None = None,
                         max_files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Merge raw customer files into the staging table as they land."""
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_deliveries(table, batch, checkpoint_dir, batch_id)

    return (raw_stream(spark, raw_dir, "customers", max_files_per_trigger).writeStream.foreachBatch(merge_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def read_merged_customers(table: StagedTable) -> DataFrame:
    """The staging customers: the 13 customer columns and the file each row's values came from."""
    return table.read().select(*columns(CUSTOMERS), FILE_COL)
