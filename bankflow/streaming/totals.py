"""Daily transaction totals that follow corrections.

A narrow table keeps the current version of every transaction.  When newer
ones arrive, the old amounts are taken out of their groups and the new ones put
into their own, so late rows and corrections cost no more than others.  The
totals are a small table, written again with every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bankflow.functions.rules import risk_level
from bankflow.schemas import FILE_COL, LOADED_AT
from bankflow.sources.staged import StagedTable
from bankflow.streaming import FILES_PER_TRIGGER
from bankflow.streaming.promote import raw_stream
from bankflow.streaming.upserts import COMPACT_EVERY, LatestVersionTable, compaction_due

GROUPS = ["transaction_day", "currency", "risk_level"]
# Decimals make sums exact, so that what is taken out leaves no remainder.  Amounts
# that a decimal can't hold are counted: those that are no number, and those from this size up or down.
LARGEST = 1e20
SUMS = {"transaction_count": "long", "amounts": "long", "total": "decimal(38,12)", "nans": "long", "above": "long",
        "below": "long"}
# What decides which version of a transaction is current, most important first.
VERSION = [LOADED_AT, FILE_COL, "amount", "transaction_date", "currency"]


def versions_table(spark: SparkSession, path: str) -> LatestVersionTable:
    """The current version of each transaction, as far as totals need it.

    Keys are ids behind a "="; all transactions without an id count as one.
    """
    return LatestVersionTable(spark, path, "key", StructType.fromDDL(
        f"key string, {LOADED_AT} timestamp_ntz, {FILE_COL} string, amount double, transaction_date timestamp_ntz, "
        "currency string"))


def version_moves(newest: DataFrame, current: DataFrame) -> DataFrame:
    """The columns of ``VERSION`` and a sign: 1 for versions that begin to count, -1 for those that no longer do."""
    version = F.struct(*VERSION)
    changed = (newest.select("key", version.alias("newest")).join(current.select("key", version.alias("replaced")), "key", "left")
               .where(F.col("replaced").isNull() | (F.col("newest") > F.col("replaced"))))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("newest").alias("version")),
                     F.struct(F.lit(-1).alias("sign"), F.col("replaced").alias("version")))
    return changed.select(F.inline(signed)).where("version is not null").select("sign", "version.*")


def _group_sums(moves: DataFrame) -> DataFrame:
    """What signed versions add to each group."""
    sign, amount = F.col("sign").cast("long"), F.col("amount")
    is_nan = F.isnan(amount)
    held = ~is_nan & (F.abs(amount) < LARGEST)
    return moves.select(
        F.col("transaction_date").cast("date").alias("transaction_day"), "currency",
        risk_level(amount).alias("risk_level"), sign.alias("transaction_count"),
        F.when(amount.isNotNull(), sign).otherwise(0).alias("amounts"),
        F.when(held, sign * F.when(held, amount).cast("decimal(38,12)")).cast("decimal(38,12)").alias("total"),
        F.when(is_nan, sign).otherwise(0).alias("nans"),
        F.when(~is_nan & (amount >= LARGEST), sign).otherwise(0).alias("above"),
        F.when(~is_nan & (amount <= -LARGEST), sign).otherwise(0).alias("below"))


def totals_table(spark: SparkSession, path: str) -> StagedTable:
    """The table of totals at ``path``; it is small, so one bucket holds it."""
    sums = ", ".join(f"{name} {kind}" for name, kind in SUMS.items())
    schema = StructType.fromDDL(f"transaction_day date, currency string, risk_level string, {sums}")
    return StagedTable(spark, path, schema, "transaction_day", buckets=1)


def add_transactions(table: StagedTable, versions: LatestVersionTable, batch: DataFrame, stream: str, batch_id: int,
                     compact_every: int = COMPACT_EVERY) -> None:
    """Bring the totals up to date with a batch of raw transactions.

    Versions are written first, and the totals record the batch with their
    change.  A batch that is run again compares itself with the versions before it, so it counts once.
    """
    if batch_id <= table.state()["progress"].get(stream, -1):
        return
    key = F.coalesce(F.concat(F.lit("="), "transaction_id"), F.lit("")).alias("key")
    versions.append_changes(batch.select(key, *VERSION), batch_id)
    newest = versions.read_changes(batch_id)
    moves = version_moves(newest, versions.read(before=batch_id, last=batch_id - 1, among=newest))
    sums = table.read().unionByName(_group_sums(moves)).groupBy(*GROUPS).agg(
        *[F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()])
    table.change(sums.where("transaction_count > 0"), replaced=[0], progress={stream: batch_id})
    if compaction_due(batch_id, compact_every):
        versions.compact(batch_id)


def start_daily_totals(spark: SparkSession, raw_dir: str, totals_dir: str, checkpoint_dir: str,
                       trigger: dict | None = None, max_files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Keep the totals up to date as raw transactions land; current versions are kept under ``totals_dir`` too."""
    table, versions = totals_table(spark, totals_dir), versions_table(spark, f"{totals_dir.rstrip('/')}/versions")

    def add(batch: DataFrame, batch_id: int) -> None:
        add_transactions(table, versions, batch, checkpoint_dir, batch_id)

    return (raw_stream(spark, raw_dir, "transactions", max_files_per_trigger)
            .writeStream.foreachBatch(add)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def read_daily_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Transactions and summed amount per day, currency and risk band; the sum is null where no amount is known.

    Sums that hold amounts of 1e20 or more count these as infinite.
    """
    total = (F.when(F.col("amounts") == 0, F.lit(None))
             .when((F.col("nans") > 0) | (F.col("above") > 0) & (F.col("below") > 0), F.lit(float("nan")))
             .when(F.col("above") > 0, F.lit(float("inf"))).when(F.col("below") > 0, F.lit(float("-inf")))
             .otherwise(F.coalesce(F.col("total").cast("double"), F.lit(0.0))))
    return totals_table(spark, totals_dir).read().select(*GROUPS, "transaction_count", total.alias("total_amount"))
