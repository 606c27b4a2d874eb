"""Jobs rewriting raw tables clustered on their cluster keys, for data skipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankflow.schemas import FILE_COL, TRANSACTIONS, columns
from bankflow.sources.clustered import ClusteredTable
from bankflow.sources.layout import CLUSTER_KEYS
from bankflow.sources.tables import TableStore, new_work_dir, read_table


def cluster_table(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Rewrite a raw table clustered by its cluster keys, as a new staging-layer table."""
    df = read_table(spark, data_dir, f"raw_{feed}")
    store = TableStore(spark, new_work_dir(spark, f"cluster_{feed}"))
    return store.publish(df, "staging", f"{feed}_clustered", cluster_by=CLUSTER_KEYS[feed])


CLUSTERED_SQL = {feed: f"SELECT * FROM raw_{feed}"
                 for feed in ("transactions", "customers", "accounts", "credits", "watchlists")}


def cluster_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions clustered by customer and transaction day."""
    return cluster_table(spark, data_dir, "transactions")


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers clustered by income bracket and joining date."""
    return cluster_table(spark, data_dir, "customers")


def cluster_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts clustered by status and credit limit."""
    return cluster_table(spark, data_dir, "accounts")


def cluster_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit records clustered by score and credit used."""
    return cluster_table(spark, data_dir, "credits")


def cluster_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist entries clustered by risk category and source."""
    return cluster_table(spark, data_dir, "watchlists")


def extend_clustered_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clustered transactions staged so far, after adding the deliveries they lack."""
    staged = read_table(spark, data_dir, "staged_transactions").drop("_promoted_at")
    table = ClusteredTable(spark, new_work_dir(spark, "extend_clustered_transactions"), staged.schema,
                           CLUSTER_KEYS["transactions"])
    table.add_deliveries(staged)
    table.add_deliveries(read_table(spark, data_dir, "raw_transactions"))
    return table.read()


_CLUSTERED_COLUMNS = ", ".join([*columns(TRANSACTIONS), FILE_COL])
EXTENDED_TRANSACTIONS_SQL = f"""
SELECT {_CLUSTERED_COLUMNS} FROM staged_transactions
UNION ALL SELECT {_CLUSTERED_COLUMNS} FROM raw_transactions
WHERE _file NOT IN (SELECT _file FROM staged_transactions)
"""
