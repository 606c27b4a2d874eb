"""A night's delivery from landed files to an overview of each customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.functions.rules import HIGH_RISK_ABOVE
from bankflow.operators.cleansing import cleanse_customers
from bankflow.operators.refresh import refresh
from bankflow.operators.versions import latest_per_key
from bankflow.schemas import FEED_KEYS, FILE_COL, PROMOTED_AT, staged_schema
from bankflow.sources import feeds
from bankflow.sources.staged import StagedTable
from bankflow.streaming import ingest


def staging_tables(spark: SparkSession, root: str) -> dict[str, StagedTable]:
    """The staging table of each feed under ``root``."""
    return {feed: StagedTable(spark, f"{root}/staging/{feed}", staged_schema(feed), key) for feed, key in FEED_KEYS.items()}


def deliver(spark: SparkSession, landing_dir: str, root: str, as_of: dt.date) -> list[str]:
    """Load new landed files of all feeds, promote them and cleanse the staging customers; returns the feeds that changed.

    Raw, quarantine and staging tables and the progress of loading lie under
    ``root``.  Each step remembers the files it has taken, so a run that failed
    half-way is made good by the next one, and a run without new files changes
    nothing.
    """
    folders = {feed: (f"{root}/raw/{feed}", f"{root}/quarantine/{feed}", f"{root}/checkpoints/{feed}") for feed in FEED_KEYS}
    ingest.refresh_feeds(spark, landing_dir, folders)
    return [feed for feed, table in staging_tables(spark, root).items()
            if refresh(table, feeds.read_raw(spark, folders[feed][0], feed),
                       (lambda rows: cleanse_customers(rows, as_of)) if feed == "customers" else None)]


def customer_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per staged customer: name, birth date, credit score, and numbers of accounts and HIGH transactions.

    Only the current row of each id counts: that of the latest promotion, then
    of the greatest file.  Each feed is reduced to one row per customer before
    the joins, so no customer weighs more than others there.
    """
    def current(feed: str, values: list[str]) -> DataFrame:
        key = FEED_KEYS[feed]
        return latest_per_key(tables[feed].select(key, PROMOTED_AT, FILE_COL, *values), key, [PROMOTED_AT, FILE_COL, *values],
                              [key, *values])

    accounts = current("accounts", ["customer_id"]).groupBy("customer_id").agg(F.count("*").alias("account_count"))
    high = (current("transactions", ["customer_id", "amount"]).where(F.col("amount") > HIGH_RISK_ABOVE)
            .groupBy("customer_id").agg(F.count("*").alias("high_risk_count")))
    return (current("customers", ["first_name", "last_name", "date_of_birth"])
            .join(current("credits", ["credit_score"]), "customer_id", "left")
            .join(accounts, "customer_id", "left").join(high, "customer_id", "left")
            .fillna(0, ["account_count", "high_risk_count"])
            .select("customer_id", "first_name", "last_name", "date_of_birth", "credit_score", "account_count", "high_risk_count"))
