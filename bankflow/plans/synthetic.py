"""Jobs generating synthetic bank feeds sized like the given tables.

Each generator takes its row counts from the corresponding given table, so a
run produces a dataset of the same scale, with the given country reference.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.operators import synth
from bankflow.plans import REPORT_DATE
from pyspark.sql import types as T

from bankflow.schemas import FEED_KEYS, FEED_SCHEMAS, FILE_COLUMNS, columns
from bankflow.sources.feeds import export_csv, read_csv
from bankflow.sources.tables import new_work_dir, read_table

SEED = 42


def _sizes(spark: SparkSession, data_dir: str) -> dict[str, int]:
    return {name: read_table(spark, data_dir, f"raw_{name}").count()
            for name in ("customers", "transactions", "watchlists")}


def _customers(spark: SparkSession, data_dir: str, seed: int, as_of: dt.date) -> DataFrame:
    n = read_table(spark, data_dir, "raw_customers").count()
    return synth.generate_customers(spark, n, read_table(spark, data_dir, "country_ref"), seed, as_of)


def generate_customers(spark: SparkSession, data_dir: str, seed: int = SEED, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """As many synthetic customers as the raw customers table holds."""
    return _customers(spark, data_dir, seed, as_of).drop("_ix")


def generate_accounts(spark: SparkSession, data_dir: str, seed: int = SEED, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """One to three synthetic accounts for each generated customer."""
    customers = _customers(spark, data_dir, seed, as_of)
    return synth.generate_accounts(customers, read_table(spark, data_dir, "country_ref"), seed, as_of)


def generate_transactions(spark: SparkSession, data_dir: str, seed: int = SEED,
                          as_of: dt.date = REPORT_DATE) -> DataFrame:
    """As many synthetic transactions as the raw transactions table holds."""
    sizes = _sizes(spark, data_dir)
    return synth.generate_transactions(spark, sizes["transactions"], sizes["customers"],
                                       read_table(spark, data_dir, "country_ref"), seed, as_of)


def generate_credits(spark: SparkSession, data_dir: str, seed: int = SEED, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """One synthetic credit record per generated customer."""
    return synth.generate_credits(_customers(spark, data_dir, seed, as_of), seed)


def generate_watchlists(spark: SparkSession, data_dir: str, seed: int = SEED,
                        as_of: dt.date = REPORT_DATE) -> DataFrame:
    """As many synthetic watchlist entities as the raw watchlists table holds."""
    n = read_table(spark, data_dir, "raw_watchlists").count()
    return synth.generate_watchlists(spark, n, seed, as_of)


def generate_dataset(spark: SparkSession, sizes: dict[str, int], countries: DataFrame, out_dir: str,
                     seed: int = SEED, as_of: dt.date = REPORT_DATE) -> dict[str, str]:
    """Generate all five feeds with consistent keys and land them as headed CSV
    under ``<out_dir>/landing/<feed>/<as_of>/``.

    The customers are written first and read back for the dependent feeds,
    so every feed derives from one materialised customer table.  Returns the
    landed folder of each feed.
    """
    out = out_dir.rstrip("/")
    folder = {feed: f"{out}/landing/{feed}/{as_of:%Y%m%d}" for feed in FEED_SCHEMAS}
    customers = synth.generate_customers(spark, sizes["customers"], countries, seed, as_of)
    customers.write.mode("errorifexists").parquet(f"{out}/customers_table")
    customers = spark.read.parquet(f"{out}/customers_table")
    tables = {
        "customers": customers.select(*columns(FEED_SCHEMAS["customers"])),
        "accounts": synth.generate_accounts(customers, countries, seed, as_of),
        "transactions": synth.generate_transactions(spark, sizes["transactions"], sizes["customers"], countries, seed,
                                                    as_of),
        "credits": synth.generate_credits(customers, seed),
        "watchlists": synth.generate_watchlists(spark, sizes["watchlists"], seed, as_of),
    }
    for feed, df in tables.items():
        export_csv(df, folder[feed])
    return folder


def generate_bank_dataset(spark: SparkSession, data_dir: str, seed: int = SEED,
                          as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Land a synthetic dataset the size of the given tables and report it.

    The report reads the landed files back: per feed its rows and distinct
    keys, and how many rows name a customer missing from the customer feed
    (zero when keys are consistent).
    """
    folder = generate_dataset(spark, _sizes(spark, data_dir), read_table(spark, data_dir, "country_ref"),
                              new_work_dir(spark, "generate_bank_dataset"), seed, as_of)
    landed = {feed: read_csv(spark, path, T.StructType([FEED_SCHEMAS[feed][c] for c in FILE_COLUMNS[feed]]))
              for feed, path in folder.items()}
    known = landed["customers"].select("customer_id")
    reports = []
    for feed, df in landed.items():
        key = FEED_KEYS[feed]
        if "customer_id" in df.columns and feed != "customers":
            orphans = df.join(known, "customer_id", "left_anti").agg(F.count(F.lit(1)).alias("orphan_rows"))
        else:
            orphans = df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("orphan_rows"))
        stats = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys"))
        reports.append(stats.crossJoin(orphans).select(F.lit(feed).alias("feed"), "rows", "distinct_keys",
                                                        "orphan_rows"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
