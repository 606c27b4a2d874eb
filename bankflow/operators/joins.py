"""Joins between the bank tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.operators.changes import hot_keys, join_per_key, repeat_rows
from bankflow.operators.cleansing import cleanse_customers

CUSTOMER_ACCOUNT_COLUMNS = [
    "customer_id", "first_name", "last_name", "date_of_birth", "gender", "email", "phone_number",
    "income_bracket", "customer_since",
]
ACCOUNT_SIDE_COLUMNS = ["account_id", "currency", "credit_limit", "account_type"]

# Fallback for countries missing from the reference table: currency and
# city list of the default country.
DEFAULT_CURRENCY = "USD"
DEFAULT_CITIES = ["San Francisco"]


def customers_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner equi-join on ``customer_id``: one row per matching customer and account row.

    Both sides grow with the data, so this is a shuffle join on the key; NULL
    keys are filtered before the shuffle and adaptive execution splits skewed
    keys.  Repeated rows on either side multiply, as in SQL.
    """
    c = customers.select(*CUSTOMER_ACCOUNT_COLUMNS)
    a = accounts.select("customer_id", *ACCOUNT_SIDE_COLUMNS)
    return c.join(a, "customer_id", "inner").select(*CUSTOMER_ACCOUNT_COLUMNS, *ACCOUNT_SIDE_COLUMNS)


def cleansed_customers_accounts(customers: DataFrame, accounts: DataFrame,
                                as_of: dt.date | str | None = None) -> DataFrame:
    """Cleanse customers, then join them to their accounts."""
    c = cleanse_customers(customers.select("customer_id", "first_name", "last_name",
                                           "date_of_birth", "customer_since"), as_of)
    a = accounts.select("customer_id", "account_id", "account_type", "account_status", "current_balance")
    return (c.join(a, "customer_id", "inner")
            .select("customer_id", "first_name", "last_name", "date_of_birth", "account_id",
                    "account_type", "account_status", "current_balance"))


def orphan_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts whose ``customer_id`` is NULL or carried by no customer row.

    A left anti join: NULL keys never match, so their rows are kept.  Both sides
    go to the join as they are, which lets adaptive execution split a hot key.
    """
    keys = customers.select("customer_id").where(F.col("customer_id").isNotNull())
    return (accounts.join(keys, "customer_id", "left_anti")
            .select("account_id", "customer_id", "account_type", "account_status", "open_date",
                    "current_balance", "currency", "credit_limit", "_file"))


def enrich_country(df: DataFrame, countries: DataFrame, country_col: str = "location_country") -> DataFrame:
    """Attach ``ref_currency`` and ``ref_cities`` by exact country name.

    Unknown and NULL countries get USD and the one-city list [San Francisco].
    Spark broadcasts the country table if its size allows.
    """
    ref = countries.select(F.col("country").alias("_country"), F.col("currency").alias("_ref_currency"),
                           F.col("cities").alias("_ref_cities"), F.lit(True).alias("_known"))
    joined = df.join(ref, F.col(country_col) == F.col("_country"), "left")
    return (joined.withColumns({
        "ref_currency": F.when(F.col("_known"), F.col("_ref_currency")).otherwise(F.lit(DEFAULT_CURRENCY)),
        "ref_cities": F.when(F.col("_known"), F.col("_ref_cities"))
                       .otherwise(F.array(*[F.lit(c) for c in DEFAULT_CITIES])),
    }).drop("_country", "_ref_currency", "_ref_cities", "_known"))


def join_changes_literal(raw: DataFrame, pending: DataFrame, key: str = "customer_id") -> DataFrame:
    """Every raw row left-joined to the pending rows with the same key, raw columns kept.

    A raw row appears ``max(1, m)`` times for ``m`` pending rows with its key.
    The pending side is reduced to one count per key before the shuffle, and
    the copies are generated after the join, so only counts cross the network.
    Rows of hot keys are spread over all tasks.
    """
    counts = pending.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_m"))
    # Equal rows are dealt to different parts by their place in the files, which doesn't change.
    joined = join_per_key(raw, counts, key, hot_keys(raw, key), F.monotonically_increasing_id()).select(
        *[F.col(c) for c in raw.columns], F.greatest(F.coalesce(F.col("_m"), F.lit(1)), F.lit(1)).alias("_times"))
    return repeat_rows(joined, "_times")
