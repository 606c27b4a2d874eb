"""Transactions in the light of their time: the customer as known then, and what the customer had done before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankflow.operators.history import known_at, past_activity
from bankflow.operators.versions import latest_per_key
from bankflow.schemas import FILE_COL, LOADED_AT
from bankflow.sources.tables import read_table

DETAILS = ["income_bracket", "occupation", "country"]


def transactions_with_customer_then(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its customer's details as delivered by then, so later changes don't rewrite the past."""
    transactions = read_table(spark, data_dir, "raw_transactions").select(
        "transaction_id", "customer_id", "transaction_date", "amount")
    found = known_at(transactions, read_table(spark, data_dir, "raw_customers"), "customer_id", "transaction_date",
                     LOADED_AT, [FILE_COL, *DETAILS])
    return found.select(*transactions.columns, *[f"version.{c}" for c in DETAILS],
                        found[f"version.{LOADED_AT}"].alias("known_since"))


TRANSACTIONS_WITH_CUSTOMER_THEN_SQL = """
WITH versions AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id, _loaded_at
        ORDER BY _file DESC, income_bracket DESC NULLS LAST, occupation DESC NULLS LAST, country DESC NULLS LAST) = 1)
SELECT transaction_id, t.customer_id, transaction_date, amount, income_bracket, occupation, country,
       c._loaded_at AS known_since
FROM raw_transactions t ASOF LEFT JOIN versions c
  ON t.customer_id = c.customer_id AND t.transaction_date >= c._loaded_at
"""


def transaction_fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every transaction with what its customer did before it, as input for fraud models."""
    columns = ["customer_id", "transaction_date", "amount", "is_flagged"]
    current = latest_per_key(read_table(spark, data_dir, "raw_transactions"), "transaction_id",
                             [LOADED_AT, FILE_COL, *columns], ["transaction_id", *columns])
    return past_activity(current, "customer_id", "transaction_date", "amount")


TRANSACTION_FRAUD_FEATURES_SQL = """
WITH current AS (
    SELECT transaction_id, customer_id, transaction_date, amount, is_flagged FROM raw_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _loaded_at DESC, _file DESC,
        customer_id DESC NULLS LAST, transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
        is_flagged DESC NULLS LAST) = 1)
SELECT *, count(*) OVER day AS count_24h, coalesce(sum(amount) OVER day, 0) AS amount_24h,
       date_diff('microsecond', max(transaction_date) OVER past, transaction_date) / 1e6 AS seconds_since_last,
       avg(amount) OVER past AS usual_amount
FROM current WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW day AS (PARTITION BY customer_id ORDER BY transaction_date
               RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       past AS (PARTITION BY customer_id ORDER BY transaction_date
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
UNION ALL
SELECT *, 0, 0, NULL, NULL FROM current WHERE customer_id IS NULL OR transaction_date IS NULL
"""
