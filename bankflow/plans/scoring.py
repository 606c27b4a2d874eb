"""Jobs over transactions: risk bands, versions, layouts and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankflow.operators import joins, profile, risk, scoring, versions
from bankflow.schemas import LOADED_AT, TRANSACTIONS, columns
from bankflow.sources.layout import CLUSTER_KEYS
from bankflow.sources.tables import TableStore, new_work_dir, read_table

BUSINESS = columns(TRANSACTIONS)


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw transaction with its risk band."""
    return scoring.score_transactions(read_table(spark, data_dir, "raw_transactions"))


SCORED_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, transaction_date, amount, currency, transaction_type, channel,
       merchant_name, merchant_category, location_country, location_city, is_flagged,
       CASE WHEN amount > 1000 THEN 'HIGH' WHEN amount BETWEEN 500 AND 1000 THEN 'MEDIUM' ELSE 'LOW' END
         AS risk_level
FROM raw_transactions
"""


def score_transactions_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk bands of amounts rounded to whole numbers."""
    return scoring.score_transactions_rounded(read_table(spark, data_dir, "raw_transactions"))


ROUNDED_RISK_BANDS_SQL = """
SELECT transaction_id, amount,
       CASE WHEN round(amount) > 1000 THEN 'HIGH' WHEN round(amount) BETWEEN 500 AND 1000 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level
FROM raw_transactions
"""


def risk_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction count and amount per customer and risk band."""
    return scoring.risk_band_counts(read_table(spark, data_dir, "raw_transactions"))


RISK_BAND_COUNTS_SQL = """
SELECT customer_id, risk_level, count(*) AS transaction_count, sum(amount) AS total_amount
FROM (SELECT customer_id, amount,
             CASE WHEN amount > 1000 THEN 'HIGH' WHEN amount BETWEEN 500 AND 1000 THEN 'MEDIUM'
                  ELSE 'LOW' END AS risk_level
      FROM raw_transactions)
GROUP BY customer_id, risk_level
"""


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, with their versions and files."""
    return versions.duplicate_transactions(read_table(spark, data_dir, "raw_transactions"))


DUPLICATE_TRANSACTIONS_SQL = """
SELECT transaction_id, count(*) AS row_count,
       count(DISTINCT (customer_id, transaction_date, amount, currency, transaction_type, channel,
                       merchant_name, merchant_category, location_country, location_city,
                       is_flagged)) AS version_count,
       count(DISTINCT _file) AS file_count
FROM raw_transactions
GROUP BY transaction_id
HAVING count(*) > 1
"""


def current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered version of each transaction."""
    tx = read_table(spark, data_dir, "raw_transactions")
    return versions.latest_per_key(tx, "transaction_id", output=BUSINESS + [LOADED_AT])


# The job resolves ties between distinct rows deterministically (greatest
# row after load time and file), and so does this SQL.
CURRENT_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, transaction_date, amount, currency, transaction_type, channel,
       merchant_name, merchant_category, location_country, location_city, is_flagged, _loaded_at
FROM (SELECT *, row_number() OVER (
          PARTITION BY transaction_id
          ORDER BY _loaded_at DESC, _file DESC, customer_id DESC NULLS LAST,
                   transaction_date DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST,
                   transaction_type DESC NULLS LAST, channel DESC NULLS LAST,
                   merchant_name DESC NULLS LAST, merchant_category DESC NULLS LAST,
                   location_country DESC NULLS LAST, location_city DESC NULLS LAST,
                   is_flagged DESC NULLS LAST) AS rn
      FROM raw_transactions)
WHERE rn = 1
"""


def slim_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-column transactions, published clustered by customer and day."""
    tx = read_table(spark, data_dir, "raw_transactions").select(
        "transaction_id", "customer_id", "transaction_date", "amount", "currency",
        "transaction_type", "merchant_name")
    store = TableStore(spark, new_work_dir(spark, "slim_transactions"))
    return store.publish(tx, "analytics", "slim_transactions", cluster_by=CLUSTER_KEYS["transactions"])


SLIM_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, transaction_date, amount, currency, transaction_type, merchant_name
FROM raw_transactions
"""


def enrich_transactions_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference currency and cities of each transaction's country."""
    tx = read_table(spark, data_dir, "raw_transactions").select("transaction_id", "location_country", "currency")
    return joins.enrich_country(tx, read_table(spark, data_dir, "country_ref"))


ENRICHED_TRANSACTIONS_SQL = """
SELECT t.transaction_id, t.location_country, t.currency,
       CASE WHEN c.country IS NULL THEN 'USD' ELSE c.currency END AS ref_currency,
       CASE WHEN c.country IS NULL THEN ['San Francisco'] ELSE c.cities END AS ref_cities
FROM raw_transactions t LEFT JOIN country_ref c ON t.location_country = c.country
"""


def approx_transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts and distinct estimates of every raw transaction column."""
    return profile.approx_profile(read_table(spark, data_dir, "raw_transactions"))


STREAM_SCORED_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, transaction_date, amount, currency, transaction_type, channel,
       merchant_name, merchant_category, location_country, location_city, is_flagged, _file,
       CASE WHEN amount > 1000 THEN 'HIGH' WHEN amount BETWEEN 500 AND 1000 THEN 'MEDIUM' ELSE 'LOW' END
         AS risk_level
FROM raw_transactions
"""

HIGH_RISK_ALERTS_SQL = """
SELECT transaction_id, customer_id, transaction_date, amount, currency, is_flagged, _file
FROM raw_transactions WHERE amount > 1000
"""


def flag_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Scores of held-out transactions from a fraud-flag model trained on the rest."""
    from bankflow.operators import fraud_model

    tx = read_table(spark, data_dir, "raw_transactions")
    return fraud_model.train_and_score(tx, f"{new_work_dir(spark, 'flag_model')}/model", seed)


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer transaction risk figures and watchlist name hits."""
    return risk.customer_risk_profile(read_table(spark, data_dir, "raw_transactions"),
                                      read_table(spark, data_dir, "raw_customers"),
                                      read_table(spark, data_dir, "raw_watchlists"))


def _customer_risk_sql() -> str:
    from bankflow.plans.customers import LATEST_CUSTOMER_SNAPSHOT_SQL

    return f"""
WITH tx AS (
  SELECT customer_id, count(*) AS transaction_count,
         count(*) FILTER (WHERE amount > 1000) AS high_risk_count,
         count(*) FILTER (WHERE is_flagged) AS flagged_count,
         sum(amount) AS total_amount,
         avg(CASE WHEN is_flagged THEN 1.0 WHEN NOT is_flagged THEN 0.0 END) AS flagged_share,
         min(transaction_date) AS first_transaction, max(transaction_date) AS last_transaction
  FROM raw_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id),
names AS (
  SELECT customer_id, trim(regexp_replace(lower(first_name || ' ' || last_name), '\\s+', ' ', 'g')) AS k
  FROM ({LATEST_CUSTOMER_SNAPSHOT_SQL}) WHERE first_name IS NOT NULL AND last_name IS NOT NULL),
entities AS (
  SELECT DISTINCT entity_id, trim(regexp_replace(lower(entity_name), '\\s+', ' ', 'g')) AS k
  FROM raw_watchlists WHERE entity_name IS NOT NULL),
hits AS (
  SELECT n.customer_id, count(DISTINCT e.entity_id) AS watchlist_hits
  FROM names n JOIN entities e ON n.k = e.k GROUP BY n.customer_id)
SELECT tx.*, coalesce(h.watchlist_hits, 0) AS watchlist_hits
FROM tx LEFT JOIN hits h ON tx.customer_id = h.customer_id
"""


CUSTOMER_RISK_PROFILE_SQL = _customer_risk_sql()


# Totals of the current version of every transaction.
DAILY_RISK_TOTALS_SQL = """
SELECT CAST(transaction_date AS DATE) AS transaction_day, currency,
       CASE WHEN amount > 1000 THEN 'HIGH' WHEN amount BETWEEN 500 AND 1000 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       count(*) AS transaction_count, sum(amount) AS total_amount
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _loaded_at DESC, _file DESC,
             amount DESC NULLS LAST, transaction_date DESC NULLS LAST, currency DESC NULLS LAST) AS place
      FROM raw_transactions)
WHERE place = 1 GROUP BY ALL
"""
