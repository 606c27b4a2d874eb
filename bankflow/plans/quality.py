"""Checks of the loaded feeds against each other, and the repair of staging tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.operators.repair import repaired
from bankflow.operators.validation import broken_rules
from bankflow.schemas import FEED_SCHEMAS, FILE_COL, PROMOTED_AT, columns
from bankflow.sources.tables import TableStore, new_work_dir, read_table

# Columns that staging cleanses, so they may differ from the raw rows.
CLEANSED = {"customers": {"first_name", "last_name", "date_of_birth"}}


def validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded row that names an unknown customer or holds values that can't be right, with the rule it breaks."""
    return broken_rules(*[read_table(spark, data_dir, name) for name in (
        "raw_customers", "raw_transactions", "raw_accounts", "raw_credits", "country_ref")])


VALIDATED_FEEDS_SQL = """
WITH since AS (SELECT customer_id, min(customer_since) AS first FROM raw_customers GROUP BY customer_id),
unknown AS (
    SELECT 'transactions' AS feed, transaction_id AS record_id, _file, customer_id FROM raw_transactions
    UNION ALL SELECT 'accounts', account_id, _file, customer_id FROM raw_accounts
    UNION ALL SELECT 'credits', customer_id, _file, customer_id FROM raw_credits)
SELECT feed, record_id, _file, 'unknown_customer' AS rule FROM unknown u
WHERE NOT EXISTS (SELECT 1 FROM since s WHERE s.customer_id = u.customer_id)
UNION ALL
SELECT 'transactions', transaction_id, _file, 'wrong_currency'
FROM raw_transactions t LEFT JOIN country_ref c ON c.country = t.location_country
WHERE t.location_country IS NOT NULL AND t.currency <> coalesce(c.currency, 'USD')
UNION ALL
SELECT 'accounts', account_id, _file, 'opened_early' FROM raw_accounts a JOIN since USING (customer_id) WHERE open_date < first
UNION ALL
SELECT 'accounts', account_id, _file, 'limit_without_card' FROM raw_accounts
WHERE credit_limit > 0 AND lower(trim(account_type)) <> 'credit card'
UNION ALL
SELECT 'credits', customer_id, _file, 'score_range' FROM raw_credits WHERE credit_score < 300 OR credit_score > 850
UNION ALL
SELECT 'credits', customer_id, _file, 'used_above_limit' FROM raw_credits WHERE total_credit_used > total_credit_limit
"""


def repair_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all repaired staging tables: each file holds the rows of its raw load again, none lost and none twice.

    Each table is published as a new snapshot, so readers see it before or after its repair.
    """
    store = TableStore(spark, new_work_dir(spark, "repair_staging"))
    parts = []
    for feed, schema in FEED_SCHEMAS.items():
        raw, staged = read_table(spark, data_dir, f"raw_{feed}"), read_table(spark, data_dir, f"staged_{feed}")
        compared = [c for c in columns(schema) if c not in CLEANSED.get(feed, ())]
        published = store.publish(repaired(raw, staged, compared), "staging", feed)
        parts.append(published.select(F.lit(feed).alias("feed"), F.col(columns(schema)[0]).alias("record_id"),
                                      FILE_COL, PROMOTED_AT))
    return reduce(DataFrame.unionByName, parts)
