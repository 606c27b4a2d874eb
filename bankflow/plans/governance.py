"""Jobs reading bank tables as a role: column masks, row filters, governed views.

Each job takes the role as an argument.  Its default is a role the policy
acts on, so running the job without one shows the policy at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankflow.functions.rules import risk_level
from bankflow.operators import joins, policies
from bankflow.schemas import CUSTOMERS, FEED_SCHEMAS, ROLE_MAPPING, TRANSACTIONS, columns
from bankflow.sources.tables import TableStore, new_work_dir, read_table

CUSTOMER_COLUMNS = columns(CUSTOMERS)

# The literal pairs that seed the role mapping table.
SEED_ROLE_PAIRS = [
    ("sales_team", "CUST001"),
    ("sales_team", "CUST002"),
    ("marketing_team", "CUST003"),
]


def mask_credits(spark: SparkSession, data_dir: str, role: str = "RISK_Management") -> DataFrame:
    """Credit records as ``role`` sees them."""
    credits = read_table(spark, data_dir, "raw_credits").select(
        "customer_id", "credit_score", "number_of_credit_accounts", "total_credit_limit",
        "total_credit_used", "number_of_late_payments", "bankruptcies")
    return policies.mask_credits(credits, role)


MASKED_CREDITS_SQL = """
SELECT customer_id, CAST(NULL AS BIGINT) AS credit_score, number_of_credit_accounts,
       CAST(NULL AS DOUBLE) AS total_credit_limit, total_credit_used, number_of_late_payments, bankruptcies
FROM raw_credits
"""


def mask_accounts(spark: SparkSession, data_dir: str, role: str = "customer_service") -> DataFrame:
    """Accounts as ``role`` sees them."""
    accounts = read_table(spark, data_dir, "raw_accounts").select(
        "account_id", "customer_id", "account_type", "account_status", "open_date", "current_balance",
        "currency", "credit_limit")
    return policies.mask_accounts(accounts, role)


MASKED_ACCOUNTS_SQL = """
SELECT account_id, customer_id, account_type, account_status, open_date,
       CAST(NULL AS DOUBLE) AS current_balance, currency, credit_limit
FROM raw_accounts
"""


def mask_customers(spark: SparkSession, data_dir: str, role: str = "sales_team") -> DataFrame:
    """Customers as ``role`` sees them."""
    customers = read_table(spark, data_dir, "raw_customers").select(*CUSTOMER_COLUMNS)
    return policies.mask_customers(customers, role)


_MASKED_CUSTOMER_COLUMNS = """customer_id, 'MASKED' AS first_name, 'MASKED' AS last_name, date_of_birth,
       gender, 'MASKED' AS email, 'MASKED' AS phone_number, address, city, country, occupation,
       income_bracket, customer_since"""

MASKED_CUSTOMERS_SQL = f"SELECT {_MASKED_CUSTOMER_COLUMNS} FROM raw_customers"


def mask_transactions(spark: SparkSession, data_dir: str, role: str = "customer_service") -> DataFrame:
    """Transactions as ``role`` sees them."""
    tx = read_table(spark, data_dir, "raw_transactions").select(*columns(TRANSACTIONS))
    return policies.mask_transactions(tx, role)


MASKED_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, transaction_date, CAST(NULL AS DOUBLE) AS amount, currency,
       transaction_type, channel, merchant_name, merchant_category, location_country, location_city,
       is_flagged
FROM raw_transactions
"""


def _allowed_sql(role: str) -> str:
    return (f"EXISTS (SELECT 1 FROM role_mapping m WHERE m.customer_id = {{alias}}.customer_id "
            f"AND lower(trim(m.role_name)) = '{role}')")


def filter_customers_by_role(spark: SparkSession, data_dir: str, role: str = "sales_team") -> DataFrame:
    """Customers the role mapping allows ``role`` to see."""
    customers = read_table(spark, data_dir, "raw_customers").select(*CUSTOMER_COLUMNS)
    return policies.filter_rows(customers, read_table(spark, data_dir, "role_mapping"), role)


FILTERED_CUSTOMERS_SQL = (f"SELECT {', '.join(CUSTOMER_COLUMNS)} FROM raw_customers c WHERE "
                          + _allowed_sql("sales_team").format(alias="c"))


def governed_customers(spark: SparkSession, data_dir: str, role: str = "sales_team") -> DataFrame:
    """Customers through the per-role governed view: allowed rows, masked columns."""
    customers = read_table(spark, data_dir, "raw_customers").select(*CUSTOMER_COLUMNS)
    mapping = read_table(spark, data_dir, "role_mapping")
    return policies.governed_view(spark, customers, "customers", mapping, role)


GOVERNED_CUSTOMERS_SQL = (f"SELECT {_MASKED_CUSTOMER_COLUMNS} FROM raw_customers c WHERE "
                          + _allowed_sql("sales_team").format(alias="c"))


def governed_customers_accounts(spark: SparkSession, data_dir: str, role: str = "sales_team") -> DataFrame:
    """The customer-account join as ``role`` reads it: allowed customers, customer masks."""
    mapping = read_table(spark, data_dir, "role_mapping")
    customers = policies.filter_rows(read_table(spark, data_dir, "raw_customers"), mapping, role)
    joined = joins.customers_accounts(customers, read_table(spark, data_dir, "raw_accounts"))
    return policies.mask_customers(joined, role)


GOVERNED_CUSTOMERS_ACCOUNTS_SQL = """
SELECT c.customer_id, 'MASKED' AS first_name, 'MASKED' AS last_name, c.date_of_birth, c.gender,
       'MASKED' AS email, 'MASKED' AS phone_number, c.income_bracket, c.customer_since, a.account_id,
       a.currency, a.credit_limit, a.account_type
FROM raw_customers c JOIN raw_accounts a ON c.customer_id = a.customer_id
WHERE """ + _allowed_sql("sales_team").format(alias="c")


def governed_scored_transactions(spark: SparkSession, data_dir: str, role: str = "customer_service") -> DataFrame:
    """Risk-banded transactions of the customers ``role`` may see; amounts masked per policy.

    The band is computed from the stored amount before the amount mask.
    """
    mapping = read_table(spark, data_dir, "role_mapping")
    tx = policies.filter_rows(read_table(spark, data_dir, "raw_transactions"), mapping, role)
    scored = tx.select("transaction_id", "customer_id", "transaction_date", "amount", "currency",
                       risk_level("amount").alias("risk_level"))
    return policies.mask_transactions(scored, role)


GOVERNED_SCORED_TRANSACTIONS_SQL = """
SELECT t.transaction_id, t.customer_id, t.transaction_date, CAST(NULL AS DOUBLE) AS amount, t.currency,
       CASE WHEN t.amount > 1000 THEN 'HIGH' WHEN t.amount BETWEEN 500 AND 1000 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level
FROM raw_transactions t
WHERE """ + _allowed_sql("customer_service").format(alias="t")


def publish_role_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views of four tables for every mapped role, and what each role can read in them."""
    tables = {table: read_table(spark, data_dir, f"raw_{table}").select(*columns(FEED_SCHEMAS[table]))
              for table in ("customers", "accounts", "credits", "transactions")}
    return policies.publish_role_views(spark, tables, read_table(spark, data_dir, "role_mapping"))


ROLE_VIEWS_SQL = """
WITH allowed AS (SELECT DISTINCT lower(trim(role_name)) AS role_name, customer_id FROM role_mapping),
     roles AS (SELECT DISTINCT role_name FROM allowed),
     counted AS (
  SELECT 'customers' AS table_name, ['sales_team'] AS masked_for, customer_id, count(*) AS n,
         count(first_name) + count(last_name) + count(email) + count(phone_number) AS hidden
  FROM raw_customers GROUP BY customer_id
  UNION ALL SELECT 'accounts', ['customer_service', 'marketing'], customer_id, count(*), count(current_balance)
  FROM raw_accounts GROUP BY customer_id
  UNION ALL SELECT 'credits', ['risk_management'], customer_id, count(*), count(credit_score) + count(total_credit_limit)
  FROM raw_credits GROUP BY customer_id
  UNION ALL SELECT 'transactions', ['customer_service', 'marketing'], customer_id, count(*), count(amount)
  FROM raw_transactions GROUP BY customer_id)
SELECT r.role_name, t.table_name, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS visible_rows,
       CAST(coalesce(sum(CASE WHEN list_contains(c.masked_for, r.role_name) THEN c.hidden END), 0) AS BIGINT) AS masked_values
FROM roles r CROSS JOIN (VALUES ('customers'), ('accounts'), ('credits'), ('transactions')) t(table_name)
LEFT JOIN (SELECT a.role_name, counted.* FROM allowed a JOIN counted USING (customer_id)) c
  ON c.role_name = r.role_name AND c.table_name = t.table_name
GROUP BY r.role_name, t.table_name
"""


def seed_role_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The role mapping table after appending the literal seed pairs."""
    store = TableStore(spark, new_work_dir(spark, "seed_role_mapping"))
    mapping = read_table(spark, data_dir, "role_mapping").select(*columns(ROLE_MAPPING))
    store.publish(mapping, "security", "role_mapping")
    store.insert_values("security", "role_mapping", SEED_ROLE_PAIRS)
    return store.read("security", "role_mapping")


SEEDED_ROLE_MAPPING_SQL = """
SELECT role_name, customer_id FROM role_mapping
UNION ALL SELECT * FROM (VALUES ('sales_team', 'CUST001'), ('sales_team', 'CUST002'),
                                ('marketing_team', 'CUST003')) v(role_name, customer_id)
"""
