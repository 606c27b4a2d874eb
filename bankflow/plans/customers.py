"""Jobs over customers: cleansing, latest versions, merges, joins, views and name screening."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.functions.sql import register_bank_functions
from bankflow.operators import cleansing, joins, merge, policies, screening, versions
from bankflow.plans import REPORT_DATE
from bankflow.schemas import CUSTOMERS, FILE_COL, columns
from bankflow.sources.layout import CLUSTER_KEYS
from bankflow.sources.tables import TableStore, new_work_dir, read_table, table_path

CUSTOMER_COLUMNS = columns(CUSTOMERS)

# Cleansing as a SQL expression list over a customers relation, shared by
# the reference SQL below.
_CLEAN_FIRST = "regexp_replace(first_name, '[^a-zA-Z0-9]', '', 'g')"
_CLEAN_LAST = "replace(last_name, ' ', '')"
_CLEAN_DOB = ("CASE WHEN date_of_birth IS NULL OR year(DATE '{d}') - year(date_of_birth) > 100 "
              "OR year(DATE '{d}') - year(date_of_birth) < 0 "
              "THEN CAST(customer_since - INTERVAL 18 YEAR AS DATE) ELSE date_of_birth END")
_CLEAN_DOB_SQL = _CLEAN_DOB.format(d=REPORT_DATE.isoformat())
CLEANSED_COLUMNS_SQL = f"""customer_id, {_CLEAN_FIRST} AS first_name, {_CLEAN_LAST} AS last_name,
       {_CLEAN_DOB_SQL} AS date_of_birth, gender, email, phone_number, address, city, country,
       occupation, income_bracket, customer_since"""


def preview_dob(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Cleansed birth dates next to customer names."""
    return cleansing.preview_dob(read_table(spark, data_dir, "raw_customers"), as_of)


PREVIEW_DOB_SQL = f"""
SELECT customer_id, first_name, last_name, {_CLEAN_DOB_SQL} AS cleansed_dob FROM raw_customers
"""


def preview_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names cleaned with the first-name rule, both of them."""
    return cleansing.preview_names(read_table(spark, data_dir, "raw_customers"))


PREVIEW_NAMES_SQL = """
SELECT customer_id, regexp_replace(first_name, '[^a-zA-Z0-9]', '', 'g') AS first_name_cleaned,
       regexp_replace(last_name, '[^a-zA-Z0-9]', '', 'g') AS last_name_cleaned
FROM raw_customers
"""


def cleanse_customers(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The 13 customer columns, cleansed."""
    customers = read_table(spark, data_dir, "raw_customers").select(*CUSTOMER_COLUMNS)
    return cleansing.cleanse_customers(customers, as_of)


CLEANSED_CUSTOMERS_SQL = f"""
SELECT {CLEANSED_COLUMNS_SQL}
FROM raw_customers
"""


def cleanse_and_merge_customers(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Cleanse the staging customers and publish them as the new staging snapshot.

    Merging the cleansed copy back into the same table by key updates every
    row from its own cleansed values, so the merge reduces to cleansing each
    row; the result is written as a new snapshot and the table repointed.
    """
    store = TableStore(spark, new_work_dir(spark, "cleanse_and_merge_customers"))
    current = store.register(table_path(data_dir, "staged_customers"), "staging", "customers")
    return store.publish(cleansing.cleanse_customers(current, as_of), "staging", "customers")


CLEANSED_STAGING_SQL = f"""
SELECT {CLEANSED_COLUMNS_SQL}, _file, _promoted_at
FROM staged_customers
"""


def latest_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest delivered version of each customer."""
    return versions.latest_per_key(read_table(spark, data_dir, "raw_customers"), "customer_id")


_LATEST_CUSTOMER_ORDER = ("_loaded_at DESC, _file DESC, " + ", ".join(
    f"{c} DESC NULLS LAST" for c in CUSTOMER_COLUMNS if c != "customer_id"))

LATEST_CUSTOMER_SNAPSHOT_SQL = f"""
SELECT customer_id, first_name, last_name, date_of_birth, gender, email, phone_number, address, city,
       country, occupation, income_bracket, customer_since, _file, _loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_LATEST_CUSTOMER_ORDER}) AS rn
      FROM raw_customers)
WHERE rn = 1
"""


def newest_deliveries(raw: DataFrame) -> DataFrame:
    """Merge source: the latest raw row per customer, plus each NULL-key raw row."""
    keyed = versions.latest_per_key(raw, "customer_id")
    return keyed.unionByName(raw.where(F.col("customer_id").isNull()))


def merge_upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newest raw version of each customer into the staging customers table."""
    merged_columns = CUSTOMER_COLUMNS + [FILE_COL]
    store = TableStore(spark, new_work_dir(spark, "merge_upsert_customers"))
    target = read_table(spark, data_dir, "staged_customers").select(*merged_columns)
    source = newest_deliveries(read_table(spark, data_dir, "raw_customers")).select(*merged_columns)
    merged = merge.merge_upsert(target, source, "customer_id", merged_columns, validate=False)
    return store.publish(merged, "staging", "customers")


_MERGED_COLUMNS = ", ".join(CUSTOMER_COLUMNS[1:] + [FILE_COL])
_SRC_COLUMNS = ", ".join(f"s.{c}" for c in CUSTOMER_COLUMNS[1:] + [FILE_COL])
MERGE_UPSERT_CUSTOMERS_SQL = f"""
WITH src AS (
  SELECT * FROM ({LATEST_CUSTOMER_SNAPSHOT_SQL})
  UNION ALL SELECT customer_id, first_name, last_name, date_of_birth, gender, email, phone_number, address,
                   city, country, occupation, income_bracket, customer_since, _file, _loaded_at
            FROM raw_customers WHERE customer_id IS NULL)
SELECT t.customer_id, {_SRC_COLUMNS} FROM staged_customers t JOIN src s ON t.customer_id = s.customer_id
UNION ALL
SELECT t.customer_id, {', '.join('t.' + c for c in CUSTOMER_COLUMNS[1:] + [FILE_COL])}
FROM staged_customers t WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.customer_id = t.customer_id)
UNION ALL
SELECT s.customer_id, {_SRC_COLUMNS}
FROM src s WHERE NOT EXISTS (SELECT 1 FROM staged_customers t WHERE s.customer_id = t.customer_id)
"""


def bank_sql_functions(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Cleansing and risk functions called by name from SQL over customers and transactions."""
    register_bank_functions(spark, as_of)
    read_table(spark, data_dir, "raw_customers").createOrReplaceTempView("bank_customers")
    read_table(spark, data_dir, "raw_transactions").createOrReplaceTempView("bank_transactions")
    return spark.sql("""
        SELECT c.customer_id,
               transform_first_name(c.first_name) AS first_name_cleaned,
               transform_last_name(c.last_name) AS last_name_cleaned,
               clean_dob(c.customer_since, c.date_of_birth) AS cleansed_dob,
               coalesce(h.high_risk_count, 0) AS high_risk_count
        FROM bank_customers c
        LEFT JOIN (SELECT customer_id, count(*) AS high_risk_count
                   FROM bank_transactions
                   WHERE risk_level(amount) = 'HIGH'
                   GROUP BY customer_id) h
          ON c.customer_id = h.customer_id""")


BANK_SQL_FUNCTIONS_SQL = f"""
SELECT c.customer_id, {_CLEAN_FIRST.replace('first_name', 'c.first_name')} AS first_name_cleaned,
       {_CLEAN_LAST.replace('last_name', 'c.last_name')} AS last_name_cleaned,
       {_CLEAN_DOB_SQL.replace('date_of_birth', 'c.date_of_birth').replace('customer_since', 'c.customer_since')}
         AS cleansed_dob,
       coalesce(h.n, 0) AS high_risk_count
FROM raw_customers c
LEFT JOIN (SELECT customer_id, count(*) AS n FROM raw_transactions WHERE amount > 1000 GROUP BY customer_id) h
  ON c.customer_id = h.customer_id
"""


def customers_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers joined to their accounts, published clustered by customer and account type."""
    joined = joins.customers_accounts(read_table(spark, data_dir, "raw_customers"),
                                      read_table(spark, data_dir, "raw_accounts"))
    store = TableStore(spark, new_work_dir(spark, "customers_accounts"))
    return store.publish(joined, "analytics", "customers_accounts", cluster_by=CLUSTER_KEYS["customers_accounts"])


CUSTOMERS_ACCOUNTS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, c.date_of_birth, c.gender, c.email, c.phone_number,
       c.income_bracket, c.customer_since, a.account_id, a.currency, a.credit_limit, a.account_type
FROM raw_customers c JOIN raw_accounts a ON c.customer_id = a.customer_id
"""


def cleansed_customers_accounts(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Cleansed customers joined to their accounts."""
    return joins.cleansed_customers_accounts(read_table(spark, data_dir, "raw_customers"),
                                             read_table(spark, data_dir, "raw_accounts"), as_of)


CLEANSED_CUSTOMERS_ACCOUNTS_SQL = f"""
SELECT c.customer_id, c.first_name, c.last_name, c.date_of_birth, a.account_id, a.account_type,
       a.account_status, a.current_balance
FROM ({CLEANSED_CUSTOMERS_SQL}) c JOIN raw_accounts a ON c.customer_id = a.customer_id
"""


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that no customer record carries."""
    return joins.orphan_accounts(read_table(spark, data_dir, "raw_accounts"),
                                 read_table(spark, data_dir, "raw_customers"))


ORPHAN_ACCOUNTS_SQL = """
SELECT account_id, customer_id, account_type, account_status, open_date, current_balance, currency,
       credit_limit, _file
FROM raw_accounts a
WHERE NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = a.customer_id)
"""


def shared_customers_view(spark: SparkSession, data_dir: str, view: str = "shared_customers",
                          role: str | None = None) -> DataFrame:
    """All 13 customer columns behind a named view for other consumers.

    The view itself hides nothing.  Read with a ``role``, the policies bound
    to customers apply: the role's row filter and column masks.
    """
    read_table(spark, data_dir, "raw_customers").select(*CUSTOMER_COLUMNS).createOrReplaceTempView(view)
    shared = spark.table(view)
    if role is None:
        return shared
    return policies.governed_view(spark, shared, "customers", read_table(spark, data_dir, "role_mapping"), role)


SHARED_CUSTOMERS_SQL = f"SELECT {', '.join(CUSTOMER_COLUMNS)} FROM raw_customers"


def watchlist_name_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose normalised full name equals a watchlist entity's name."""
    return screening.watchlist_name_screening(read_table(spark, data_dir, "raw_customers"),
                                              read_table(spark, data_dir, "raw_watchlists"))


_NORMALISED = "trim(regexp_replace(lower({x}), '\\s+', ' ', 'g'))"
WATCHLIST_SCREENING_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id, {_NORMALISED.format(x="first_name || ' ' || last_name")} AS k
           FROM raw_customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL),
     w AS (SELECT entity_id, {_NORMALISED.format(x="entity_name")} AS k, risk_category
           FROM raw_watchlists WHERE entity_name IS NOT NULL)
SELECT c.customer_id, w.entity_id, max(w.risk_category) AS risk_category
FROM c JOIN w ON c.k = w.k
GROUP BY c.customer_id, w.entity_id
"""


def inject_missing_values(spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 7) -> DataFrame:
    """Blank about ``rate`` of first names and, independently, of birth dates."""
    return cleansing.inject_missing(read_table(spark, data_dir, "raw_customers"),
                                    ["first_name", "date_of_birth"], rate, seed)
