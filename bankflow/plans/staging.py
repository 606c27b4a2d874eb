"""Jobs over the staging customers table: pending deliveries, appends, change reports,
promotion history, truncation and data-quality checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bankflow.operators import changes, joins, versions
from bankflow.operators.cleansing import cleanse_customers
from bankflow.operators.refresh import refresh
from bankflow.plans import REPORT_DATE
from bankflow.plans.customers import CLEANSED_COLUMNS_SQL, CUSTOMER_COLUMNS
from bankflow.schemas import FILE_COL, staged_schema
from bankflow.sources.staged import StagedTable
from bankflow.sources.tables import TableStore, new_work_dir, read_table, scan_table
from bankflow.streaming.promote import promotion_history as promotion_runs


def staged_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids staged more than once, with how many distinct versions and files each has.

    A key staged with differing values makes a merge by key ambiguous, so
    these rows need review before the staging table feeds a merge.
    """
    staged = read_table(spark, data_dir, "staged_customers")
    return versions.repeated_keys(staged, "customer_id", CUSTOMER_COLUMNS)


STAGED_KEY_CONFLICTS_SQL = f"""
SELECT customer_id, count(*) AS row_count, count(DISTINCT ({', '.join(CUSTOMER_COLUMNS)})) AS version_count,
       count(DISTINCT _file) AS file_count
FROM staged_customers GROUP BY customer_id HAVING count(*) > 1
"""


def legacy_staged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customer rows whose id no raw delivery carries (for example, migrated records)."""
    staged = read_table(spark, data_dir, "staged_customers")
    raw_keys = read_table(spark, data_dir, "raw_customers").select("customer_id")
    return staged.join(raw_keys, "customer_id", "left_anti").select(*staged.columns)


LEGACY_STAGED_CUSTOMERS_SQL = """
SELECT * FROM staged_customers s
WHERE NOT EXISTS (SELECT 1 FROM raw_customers r WHERE r.customer_id = s.customer_id)
"""


def pending_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer rows of files not yet promoted to staging."""
    return changes.pending_changes(read_table(spark, data_dir, "raw_customers"),
                                read_table(spark, data_dir, "staged_customers"))


PENDING_CUSTOMERS_SQL = """
SELECT * FROM raw_customers r
WHERE NOT EXISTS (SELECT 1 FROM staged_customers s WHERE s._file = r._file)
"""


def append_pending_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending raw customer rows to the staging table by position."""
    staged_columns = CUSTOMER_COLUMNS + [FILE_COL]
    store = TableStore(spark, new_work_dir(spark, "append_pending_customers"))
    staged = read_table(spark, data_dir, "staged_customers")
    # The staging table here has the 13 customer columns and _file, so it starts as a copy.
    store.publish(staged.select(*staged_columns), "staging", "customers")
    pending = changes.pending_changes(read_table(spark, data_dir, "raw_customers"), staged)
    store.append_rows(pending.select(*staged_columns), "staging", "customers", staged_columns)
    return store.read("staging", "customers")


APPEND_PENDING_CUSTOMERS_SQL = f"""
SELECT {', '.join(CUSTOMER_COLUMNS)}, _file FROM staged_customers
UNION ALL
SELECT {', '.join(CUSTOMER_COLUMNS)}, _file FROM ({PENDING_CUSTOMERS_SQL})
"""


def join_changes_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw customer row left-joined to the pending rows on customer_id."""
    raw = read_table(spark, data_dir, "raw_customers")
    pending = changes.pending_changes(raw, read_table(spark, data_dir, "staged_customers"))
    return joins.join_changes_literal(raw, pending, "customer_id")


JOIN_CHANGES_LITERAL_SQL = f"""
SELECT r.* FROM raw_customers r LEFT JOIN ({PENDING_CUSTOMERS_SQL}) p ON r.customer_id = p.customer_id
"""


def customer_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net inserted and deleted customer rows from staging to raw."""
    return changes.table_changes(read_table(spark, data_dir, "staged_customers"),
                                 read_table(spark, data_dir, "raw_customers"),
                                 CUSTOMER_COLUMNS, "customer_id")


_ALL_CUSTOMER = ", ".join(CUSTOMER_COLUMNS)
_SAME_ROW = " AND ".join(f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in CUSTOMER_COLUMNS)
CUSTOMER_TABLE_CHANGES_SQL = f"""
WITH n AS (SELECT {_ALL_CUSTOMER}, count(*) AS c FROM raw_customers GROUP BY ALL),
     o AS (SELECT {_ALL_CUSTOMER}, count(*) AS c FROM staged_customers GROUP BY ALL),
     d AS (SELECT {', '.join(f'coalesce(n.{c}, o.{c}) AS {c}' for c in CUSTOMER_COLUMNS)},
                  coalesce(n.c, 0) - coalesce(o.c, 0) AS net
           FROM n FULL OUTER JOIN o ON {_SAME_ROW}),
     k AS (SELECT customer_id, bool_or(net > 0) AND bool_or(net < 0) AS is_update
           FROM d WHERE net <> 0 AND customer_id IS NOT NULL GROUP BY customer_id)
SELECT {', '.join('d.' + c for c in CUSTOMER_COLUMNS)},
       CASE WHEN d.net > 0 THEN 'INSERT' ELSE 'DELETE' END AS action,
       coalesce(k.is_update, false) AS is_update
FROM d LEFT JOIN k ON d.customer_id = k.customer_id, range(abs(d.net)) AS copies(i)
WHERE d.net <> 0
"""


def promotion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past promotion runs of the staging customers table, in time order."""
    return promotion_runs(read_table(spark, data_dir, "staged_customers"))


PROMOTION_HISTORY_SQL = """
SELECT _promoted_at, count(*) AS rows_promoted, count(DISTINCT _file) AS files_promoted
FROM staged_customers GROUP BY _promoted_at ORDER BY _promoted_at
"""


def customer_staging(spark: SparkSession, data_dir: str, path: str) -> StagedTable:
    """A staging customers table at ``path`` that begins with the rows staged so far."""
    table = StagedTable(spark, path, staged_schema("customers"), "customer_id")
    staged = read_table(spark, data_dir, "staged_customers")
    table.change(staged, files=staged)
    return table


def refresh_staging_customers(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The staging customers after promoting all pending files into them and cleansing the table."""
    table = customer_staging(spark, data_dir, new_work_dir(spark, "refresh_staging_customers"))
    refresh(table, read_table(spark, data_dir, "raw_customers"), lambda rows: cleanse_customers(rows, as_of))
    return table.read()


REFRESHED_CUSTOMERS_SQL = f"""
SELECT {CLEANSED_COLUMNS_SQL}, _file
FROM (SELECT {', '.join(CUSTOMER_COLUMNS)}, _file FROM staged_customers
      UNION ALL SELECT {', '.join(CUSTOMER_COLUMNS)}, _file FROM ({PENDING_CUSTOMERS_SQL}))
"""


def truncate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty a staging customers table, so that the next refresh fills it from all raw files."""
    table = customer_staging(spark, data_dir, new_work_dir(spark, "truncate_staging"))
    table.truncate()
    return table.read()


TRUNCATED_STAGING_SQL = "SELECT * FROM staged_customers WHERE false"


def scan_layer_table(spark: SparkSession, data_dir: str, layer: str = "raw", name: str = "accounts") -> DataFrame:
    """Every row of a raw or staging table, by layer and name."""
    return scan_table(spark, data_dir, layer, name)


SCAN_RAW_ACCOUNTS_SQL = "SELECT * FROM raw_accounts"
