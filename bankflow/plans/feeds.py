"""Jobs that write feeds out as landed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.schemas import FEED_SCHEMAS, FILE_COL, LOADED_AT, TRANSACTIONS, columns
from bankflow.sources.feeds import export_csv, read_csv
from bankflow.sources.tables import new_work_dir, read_table


def export_feeds_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw transactions as headed CSV into a landing folder and read them back.

    The rows read back equal the input as a multiset: NULL stays distinct
    from the empty string, edge spaces, quotes, commas and Unicode survive,
    timestamps keep microseconds and doubles their exact values.
    """
    tx = read_table(spark, data_dir, "raw_transactions").select(*columns(TRANSACTIONS))
    landing = f"{new_work_dir(spark, 'export_feeds_csv')}/landing/transactions/export"
    export_csv(tx, landing)
    return read_csv(spark, landing, TRANSACTIONS)


EXPORTED_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, transaction_date, amount, currency, transaction_type, channel,
       merchant_name, merchant_category, location_country, location_city, is_flagged
FROM raw_transactions
"""


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw feed: landed files and rows loaded, first and last load time, and the latest file.

    Only the lineage columns are read, and each table reduces to one row in
    a single aggregation, so checking freshness costs a scan of two columns.
    """
    parts = []
    for feed in FEED_SCHEMAS:
        raw = read_table(spark, data_dir, f"raw_{feed}").select(FILE_COL, LOADED_AT)
        parts.append(raw.agg(
            F.count_distinct(FILE_COL).alias("raw_files"),
            F.count(F.lit(1)).alias("raw_rows"),
            F.min(LOADED_AT).alias("first_load"),
            F.max(LOADED_AT).alias("last_load"),
            F.max(F.struct(LOADED_AT, FILE_COL))[FILE_COL].alias("latest_file"),
        ).select(F.lit(feed).alias("feed"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


FEED_FRESHNESS_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, count(DISTINCT _file) AS raw_files, count(*) AS raw_rows,
           min(_loaded_at) AS first_load, max(_loaded_at) AS last_load,
           arg_max(_file, (_loaded_at, _file)) AS latest_file
    FROM raw_{feed}""" for feed in ("transactions", "customers", "accounts", "credits", "watchlists"))
