"""What repeated deliveries say about each customer: the latest credit position and the history of the record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankflow.plans.customers import CUSTOMER_COLUMNS
from bankflow.schemas import FILE_COL, LOADED_AT
from bankflow.sources.tables import read_table

CREDIT_COLUMNS = ["credit_score", "total_credit_limit", "total_credit_used", "number_of_late_payments", "bankruptcies"]


def _latest(df: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of each customer's latest row, by load time, then file, then the columns themselves."""
    latest = F.max(F.struct(LOADED_AT, FILE_COL, *columns)).alias("latest")
    return df.groupBy("customer_id").agg(latest).select("customer_id", *[f"latest.{c}" for c in columns])


def customer_credit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: income bracket, number of accounts, and the latest credit record with the share of its limit used.

    Each table reduces to one row per customer before the joins, so a customer
    with very many rows weighs no more than others there.
    """
    accounts = (read_table(spark, data_dir, "raw_accounts").groupBy("customer_id")
                .agg(F.count_distinct("account_id").alias("account_count")))
    return (_latest(read_table(spark, data_dir, "raw_customers"), ["income_bracket"])
            .join(accounts, "customer_id", "left")
            .join(_latest(read_table(spark, data_dir, "raw_credits"), CREDIT_COLUMNS), "customer_id", "left")
            .select("customer_id", "income_bracket", F.coalesce("account_count", F.lit(0)).alias("account_count"),
                    *CREDIT_COLUMNS, F.try_divide("total_credit_used", "total_credit_limit").alias("utilisation")))


def _latest_sql(table: str, columns: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in [LOADED_AT, FILE_COL, *columns])
    return f"""SELECT customer_id, {', '.join(columns)} FROM {table}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {order}) = 1"""


CUSTOMER_CREDIT_PROFILE_SQL = f"""
SELECT c.customer_id, income_bracket, coalesce(n, 0) AS account_count, {', '.join(CREDIT_COLUMNS)},
       total_credit_used / nullif(total_credit_limit, 0) AS utilisation
FROM ({_latest_sql('raw_customers', ['income_bracket'])}) c
LEFT JOIN (SELECT customer_id, count(DISTINCT account_id) AS n FROM raw_accounts GROUP BY customer_id) a
       ON a.customer_id = c.customer_id
LEFT JOIN ({_latest_sql('raw_credits', CREDIT_COLUMNS)}) r ON r.customer_id = c.customer_id
"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer record, with the period in which it was valid.

    Repeated deliveries of unchanged content continue a version.  Rows of one
    load time are reduced to one before the window, which so holds at most one
    row per delivery of a customer.
    """
    content = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    deliveries = (read_table(spark, data_dir, "raw_customers").groupBy("customer_id", LOADED_AT)
                  .agg(F.max(F.struct(FILE_COL, *content)).alias("row"))
                  .select("customer_id", F.col(LOADED_AT).alias("valid_from"),
                          F.struct(*[f"row.{c}" for c in content]).alias("content")))
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    return (deliveries.withColumn("continues", F.col("content").eqNullSafe(F.lag("content").over(in_time)))
            .where("not continues")
            .withColumn("valid_to", F.lead("valid_from").over(in_time))
            .select("customer_id", "content.*", "valid_from", "valid_to", F.isnull("valid_to").alias("is_current"))
            .select(*CUSTOMER_COLUMNS, "valid_from", "valid_to", "is_current"))


_CONTENT = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
CUSTOMER_HISTORY_SQL = f"""
WITH deliveries AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id, _loaded_at
        ORDER BY _file DESC, {', '.join(f'{c} DESC NULLS LAST' for c in _CONTENT)}) = 1),
versions AS (
    SELECT * FROM deliveries
    WINDOW w AS (PARTITION BY customer_id ORDER BY _loaded_at)
    QUALIFY row_number() OVER w = 1 OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in _CONTENT)})
SELECT {', '.join(CUSTOMER_COLUMNS)}, _loaded_at AS valid_from,
       lead(_loaded_at) OVER (PARTITION BY customer_id ORDER BY _loaded_at) AS valid_to, valid_to IS NULL AS is_current
FROM versions
"""
