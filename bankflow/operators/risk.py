"""Per-customer risk summary for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.functions.rules import HIGH_RISK_ABOVE
from bankflow.operators.screening import customer_full_name
from bankflow.operators.versions import latest_per_key
from bankflow.functions.rules import normalise_name


def customer_risk_profile(tx: DataFrame, customers: DataFrame, watchlists: DataFrame) -> DataFrame:
    """One row per non-NULL ``customer_id`` of ``tx`` with its risk figures.

    ``transaction_count`` counts rows, ``high_risk_count`` rows above the HIGH
    threshold, ``flagged_count`` rows flagged upstream, ``total_amount`` sums
    non-NULL amounts, ``flagged_share`` is the flagged share of rows with a
    known flag, ``first_transaction`` / ``last_transaction`` bound the dates,
    and ``watchlist_hits`` counts watchlist entities whose normalised name
    equals the normalised full name of the customer's latest delivered
    record.

    The transaction figures aggregate partially before the shuffle, so a
    customer holding a large share of rows costs one row per task.  Entities
    are counted for each name before they meet customers, who have one name
    each, so a name that many of both share makes no pairs.
    """
    figures = (tx.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("transaction_count"),
                    F.count_if(F.col("amount") > HIGH_RISK_ABOVE).alias("high_risk_count"),
                    F.count_if(F.col("is_flagged")).alias("flagged_count"),
                    F.sum("amount").alias("total_amount"),
                    F.avg(F.col("is_flagged").cast("double")).alias("flagged_share"),
                    F.min("transaction_date").alias("first_transaction"),
                    F.max("transaction_date").alias("last_transaction")))
    names = customer_full_name(latest_per_key(customers, "customer_id")).where(F.col("name_key").isNotNull())
    entities = (watchlists.select("entity_id", normalise_name("entity_name").alias("name_key"))
                .where(F.col("name_key").isNotNull()).distinct())
    hits = (names.join(entities.groupBy("name_key").agg(F.count("entity_id").alias("watchlist_hits")), "name_key")
            .select("customer_id", "watchlist_hits"))
    return (figures.join(hits, "customer_id", "left")
            .withColumn("watchlist_hits", F.coalesce(F.col("watchlist_hits"), F.lit(0).cast("bigint"))))
