"""Risk banding of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.functions.rules import HIGH_RISK_ABOVE, risk_level
from bankflow.schemas import TRANSACTIONS, columns

BUSINESS = columns(TRANSACTIONS)


def score_transactions(tx: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 12 business columns (plus any in ``keep``) and ``risk_level``."""
    return tx.select(*BUSINESS, *(keep or []), risk_level("amount").alias("risk_level"))


def score_transactions_rounded(tx: DataFrame) -> DataFrame:
    """``transaction_id``, ``amount`` and the band of the amount rounded to a whole number."""
    return tx.select("transaction_id", "amount", risk_level("amount", round_amount=True).alias("risk_level"))


def high_risk_alerts(tx: DataFrame) -> DataFrame:
    """One alert per transaction row above the HIGH threshold; NULL amounts never alert."""
    return (tx.where(F.col("amount") > HIGH_RISK_ABOVE)
            .select("transaction_id", "customer_id", "transaction_date", "amount", "currency",
                    "is_flagged", "_file"))


def risk_band_counts(tx: DataFrame) -> DataFrame:
    """Transactions and summed amounts per customer and risk band.

    Every row counts, repeats included; NULL customer ids form one group.
    The aggregation is partial on the map side, so a customer holding a
    large share of all rows reaches the shuffle as one row per map task and
    per band: hot customers do not concentrate data on one reducer.
    """
    return (tx.select("customer_id", "amount", risk_level("amount").alias("risk_level"))
            .groupBy("customer_id", "risk_level")
            .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_amount")))
