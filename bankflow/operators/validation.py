"""Rules that rows of the feeds must keep, checked against each other after a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankflow.operators.changes import hot_keys, join_per_key
from bankflow.operators.joins import enrich_country
from bankflow.schemas import FILE_COL

SCORES = (300, 850)


def _broken(rows: DataFrame, known: DataFrame, feed: str, rules: dict[str, Column]) -> DataFrame:
    """One row for each row of a feed and rule it breaks; ``rules`` are true where a row breaks them."""
    record = rows.columns[0]
    joined = join_per_key(rows, known, "customer_id", hot_keys(rows, "customer_id"), F.xxhash64(*rows.columns))
    names = [F.when(broken, F.lit(name)) for name, broken in ({"unknown_customer": F.isnull("is_known")} | rules).items()]
    return (joined.select(F.lit(feed).alias("feed"), F.col(record).alias("record_id"), FILE_COL,
                          F.explode(F.array_compact(F.array(*names))).alias("rule")))


def broken_rules(customers: DataFrame, transactions: DataFrame, accounts: DataFrame, credits: DataFrame,
                 countries: DataFrame) -> DataFrame:
    """Every row of the three feeds and each rule it breaks: feed, record_id, _file and rule.

    A rule isn't broken where a value it compares is NULL, but a row without
    customer_id names an unknown customer.  Each feed is read once for all its
    rules, and customers are reduced to one row each first.
    """
    known = (customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.min("customer_since").alias("first_since"), F.lit(True).alias("is_known")))
    priced = enrich_country(transactions.select("transaction_id", "customer_id", "currency", "location_country", FILE_COL),
                            countries).drop("ref_cities")
    is_card = F.lower(F.trim("account_type")) == "credit card"
    return (_broken(priced, known.drop("first_since"), "transactions", {
        "wrong_currency": F.col("location_country").isNotNull() & (F.col("currency") != F.col("ref_currency")),
    }).unionByName(_broken(
        accounts.select("account_id", "customer_id", "account_type", "open_date", "credit_limit", FILE_COL), known, "accounts", {
            "opened_early": F.col("open_date") < F.col("first_since"),
            "limit_without_card": (F.col("credit_limit") > 0) & ~is_card,
        })
    ).unionByName(_broken(
        credits.select("customer_id", "credit_score", "total_credit_limit", "total_credit_used", FILE_COL),
        known.drop("first_since"), "credits", {
            "score_range": ~F.col("credit_score").between(*SCORES),
            "used_above_limit": F.col("total_credit_used") > F.col("total_credit_limit"),
        })))
