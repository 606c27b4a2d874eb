"""Screening of customers against watchlist entities by normalised name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankflow.functions.rules import normalise_name


def customer_full_name(customers: DataFrame) -> DataFrame:
    """``customer_id`` and the normalised ``first_name last_name`` (NULL if either is NULL)."""
    full = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    return customers.select("customer_id", normalise_name(full).alias("name_key"))


def watchlist_name_screening(customers: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Distinct (customer_id, entity_id) pairs whose normalised names are equal.

    ``risk_category`` is the greatest among the matching watchlist rows.
    Both sides are reduced to distinct names per id before the equi-join on
    the name, so repeated deliveries never multiply the join.  A pair can match
    by several names only if both sides have several, so only the pairs of
    those are grouped; all others are in the result as the join finds them.
    """
    c = customer_full_name(customers).where(F.col("name_key").isNotNull()).distinct()
    w = (watchlists.select("entity_id", normalise_name("entity_name").alias("name_key"), "risk_category")
         .where(F.col("name_key").isNotNull())
         .groupBy("entity_id", "name_key").agg(F.max("risk_category").alias("risk_category")))
    pairs = _with_several(c, "customer_id").join(_with_several(w, "entity_id"), "name_key")
    repeated = F.col("several_customer_id") & F.col("several_entity_id")
    columns = ["customer_id", "entity_id", "risk_category"]
    grouped = (pairs.where(repeated).groupBy("customer_id", "entity_id")
               .agg(F.max("risk_category").alias("risk_category")))
    return pairs.where(~repeated).select(*columns).unionByName(grouped)


def _with_several(names: DataFrame, key: str) -> DataFrame:
    """Names with ``several_<key>``: whether the id has more than one."""
    return names.withColumn(f"several_{key}", F.count("*").over(Window.partitionBy(key)) > 1)
