"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankflow.operators.changes import hot_keys, join_per_key
from bankflow.sources.tables import write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, root), without the roots themselves.

    ``links`` has the columns left and right.  Each step points all larger
    neighbours of a node to its smallest one, then all of its neighbours, until
    nothing changes (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014).  The steps needed grow with the logarithm of the longest
    chain.  A node with very many links is shared by all tasks.
    """
    edges = links.select(F.greatest("left", "right").alias("node"), F.least("left", "right").alias("other")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = write_and_read(_to_smallest(both, F.col("other") > F.col("node")), "components")
        edges = write_and_read(_to_smallest(larger, F.lit(True)), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.withColumnRenamed("other", "root")
        before = state


def _to_smallest(neighbours: DataFrame, moved: Column) -> DataFrame:
    """Point each node, and those of its neighbours for which ``moved`` holds, to the smallest of them all."""
    smallest = neighbours.groupBy("node").agg(F.least(F.min("other"), "node").alias("smallest"))
    joined = join_per_key(neighbours.where(moved), smallest, "node", hot_keys(neighbours, "node"), F.xxhash64("other"))
    pointed = joined.select(F.col("other").alias("node"), F.col("smallest").alias("other"))
    return pointed.unionByName(smallest.select("node", F.col("smallest").alias("other"))).where("node > other").distinct()


def linked_groups(rows: DataFrame, key: str, shared: list[Column]) -> DataFrame:
    """The group of each distinct key: keys are linked if any of their rows agree in one of the values ``shared``.

    NULL values link nothing.  Returns the key, ``group_id`` (the smallest key of
    the group) and ``group_size`` (its number of keys).  Keys are linked to the
    values they carry instead of to each other, so a value that many keys share
    costs one link for each of them.
    """
    # Keys sort before values, so that the smallest node of a group is a key.
    carried = F.explode(F.array(*[F.concat(F.lit(f"1{i}:"), value) for i, value in enumerate(shared)]))
    links = (rows.where(F.col(key).isNotNull()).select(F.concat(F.lit("0"), key).alias("left"), carried.alias("right"))
             .where(F.col("right").isNotNull()))
    roots = connected_components(links).where(F.col("node").startswith("0")).select(
        F.substring("node", 2, 2**31 - 1).alias(key), F.substring("root", 2, 2**31 - 1).alias("root"))
    keys = rows.select(key).where(F.col(key).isNotNull()).distinct()
    grouped = keys.join(roots, key, "left").select(key, F.coalesce("root", key).alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (join_per_key(grouped, sizes, "group_id", hot_keys(grouped, "group_id"), F.xxhash64(key))
            .select(key, "group_id", "group_size"))
