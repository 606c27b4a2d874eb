"""Mixing sources to target weights with a limit on how often a document repeats.

Targets come from capped water-filling: sources share the total by weight, a
source that would repeat too often stops at its cap, and what it can't take
is shared anew by the others.  Each document is then taken a whole number of
times, plus once more for a seeded selection that makes up the fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankflow.llm.work import stored

BUCKETS = 256


def word_count(text: Column) -> Column:
    """Words of a text: runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources of ``sizes`` (one row each) the weights in turn, by code point, null last."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sizes.withColumn("weight", F.element_at(F.array([F.lit(float(w)) for w in weights]), turn + 1))


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: its part of ``share`` times all sizes, at most ``max_epochs`` times its size.

    ``sources`` has source, source_size and weight (above 0).  A source reaches
    its cap in the order of cap per weight, so running sums in that order give
    the level at which the rest is shared.
    """
    every = Window.partitionBy()
    order = Window.orderBy("fill", F.col("source").asc_nulls_last())
    cap = F.col("source_size") * F.lit(float(max_epochs))
    levels = (sources.withColumn("cap", cap).withColumn("fill", F.col("cap") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(every) * F.lit(float(share)))
              .withColumn("capped", F.sum("cap").over(order) - F.col("cap"))
              .withColumn("open", F.sum("weight").over(every) - F.sum("weight").over(order) + F.col("weight"))
              .withColumn("level", (F.col("total") - F.col("capped")) / F.col("open"))
              # The first source whose cap lies above its level sets the level; later ones give lower values.
              .withColumn("level", F.max(F.when(F.col("level") < F.col("fill"), F.col("level"))).over(every)))
    target = F.when(F.col("level").isNull(), F.col("cap")).otherwise(
        F.least("cap", F.col("level") * F.col("weight")))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def _extra_buckets(cells: pd.DataFrame) -> pd.DataFrame:
    """For one source, how many hash buckets of each size class are taken once more.

    Classes go from large documents to small ones, and what one class takes
    too much or too little is made up by the next.
    """
    fraction, owed = cells["fraction"].iloc[0], 0.0
    taken = []
    for size_class, group in cells.sort_values(["size_class", "bucket"]).groupby("size_class", sort=False):
        owed += fraction * group["words"].sum()
        running = [0, *group["words"].cumsum()]
        best = min(range(len(running)), key=lambda i: abs(running[i] - owed))
        owed -= running[best]
        taken.append((size_class, int(group["bucket"].iloc[best - 1]) if best else -1))
    result = pd.DataFrame(taken, columns=["size_class", "last_bucket"])
    result["source"] = cells["source"].iloc[0]
    return result[["source", "size_class", "last_bucket"]]


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0, max_epochs: float = 2.0,
                seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Adds size (words), source_size, target (of its source, in words) and
    repetitions to the columns of ``docs``, which must not have these names.
    A null source is a source of its own.  A null or empty text has size 0 and
    may be taken or not; a source of such texts has target 0.  Rows that repeat
    a document count each, and are taken alike.  The same rows and seed give
    the same mix, however they are partitioned.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    sized = docs.withColumn("size", word_count(F.col("text")))
    cell = [F.col("source"), (-F.floor(F.log2(F.col("size") + 1))).cast("int").alias("size_class"),
            F.pmod(key, F.lit(BUCKETS)).cast("int").alias("bucket")]
    cells = sized.groupBy(*cell).agg(F.sum("size").alias("words"))
    sizes = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = (water_fill(cycled_weights(sizes, weights), share, max_epochs)
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                           .otherwise(0.0))
               .select("source", "source_size", "target", F.floor("epochs").cast("int").alias("whole"),
                       (F.col("epochs") - F.floor("epochs")).alias("fraction")))
    named = targets.withColumnRenamed("source", "_source")
    extra = (cells.join(named, F.col("source").eqNullSafe(F.col("_source")))
             .select("source", "size_class", "bucket", "words", "fraction")
             .groupBy("source").applyInPandas(_extra_buckets, "source string, size_class int, last_bucket int"))
    classes = extra.groupBy("source").agg(
        F.map_from_entries(F.collect_list(F.struct("size_class", "last_bucket"))).alias("last_buckets"))
    plan = (classes.join(named, F.col("source").eqNullSafe(F.col("_source")))
            .select("_source", "source_size", "target", "whole", "last_buckets"))
    # A stored table has a known size, so Spark broadcasts it if it is small and documents stay where they are.
    plan = stored(plan, "source-mix")
    once_more = F.pmod(key, F.lit(BUCKETS)) <= F.element_at(
        "last_buckets", (-F.floor(F.log2(F.col("size") + 1))).cast("int"))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("repetitions", F.col("whole") + once_more.cast("int"))
            .drop("_source", "whole", "last_buckets"))
