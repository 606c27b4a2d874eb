"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.llm.work import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, root).

    ``links`` has the columns left and right.  Each round points every node's
    larger neighbours to the smallest one, then its smaller neighbours too, so
    paths shorten by a constant factor; it ends when no link changes (Kiveris
    et al., 2014).  Minimums are aggregated before the shuffle, and each round
    is written to the shared work folder.
    """
    edges = links.select(F.greatest("left", "right").alias("node"), F.least("left", "right").alias("root")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        edges = _to_smallest(both.withColumnsRenamed({"root": "other"}), "other > node")
        edges = stored(_to_smallest(edges.withColumnsRenamed({"root": "other"}), "true").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state


def _to_smallest(neighbours: DataFrame, which: str) -> DataFrame:
    """Link each node's neighbours (those that ``which`` holds for), and itself, to the smallest of them all."""
    smallest = neighbours.groupBy("node").agg(F.least(F.min("other"), "node").alias("root"))
    moved = neighbours.where(which).join(smallest, "node").select(F.col("other").alias("node"), "root")
    return moved.unionByName(smallest).where("node > root")
