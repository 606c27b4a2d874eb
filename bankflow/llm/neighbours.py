"""Approximate nearest neighbours by cosine, over a kd-tree of low-dimensional projections.

Vectors are scaled to length 1 and projected to a few dimensions with normally
distributed weights.  The squared distance of two projections, divided by that
of the vectors, then follows a chi-square distribution.  So vectors are looked
at in the order of their projected distance, and the search stops once it is
unlikely that a nearer one is still to come.  (Sun et al., 2014.)
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 8
LEAF_ROWS = 4096
MOST_SPLITS = 12
SAMPLE_ROWS = 20_000
STEP = 256
SEED = 5


def chi_square_limit(share: float, dimensions: int = DIMENSIONS) -> float:
    """The value below which a chi-square variable with an even number of dimensions lies with this probability."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (middle, high) if below < share else (low, middle)
    return high


@dataclass
class Tree:
    """A complete kd-tree: node ``i`` splits ``axis[i]`` at ``value[i]``; its children are 2i+1 and 2i+2."""

    axis: np.ndarray
    value: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> Tree:
        tree, groups = cls(np.zeros(2 ** depth - 1, int), np.zeros(2 ** depth - 1)), {0: points}
        for node in range(2 ** depth - 1):
            own = groups.pop(node)
            if len(own):
                tree.axis[node] = np.ptp(own, axis=0).argmax()
                tree.value[node] = np.median(own[:, tree.axis[node]])
            right = own[:, tree.axis[node]] > tree.value[node]
            groups[2 * node + 1], groups[2 * node + 2] = own[~right], own[right]
        return tree

    def leaves(self, points: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(points), int), np.arange(len(points))
        while len(self.axis) and len(node) and node[0] < len(self.axis):
            node = 2 * node + 1 + (points[rows, self.axis[node]] > self.value[node])
        return node - len(self.axis)

    def near(self, point: np.ndarray, limit: float) -> list[int]:
        """Leaves whose cells come within a squared distance of ``limit`` of a point."""
        found, todo = [], [(0, np.zeros(len(point)))]
        while todo:
            node, gaps = todo.pop()
            if node >= len(self.axis):
                found.append(node - len(self.axis))
                continue
            axis, gap = self.axis[node], point[self.axis[node]] - self.value[node]
            beyond = gaps.copy()
            beyond[axis] = max(gaps[axis], gap * gap)
            own, other = (2 * node + 2, 2 * node + 1) if gap > 0 else (2 * node + 1, 2 * node + 2)
            todo.append((own, gaps))
            if beyond.sum() <= limit:
                todo.append((other, beyond))
        return found


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64)


def search_leaf(queries: pd.DataFrame, rows: pd.DataFrame, projection: np.ndarray, k: int, limit: float) -> pd.DataFrame:
    """The ``k`` nearest rows of one leaf for each query, by the stopping test.

    ``queries`` may bring the squared distance of their ``k``-th best so far.
    """
    schema = ["query_id", "vec_id", "score"]
    if not len(queries) or not len(rows):
        return pd.DataFrame(columns=schema)
    raw, ids = _stacked(rows["embedding"]), rows["vec_id"].to_numpy()
    norms = np.sqrt((raw * raw).sum(axis=1))
    points, found = (raw / norms[:, None]) @ projection, []
    for query_id, vector, bound in zip(queries["query_id"], _stacked(queries["vector"]), queries["bound"]):
        length = np.sqrt((vector * vector).sum())
        apart = ((points - vector / length @ projection) ** 2).sum(axis=1)
        order = np.argsort(apart)
        order = order[ids[order] != query_id]
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        for at in range(0, len(order), STEP):
            if apart[order[at]] > limit * bound:
                break
            some = order[at:at + STEP]
            best_ids = np.append(best_ids, ids[some])
            best = np.append(best, (raw[some] * vector).sum(axis=1) / (norms[some] * length))
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
            if len(best) == k:
                bound = min(bound, max(0.0, 2 - 2 * best[-1]) + 1e-9)
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best}))
    return pd.concat(found)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, certainty: float = 0.95) -> DataFrame:
    """The ``k`` rows nearest to each query by cosine: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` tells which rows are
    queries.  All rows with another vec_id are candidates; ties go to the
    smaller one.  ``certainty`` is the probability with which each neighbour
    passes the stopping test.  A query_id that several rows carry is searched once.
    Vectors that are null, zero, or hold a null or non-finite component take no
    part, nor do those of another length than most.

    The tree is fitted to about ``SAMPLE_ROWS`` projections, and every row is
    indexed.  A leaf with more than ``LEAF_ROWS`` rows, such as copies of one
    vector, is dealt to several tasks.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = (vectors.select("vec_id", "embedding", is_query.alias("is_query"))
            .where(F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0)))
    lengths = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, total = (lengths["width"], lengths["count"]) if lengths else (1, 0)
    rows = rows.where(F.size("embedding") == width)
    projection = np.random.default_rng(SEED).standard_normal((width, DIMENSIONS))
    limit = chi_square_limit(certainty)

    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) * (total / (1 << 20)) < SAMPLE_ROWS)

    @F.pandas_udf("array<double>")
    def projected(embedding: pd.Series) -> pd.Series:
        return pd.Series(list(unit(_stacked(embedding)) @ projection))

    points = np.array([row[0] for row in sample.select(projected("embedding")).collect()]).reshape(-1, DIMENSIONS)
    depth = min(MOST_SPLITS, max(0, math.ceil(math.log2(max(1, total) / LEAF_ROWS))))
    tree = Tree.fit(points, depth)

    @F.pandas_udf("int")
    def leaf(embedding: pd.Series) -> pd.Series:
        return pd.Series(tree.leaves(unit(_stacked(embedding)) @ projection), dtype="int32")

    placed = rows.withColumn("leaf", leaf("embedding"))
    counts = {row["leaf"]: row["count"] for row in placed.groupBy("leaf").count().collect()}
    parts = np.array([-(-counts.get(i, 0) // LEAF_ROWS) for i in range(2 ** depth)])

    @F.pandas_udf("array<struct<leaf:int,part:int>>")
    def places(embedding: pd.Series, bound: pd.Series, own: pd.Series) -> pd.Series:
        """Parts of a query's own leaf, or of all others within reach of its bound."""
        result = []
        for point, reach, first in zip(unit(_stacked(embedding)) @ projection, bound, own):
            home = tree.leaves(point[None])[0]
            near = [home] if first else [i for i in tree.near(point, limit * reach) if i != home]
            result.append([{"leaf": int(i), "part": part} for i in near for part in range(parts[i])])
        return pd.Series(result)

    index = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.element_at(
        F.array(*[F.lit(int(max(1, n))) for n in parts]), F.col("leaf") + 1)).cast("int"))
    queries = (rows.where("is_query").groupBy(F.col("vec_id").alias("query_id"))
               .agg(F.min("embedding").alias("vector")))

    def search(asked: DataFrame, first: bool) -> DataFrame:
        dealt = (asked.withColumn("place", F.explode(places("vector", "bound", F.lit(first))))
                 .select("query_id", "vector", "bound", "place.leaf", "place.part"))
        return (dealt.groupBy("leaf", "part").cogroup(index.select("leaf", "part", "vec_id", "embedding")
                                                      .groupBy("leaf", "part"))
                .applyInPandas(lambda a, b: search_leaf(a, b, projection, k, limit),
                               "query_id long, vec_id long, score double"))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    at_home = (search(queries.withColumn("bound", F.lit(4.0)), True)
               .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).drop("rank"))
    bounds = at_home.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.greatest(2 - 2 * F.min("score"), F.lit(0.0)) + 1e-9).otherwise(4.0).alias("bound"))
    elsewhere = search(queries.join(bounds, "query_id", "left").fillna(4.0, ["bound"]), False)
    return (at_home.unionByName(elsewhere).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
