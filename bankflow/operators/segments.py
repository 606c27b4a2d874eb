"""Segments of rows with similar numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankflow.sources.tables import write_and_read

# Starts that are tried until every segment has members.
STARTS = 10


def _usable(features: Sequence[str]) -> Column:
    """Whether a row has a finite number in each feature."""
    return F.forall(F.array(*[F.col(c).cast("double") for c in features]), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def segment_centres(rows: DataFrame, features: Sequence[str], segments: int) -> DataFrame:
    """The centres of k-means segments: ``segment`` (from 1), and ``centre``, ``mean`` and ``deviation`` with one value per feature.

    Features count alike: each is scaled to mean 0 and standard deviation 1.
    Centres are in that scale; ``mean`` and ``deviation`` lead back from it.
    Equal combinations of features are counted first and weigh by their number.
    There are fewer segments only if there are fewer different combinations.
    """
    usable = rows.where(_usable(features)).select(*[F.col(c).cast("double").alias(c) for c in features])
    counted = write_and_read(usable.groupBy(*features).agg(F.count("*").cast("double").alias("weight")), "segments")
    spread = usable.agg(*[F.avg(c).alias(f"mean_{c}") for c in features], *[F.stddev_pop(c).alias(f"deviation_{c}") for c in features]).first()
    mean = [spread[f"mean_{c}"] for c in features]
    deviation = [spread[f"deviation_{c}"] or 1.0 for c in features]
    schema = "segment int, centre array<double>, mean array<double>, deviation array<double>"
    wanted = min(segments, counted.limit(segments).count())
    if wanted == 0:
        return rows.sparkSession.createDataFrame([], schema)
    if wanted < segments or counted.limit(segments + 1).count() == segments:
        found = [[(row[c] - m) / d for c, m, d in zip(features, mean, deviation)] for row in counted.limit(segments).collect()]
    else:
        scaled = counted.select("weight", array_to_vector(_scaled(features, mean, deviation)).alias("features"))
        for seed in range(STARTS):
            # Random starts are different combinations, which the other way of starting doesn't ensure.
            model = KMeans(k=segments, seed=seed, maxIter=200, tol=1e-5, weightCol="weight",
                           initMode="k-means||" if seed == 0 else "random").fit(scaled)
            if len(model.clusterCenters()) == segments and all(model.summary.clusterSizes):
                break
        else:
            raise ValueError(f"found no {segments} segments in {STARTS} starts")
        found = [centre.tolist() for centre in model.clusterCenters()]
    return rows.sparkSession.createDataFrame([(i, centre, mean, deviation) for i, centre in enumerate(found, 1)], schema)


def _scaled(features: Sequence[str], mean: Sequence[float], deviation: Sequence[float]) -> Column:
    return F.array(*[(F.col(c).cast("double") - F.lit(m)) / F.lit(d) for c, m, d in zip(features, mean, deviation)])


def assign_segments(rows: DataFrame, features: Sequence[str], centres: DataFrame) -> DataFrame:
    """Each row with the ``segment`` whose centre is nearest, NULL if a feature is NULL, NaN or infinite.

    There is one centre per segment, so they become part of the expression.
    """
    known = centres.orderBy("segment").collect()
    if not known:
        return rows.withColumn("segment", F.lit(None).cast("int"))
    scaled = _scaled(features, known[0]["mean"], known[0]["deviation"])
    near = [F.struct(sum((scaled[i] - F.lit(x)) * (scaled[i] - F.lit(x)) for i, x in enumerate(c["centre"])).alias("distance"),
                     F.lit(c["segment"]).alias("segment")) for c in known]
    return rows.withColumn("segment", F.when(_usable(features), F.array_min(F.array(*near))["segment"]))
