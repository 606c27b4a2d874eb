"""Compressing vectors to short codes by product quantisation.

Vectors are cut into parts, and each part is replaced by the index of the
nearest entry in a small codebook for its place.  Codebooks are learned from
the distinct parts of all vectors.  Sorted, these form a trie: parts that begin
with the same components share the distances summed up over them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.llm.work import partitions, stored

SCALE = 4096
LARGEST = 1 << 24  # of a scaled component; keeps sums of squares within 64 bits


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each part, ties to the lowest, and the squared distance to it.

    ``parts`` are distinct rows in lexicographic order.  The trie of their
    components is walked depth first; each node carries the distances of its
    path to all entries, and parts that are alone below a node are finished
    at once.
    """
    index, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    nodes = [(0, len(parts), 0, np.zeros(len(entries), np.int64))] if len(parts) else []
    while nodes:
        first, last, depth, path = nodes.pop()
        values = parts[first:last, depth]
        starts = np.append(0, np.flatnonzero(np.diff(values)) + 1)
        sizes = np.diff(starts, append=last - first)
        paths = path + (values[starts, None] - entries[:, depth]) ** 2
        leaves = starts[sizes == 1] + first
        rest, other = parts[leaves, depth + 1:], entries[:, depth + 1:]
        total = paths[sizes == 1] + (rest ** 2).sum(axis=1)[:, None] - 2 * rest @ other.T + (other ** 2).sum(axis=1)
        index[leaves] = total.argmin(axis=1)
        distance[leaves] = total.min(axis=1)
        shared = np.flatnonzero(sizes > 1)
        nodes += [(first + starts[i], first + starts[i] + sizes[i], depth + 1, paths[i]) for i in shared[::-1]]
    return index, distance


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def _entry_sums(tries: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """For each place and entry, the number of vectors whose part is nearest to it and the sum of these parts."""
    width = codebooks.shape[2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*codebooks.shape[:2], width + 1), np.int64)
        for batch in batches:
            places, copies = batch.column("place").to_numpy(), batch.column("copies").to_numpy()
            parts = _matrix(batch.column("part"))
            for place in np.unique(places):
                here = places == place
                index, _ = nearest_entries(parts[here], codebooks[place])
                counted = np.hstack([copies[here, None], parts[here] * copies[here, None]])
                np.add.at(sums[place], index, counted)
        place, entry = np.nonzero(sums[:, :, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.array(entry), pa.array(list(sums[place, entry]), pa.list_(pa.int64()))],
            names=["place", "entry", "sums"])

    totals = [F.sum(F.col("sums")[i]).alias(f"sum{i}") for i in range(width + 1)]
    return tries.mapInArrow(assign, "place long, entry long, sums array<long>").groupBy("place", "entry").agg(*totals)


def compress_vectors(vectors: DataFrame, places: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Codes of all vectors: vec_id, code, error, label_error, codebooks_sha256.

    Components are scaled by 4096 and rounded down.  Codebooks start as the
    parts of the ``entries`` smallest vec_ids and are moved ``rounds`` times to
    the rounded means of the parts nearest to them.  ``code`` has two hex digits
    for each place, ``error`` is the squared distance to the coded vector, and
    ``label_error`` its sum over all vectors with the same label.

    Vectors that are null, or hold null or non-finite components, are left out,
    as are those whose length isn't that of the smallest vec_id.  A length that
    ``places`` doesn't divide is filled up with zeros.  Scaled components beyond
    2**24 count as that.  Repeated rows stay, and other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.least(F.greatest(
        F.floor(x.cast("double") * SCALE), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))
    kept = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite).select(
        "vec_id", "label", whole.alias("vector"))
    by_id = [F.col("vec_id").asc_nulls_last(), F.col("vector")]
    shape = kept.orderBy(by_id).select(F.size("vector").alias("length")).first()
    length = shape["length"] if shape else places
    width = -(-length // places)
    fill = F.array_repeat(F.lit(0), width * places - length)
    kept = kept.where(F.size("vector") == length).withColumn("vector", F.concat("vector", fill))
    start = np.array([row["vector"] for row in kept.orderBy(by_id).limit(entries).collect()], np.int64)
    codebooks = start.reshape(-1, places, width).transpose(1, 0, 2).copy()

    cut = F.array(*[F.slice("vector", 1 + i * width, width) for i in range(places)])
    tries = stored(kept.select(F.posexplode(cut).alias("place", "part"))
                   .groupBy("place", "part").agg(F.count("*").alias("copies"))
                   .repartitionByRange(partitions(vectors), "place", "part")
                   .sortWithinPartitions("place", "part"), "vector-parts")
    for _ in range(rounds):
        for place, entry, count, *sums in _entry_sums(tries, codebooks).collect():
            codebooks[place, entry] = np.array(sums) // count
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _matrix(batch.column("vector")).reshape(-1, places, width)
            codes, errors = np.empty((len(parts), places), np.uint8), np.zeros(len(parts), np.int64)
            for place in range(places):
                distinct, owner = np.unique(parts[:, place], axis=0, return_inverse=True)
                index, distance = nearest_entries(distinct, codebooks[place])
                codes[:, place] = index[owner]
                errors += distance[owner]
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), batch.column("label"), pa.array([code.tobytes().hex() for code in codes], pa.string()),
                pa.array(errors)], names=["vec_id", "label", "code", "error"])

    types = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    coded = stored(kept.mapInArrow(
        encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"), "vector-codes")
    # Stored, so that adaptive execution can split a label that many vectors share.
    totals = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
