"""Groups of documents whose sets of word shingles are nearly equal, by an exact similarity join.

Two similar sets differ in few shingles.  If the shingles are dealt to more
segments than that, by a hash, at least one segment is the same in both.  So
each set is indexed under a signature of every segment, and only sets that share a
signature are compared.  Sets are indexed by bands of sizes, since larger sets
may differ more and need more segments.  For small sets a segment also gets
the signatures of all versions with one shingle less, which covers two
differences at once; how many segments do so is chosen by cost.  (After Deng et al., 2015.)
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankflow.llm.components import connected_components
from bankflow.llm.words import blocks, mix, word_hashes
from bankflow.llm.work import partitions, stored

BAND_RATIO = 1.5
SMALL_BUCKET = 8
HELD_ROWS = 100_000
SEEN_SETS = 1_000_000
FILTER_BITS = 1 << 23
SKETCH_BITS = 1 << 16
SHORT_SKETCH = 128  # bytes
RARE = 1e-4


class Band(NamedTuple):
    """Sets of ``low`` to ``high`` shingles: segments, how many of them allow a deletion, and spare ones."""

    low: int
    high: int
    segments: int
    deletions: int
    spare: int


def _rarely_above(mean: float, limit: int) -> bool:
    """Whether a Poisson variable exceeds ``limit`` with a probability of at most ``RARE``."""
    if mean > 100:
        return limit >= mean + 4 * math.sqrt(mean)
    term = below = math.exp(-mean)
    for i in range(1, limit + 1):
        term *= mean / i
        below += term
    return 1 - below <= RARE


def _plan(low: int, high: int, percent: int) -> Band:
    """The fewest signatures that find all similar pairs of a band.

    Pairs differ in up to ``most`` shingles; a segment covers one difference less
    than its allocation, which is 1, or 2 with deletions.  Empty segments are
    the same in many sets and are left out while allocation is to spare, so a set with
    more of them than that must be rare.
    """
    most = (100 - percent) * 2 * high // (100 + percent)
    if not most:
        return Band(low, high, 0, 0, 0)
    plans = []
    for deletions in range(4):
        for spare in range(2 + most // 2 + 4):
            segments = most + 1 + spare - deletions
            if segments < max(1, deletions):
                continue
            each = low / segments
            empty = (segments - deletions) * math.exp(-each)
            if segments == 1 or _rarely_above(empty, spare):
                plans.append((segments + deletions * high / segments, Band(low, high, segments, deletions, spare)))
                break
    return min(plans)[1] if plans else Band(low, high, most + 1, 0, 0)


@lru_cache(maxsize=4)
def size_bands(percent: int) -> tuple[list[int], list[Band]]:
    """Lowest sizes of the bands, and the bands, up to two thousand million shingles."""
    bands, low = [], 1
    while low < 1 << 31:
        high = max(low, int(low * BAND_RATIO))
        bands.append((low, high))
        low = high + 1
    return [low for low, _ in bands], [_Lazy(low, high, percent) for low, high in bands]


class _Lazy:
    """A band that is planned when a set of its size first turns up."""

    def __init__(self, low: int, high: int, percent: int):
        self.low, self.high, self.percent, self._band = low, high, percent, None

    def plan(self) -> Band:
        self._band = self._band or _plan(self.low, self.high, self.percent)
        return self._band


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; one for a text with fewer words, none without words."""
    for _, data, offsets in blocks(texts):
        hashes, bounds = word_hashes(data, offsets)
        rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for i in range(words):
            rolled = mix(rolled + hashes[i:i + len(rolled)])
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start >= words:
                yield np.unique(rolled[start:end - words + 1])
            elif end > start:
                whole = np.zeros(1, np.uint64)
                for i in range(start, end):
                    whole = mix(whole + hashes[i:i + 1])
                yield mix(whole + np.uint64(end - start))
            else:
                yield np.empty(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set of shingles."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def sketch(shingles: np.ndarray) -> np.ndarray:
    """At least one bit for each shingle and 1024 in all, each telling whether an odd number of shingles falls on it.

    Two sketches differ in no more bits than their sets differ in shingles.
    There are at most ``SKETCH_BITS``, so of even larger sets more pairs are compared by text.
    """
    bits = min(SKETCH_BITS, max(8 * SHORT_SKETCH, 1 << max(0, len(shingles) - 1).bit_length()))
    odd = np.bincount((mix(shingles ^ np.uint64(5)) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool))


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """The sketch with ``size`` bytes of the same set as a larger one."""
    while len(bits) > size:
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits


def close_sketches(left: bytes, right: bytes, most: int) -> bool:
    """Whether sketches allow their sets to differ in no more than ``most`` shingles."""
    a, b = np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)
    size = min(len(a), len(b))
    return int(np.bitwise_count(folded(a, size) ^ folded(b, size)).sum()) <= most


def may_be_similar(percent: int) -> Column:
    """Whether the sizes and short sketches of a left and a right set allow them to be similar."""
    differ = sum(F.bit_count(F.col("left_sketch")[i].bitwiseXOR(F.col("right_sketch")[i]))
                 for i in range(SHORT_SKETCH // 8))
    return ((F.least("left_size", "right_size") * 100 >= F.greatest("left_size", "right_size") * percent)
            & (differ * (100 + percent) <= (F.col("left_size") + F.col("right_size")) * (100 - percent)))


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set in its own band of sizes and in those of larger sets that it may be similar to."""
    lows, bands = size_bands(percent)
    size, found = len(shingles), []
    number = bisect_right(lows, size) - 1
    scrambled = mix(shingles + np.uint64(77))
    while number < len(lows) and (lows[number] <= size or lows[number] * percent <= 100 * size):
        band = bands[number].plan()
        if band.segments:
            segment = (scrambled >> np.uint64(33)).astype(np.int64) % band.segments
            low = np.bincount(segment, (shingles & np.uint64(0xFFFFFFFF)).astype(np.float64), band.segments)
            high = np.bincount(segment, (shingles >> np.uint64(32)).astype(np.float64), band.segments)
            sums = low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))
            places = mix(np.arange(band.segments, dtype=np.uint64) + np.uint64(number << 32))
            filled = np.bincount(segment, minlength=band.segments) > 0
            filled[:band.deletions] = True
            if (~filled).sum() > band.spare:
                filled[:] = True
            found.append(mix(sums + places)[filled])
            if band.deletions:
                inside = segment < band.deletions
                found.append(mix(sums[segment[inside]] - shingles[inside] + places[segment[inside]]))
            parity = np.uint64(number & 1)
            found = [*found[:-1 - bool(band.deletions)],
                     *[marks & ~np.uint64(1) | parity for marks in found[-1 - bool(band.deletions):]]]
        number += 1
    return np.concatenate(found) if found else np.empty(0, np.uint64)


@lru_cache(maxsize=1 << 16)
def spared(size: int, parity: int, percent: int) -> int:
    """How many signatures of a set are not needed to find its similar sets in one of its bands.

    Signatures suffice for the largest sets of a band, which may differ most; a
    smaller set shares more segments with those similar to it.  If it has no more
    signatures in large buckets than this, it meets them in a small one too.
    ``parity`` is the last bit of the band's number and of its signatures.
    """
    lows, bands = size_bands(percent)
    number = bisect_right(lows, size) - 1
    number += (number ^ parity) & 1
    band = bands[number].plan()
    most = (100 - percent) * 2 * band.high // (100 + percent)
    differ = size * (100 - percent) * (100 + percent) // (percent * (100 + percent))
    return (most - differ) // (2 if band.deletions else 1)


def _signed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(signature, node) of all sets; copies within a task are signed once."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            marks, nodes, size = [], [], 0
            for shingles in shingle_sets(batch.column("text"), words):
                if not len(shingles) or (node := set_id(shingles)) in seen:
                    continue
                if len(seen) < SEEN_SETS:
                    seen.add(node)
                marks.append(signatures(shingles, percent))
                nodes.append(np.full(len(marks[-1]), node))
                size += len(marks[-1])
                if size > 200_000:
                    yield _columns(signature=np.concatenate(marks).view(np.int64), node=np.concatenate(nodes))
                    marks, nodes, size = [], [], 0
            if marks:
                yield _columns(signature=np.concatenate(marks).view(np.int64), node=np.concatenate(nodes))

    return docs.select("text").mapInArrow(sign, "signature long, node long")


def _columns(**arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(values, pa.int64()) for name, values in arrays.items()})


def _bucket_rows(signature: np.ndarray, node: np.ndarray, first_is_large: bool) -> pa.RecordBatch:
    """Pairs to compare of whole buckets, and the members of large ones (without a right node)."""
    starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
    sizes = np.diff(starts, append=len(signature))
    large = sizes > SMALL_BUCKET
    large[0] |= first_is_large
    in_large, centre = np.repeat(large, sizes), np.repeat(node[starts], sizes)
    pairs = [np.stack([centre, node])[:, in_large & (centre != node)]]
    for step in range(1, SMALL_BUCKET):
        near = (signature[step:] == signature[:-step]) & ~in_large[step:]
        pairs.append(np.stack([node[:-step][near], node[step:][near]]))
    left, right = np.unique(np.sort(np.concatenate(pairs, axis=1), axis=0), axis=1)
    nothing = np.zeros(in_large.sum(), np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array(np.append(left, node[in_large])),
        pa.array(np.append(right, nothing), mask=np.append(np.zeros(len(left), bool), nothing == 0)),
        pa.array(np.append(np.zeros(len(left), np.int64), signature[in_large]))], names=["left", "right", "bucket"])


def _candidates(signed: DataFrame) -> DataFrame:
    """(left, right, bucket): all pairs of small buckets; of large ones the pairs with the first member, and the members.

    Each bucket has an order of its own, so near copies that share many buckets
    are compared with many different members, and few groups are left in parts.
    """
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signature, node, hot = np.empty(0, np.int64), np.empty(0, np.int64), False
        for batch in batches:
            signature = np.append(signature, batch.column("signature").to_numpy())
            node = np.append(node, batch.column("node").to_numpy())
            new = np.append(True, (signature[1:] != signature[:-1]) | (node[1:] != node[:-1]))
            signature, node = signature[new], node[new]
            last = int(np.searchsorted(signature, signature[-1]))
            if last:
                yield _bucket_rows(signature[:last], node[:last], hot)
                signature, node, hot = signature[last:], node[last:], False
            elif len(node) > HELD_ROWS:  # one large bucket: its first and last node are enough to go on
                yield _bucket_rows(signature[:-1], node[:-1], True)
                signature, node, hot = signature[[0, -1]], node[[0, -1]], True
        if len(node):
            yield _bucket_rows(signature, node, hot)

    order = F.col("node").bitwiseXOR(F.col("signature"))
    return (signed.repartition(partitions(signed), "signature").sortWithinPartitions("signature", order)
            .mapInArrow(match, "left long, right long, bucket long"))


def _among(keys: DataFrame) -> Callable[[str], Column]:
    """A test that holds for all values of the 64-bit column ``key``, and for few others while they are not too many.

    It looks values up in a bitmap of fixed size, one megabyte, so what Spark's
    driver collects and tasks receive doesn't grow.
    """
    place = F.pmod("key", F.lit(FILTER_BITS)) + 1
    found = (keys.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in found:
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    bits = bits.ravel()

    @F.arrow_udf("boolean")
    def among(values: pa.Array) -> pa.Array:
        at = values.to_numpy(zero_copy_only=False) % FILTER_BITS
        return pa.array(bits[at >> 3] >> (at & 7) & 1 == 1)

    return among


def _close(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those pairs (left_row, right_row, left_size, right_size and others) whose whole sketches allow them to be similar."""
    @F.arrow_udf("boolean")
    def close(left: pa.Array, right: pa.Array, sizes: pa.Array) -> pa.Array:
        most = sizes.to_numpy() * (100 - percent) // (100 + percent)
        return pa.array([close_sketches(a.as_buffer(), b.as_buffer(), m) for a, b, m in zip(left, right, most)], pa.bool_())

    return (pairs.join(sketches.toDF("left_row", "left_bits"), "left_row")
            .join(sketches.toDF("right_row", "right_bits"), "right_row")
            .where(close("left_bits", "right_bits", F.col("left_size") + F.col("right_size"))))


def _similar(pairs: DataFrame, docs: DataFrame, sets: DataFrame, sketches: DataFrame, words: int,
             percent: int) -> DataFrame:
    """Those pairs of sets (left, right) that are similar, by comparing the texts of one document of each.

    A text is sent to every comparison it takes part in.  So pairs are first
    sorted out by sizes and short sketches, and then by whole sketches, which
    take about a fiftieth of the room of the texts.
    """
    sizes = sets.select("node", "n_shingles", "sketch", "row")
    sized = (pairs.join(sizes.toDF("left", "left_size", "left_sketch", "left_row"), "left")
             .join(sizes.toDF("right", "right_size", "right_sketch", "right_row"), "right")
             .where(may_be_similar(percent))
             .select("left", "right", "left_row", "right_row", "left_size", "right_size"))
    sized = stored(_close(sized, sketches, percent).select("left", "right", "left_row", "right_row"), "similar-pairs")
    wanted = sized.select(F.explode(F.array("left_row", "right_row")).alias("row")).distinct()
    among = _among(wanted.withColumnRenamed("row", "key"))
    texts = (docs.select(F.xxhash64("doc_id", "text").alias("row"), "text").where(among("row"))
             .join(wanted, "row", "left_semi")
             .dropDuplicates(["row"]))
    both = (sized.join(texts.toDF("left_row", "left_text"), "left_row")
            .join(texts.toDF("right_row", "right_text"), "right_row")
            .select("left", "right", "left_text", "right_text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(shingle_sets(batch.column("left_text"), words),
                            shingle_sets(batch.column("right_text"), words)):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                kept.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["left", "right"]).filter(pa.array(kept, pa.bool_()))

    return both.mapInArrow(compare, "left long, right long")


def _across(in_buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets (left, right) that share a large bucket, but no root yet, and may be similar.

    Near copies meet in hundreds of buckets.  So buckets with the same smallest
    member are taken together, and each pair in them is met once.  Most members
    have that one's root by now, so only the others look for partners.
    """
    @F.arrow_udf("int")
    def unneeded(sizes: pa.Array, parities: pa.Array) -> pa.Array:
        return pa.array([spared(size, parity, percent)
                         for size, parity in zip(sizes.to_pylist(), parities.to_pylist())], pa.int32())

    in_buckets = in_buckets.withColumn("parity", F.col("bucket").bitwiseAND(1))
    bound = (in_buckets.groupBy("node", "parity").agg(F.count_distinct("bucket").alias("large")).join(sets, "node")
             .where(F.col("large") > unneeded("n_shingles", "parity")).select("node", "parity"))
    firsts = (in_buckets.groupBy("bucket")
              .agg(F.min(F.struct("node", "root")).alias("first"), F.min("root").alias("a"), F.max("root").alias("b"))
              .where("a < b").select("bucket", "first"))
    apart = (in_buckets.join(bound, ["node", "parity"], "left_semi").join(firsts, "bucket")
             .select("first", "node", "root").distinct()
             .join(sets.select("node", "n_shingles", "sketch"), "node")
             .select("first", "node", "root", "n_shingles", "sketch"))
    return (apart.where("root != first.root").toDF("first", "left", "left_root", "left_size", "left_sketch")
            .join(apart.toDF("first", "right", "right_root", "right_size", "right_sketch"), "first")
            .where("left_root != right_root and (left < right or right_root = first.root)")
            .where(may_be_similar(percent))
            .select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right")).distinct())


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar texts: doc_id, n_shingles, component_id, row, root.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space.  A
    document's set holds its distinct runs of ``words`` words, or the whole
    text if it has fewer.  Two documents link if their sets' intersection is at
    least ``percent`` hundredths of their union.  component_id is the smallest
    doc_id that links lead to.  A null text or one without words has no
    shingles and stays alone.  Rows that share a doc_id are documents of their
    own; rows with a null doc_id are grouped, but name no component.  ``row`` is
    a hash of doc_id and text, and ``root`` the same for all documents of a group.

    Equal sets are compared once.  Large buckets are first linked to one
    member each; what this leaves apart is then compared between the groups.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_id(s) if len(s) else None, sketch(s)) for s in shingle_sets(batch.column("text"), words)]
            size, node, bits = zip(*found) if found else ((), (), ())
            short = [folded(b, SHORT_SKETCH).view(np.int64) for b in bits]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), pa.array(size, pa.int64()),
                                              pa.array(node, pa.int64()), pa.array(short, pa.list_(pa.int64())),
                                              pa.array([b.tobytes() for b in bits], pa.binary())],
                                             names=["doc_id", "row", "n_shingles", "node", "sketch", "bits"])

    members = stored(docs.withColumn("row", F.xxhash64("doc_id", "text")).mapInArrow(
        describe, "doc_id long, row long, n_shingles long, node long, sketch array<long>, bits binary"), "shingle-sets")
    sets = (members.where("node is not null").groupBy("node")
            .agg(F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch"), F.min("row").alias("row")))
    sketches = members.join(sets.select("row"), "row", "left_semi").select("row", "bits").dropDuplicates(["row"])

    found = stored(_candidates(_signed(docs, words, percent)), "candidates")
    pairs = found.where("right is not null").select("left", "right").distinct()
    links = stored(_similar(pairs, docs, sets, sketches, words, percent), "links")
    roots = connected_components(links)

    in_buckets = (found.where("right is null").select("bucket", F.col("left").alias("node"))
                  .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    across = _across(in_buckets, sets, percent).join(pairs, ["left", "right"], "left_anti")
    more = stored(_similar(across, docs, sets, sketches, words, percent), "links")
    if not more.isEmpty():
        roots = connected_components(links.unionByName(more))

    grouped = members.drop("sketch", "bits").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(smallest, "root", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "row", "root"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of :func:`near_duplicates`, the one with the smallest doc_id, with all its columns.

    Of rows that repeat both doc_id and text one stays.  Documents without
    words are in no group and stay.
    """
    groups = near_duplicates(docs, words, percent)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = groups.where("root is not null").groupBy("root").agg(F.min_by("row", order).alias("row")).select("row")
    kept = first.unionByName(groups.where("root is null").select("row"))
    rows = docs.select(F.struct(*docs.columns).alias("document"),
                       F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row"))
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("document.*")
