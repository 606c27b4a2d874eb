"""Token stores: the ids of a corpus as wavelet matrices, one per shard.

A wavelet matrix keeps a sequence of ids as one plane of bits for each bit of
an id, with the ids reordered between planes.  Counts of set bits make three
questions cheap without unpacking the shard: which id stands at a place, how
often an id occurs before a place, and where an id occurs.

A store is a folder of compressed Parquet files whose rows are shards, so
Spark writes it with its own commit protocol and reads it anywhere.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankflow.llm.tokens import slices, word_encoder
from bankflow.llm.work import partitions

SHARD_TOKENS = 1 << 22
RANK_BITS = 512

SHARD_SCHEMA = """part int, shard int, n_tokens long, doc_ids array<long>, lengths array<long>,
                  zeros array<long>, planes array<binary>, ranks array<binary>"""
_ARROW = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])


class WaveletMatrix:
    """A sequence of ids as bit planes, highest bit first, with running counts of set bits."""

    def __init__(self, length: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.length, self.zeros, self.planes, self.ranks = length, zeros, planes, ranks

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes, ranks = [], [], []
        length, largest = len(ids), int(ids.max()) if len(ids) else 0
        rest = ids.astype(np.min_scalar_type(largest))  # each level moves all ids, so small ones save time
        for level in reversed(range(largest.bit_length())):
            bits = (rest >> level) & 1 == 1
            packed = np.packbits(bits, bitorder="little")
            counts = np.bitwise_count(np.pad(packed, (0, -len(packed) % (RANK_BITS // 8))))
            per_block = counts.reshape(-1, RANK_BITS // 8).sum(axis=1, dtype=np.uint32)
            zeros.append(int(length - per_block.sum()))
            planes.append(packed.tobytes())
            ranks.append((np.cumsum(per_block, dtype=np.uint32) - per_block).astype("<u4").tobytes())
            ones = pa.BooleanArray.from_buffers(pa.bool_(), length, [None, pa.py_buffer(packed)])
            moved = pa.array(rest)
            rest = np.concatenate([moved.filter(pc.invert(ones)).to_numpy(), moved.filter(ones).to_numpy()])
        return cls(length, zeros, planes, ranks)

    def _bits(self, level: int) -> np.ndarray:
        packed = np.frombuffer(self.planes[level], np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").astype(bool)

    def _ones(self, level: int, place: int) -> int:
        """Set bits of a plane before ``place``."""
        block = place // RANK_BITS
        counted = np.frombuffer(self.ranks[level], "<u4")
        if block == len(counted):
            return self.length - self.zeros[level]
        packed = np.frombuffer(self.planes[level], np.uint8)[block * RANK_BITS // 8:(place + 7) // 8]
        inside = np.unpackbits(packed, count=place - block * RANK_BITS, bitorder="little")
        return int(counted[block]) + int(inside.sum())

    def access(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        token = 0
        for level, zeros in enumerate(self.zeros):
            bit = self.planes[level][place // 8] >> (place % 8) & 1
            ones = self._ones(level, place)
            place = zeros + ones if bit else place - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the ids equal to ``token`` among the first ``end`` stand after the last plane."""
        if token >> len(self.zeros):
            return 0, 0
        start = 0
        for level, zeros in enumerate(self.zeros):
            before, upto = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.zeros) - 1 - level) & 1:
                start, end = zeros + before, zeros + upto
            else:
                start, end = start - before, end - upto
        return start, end

    def rank(self, token: int, end: int) -> int:
        """How often ``token`` occurs before place ``end``."""
        start, stop = self._range(token, end)
        return stop - start

    def count(self, token: int) -> int:
        return self.rank(token, self.length)

    def occurrences(self, token: int) -> np.ndarray:
        """All places of ``token``, ascending."""
        places = np.arange(*self._range(token, self.length))
        for level in reversed(range(len(self.zeros) if len(places) else 0)):
            bits = self._bits(level)
            if token >> (len(self.zeros) - 1 - level) & 1:
                places = np.flatnonzero(bits)[places - self.zeros[level]]
            else:
                places = np.flatnonzero(~bits)[places]
        return places

    def ids(self) -> np.ndarray:
        """The whole sequence, by undoing the reordering from the last plane to the first."""
        found = np.zeros(self.length, np.min_scalar_type((1 << len(self.zeros)) - 1))
        for level in reversed(range(len(self.zeros))):
            bits, zeros = self._bits(level), self.zeros[level]
            before = np.empty_like(found)
            before[~bits] = found[:zeros]
            before[bits] = found[zeros:] | found.dtype.type(1 << (len(self.zeros) - 1 - level))
            found = before
        return found.astype(np.uint32)


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None) -> None:
    """Encode the ``text`` of every document and write the ids in ascending ``doc_id`` order.

    A null text counts as empty.  ``end_id`` closes each document.  Documents
    sharing a ``doc_id`` are ordered by text; a null ``doc_id`` comes first.
    Other columns are ignored.  An empty table gives an empty store.
    """
    ordered = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange(partitions(docs), "doc_id").sortWithinPartitions("doc_id", "text"))
    ending = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = word_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        doc_ids, encoded, size = [], [], 0

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            matrix = WaveletMatrix.build(ids)
            row = {"part": part, "shard": shard, "n_tokens": len(ids), "doc_ids": doc_ids,
                   "lengths": [len(x) // 4 for x in encoded], "zeros": matrix.zeros,
                   "planes": matrix.planes, "ranks": matrix.ranks}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in batches:
            at = 0
            keys = batch.column("doc_id").to_pylist()
            for texts in slices(batch.column("text").to_pylist()):
                for key, ids in zip(keys[at:at + len(texts)], encoder.encode(texts)):
                    doc_ids.append(key)
                    encoded.append(ids + ending)
                    size += len(encoded[-1]) // 4
                    if size >= SHARD_TOKENS:
                        yield packed()
                        doc_ids, encoded, size, shard = [], [], 0, shard + 1
                at += len(texts)
        if doc_ids:
            yield packed()

    (ordered.mapInArrow(shards, SHARD_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def shard_starts(shards: DataFrame) -> DataFrame:
    """Ids before each shard of a store: (part, shard, base).

    Only the shards' sizes are read.  One row per part is summed up in a
    single task; the rest runs within parts.
    """
    sizes = shards.select("part", "shard", "n_tokens")
    parts = (sizes.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
             .select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before")))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    return (sizes.select("part", "shard", within.alias("within")).join(parts, "part")
            .select("part", "shard", (F.col("before") + F.col("within")).alias("base")))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(path)


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"])


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: doc_id, start (ids before it in the whole store), n_tokens, ids_crc32.

    The checksum is the unsigned CRC-32 of its ids as little-endian 32-bit integers.
    """
    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("doc_id", pa.int64()),
                        ("within", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = _matrix(row).ids().astype("<u4", copy=False)
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                n = len(sums)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, row["part"], np.int32)), pa.array(np.full(n, row["shard"], np.int32)),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                    pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())], schema=schema)

    shards = read_shards(spark, path)
    found = shards.mapInArrow(documents, "part int, shard int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return (found.join(shard_starts(shards), ["part", "shard"])
            .select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def token_occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Where an id occurs in a store: doc_id and the place within the document, from 0."""
    def lookup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                places = _matrix(row).occurrences(token)
                ends = np.cumsum(row["lengths"])
                document = np.searchsorted(ends, places, "right")
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["doc_ids"][d] for d in document], pa.int64()),
                    pa.array(places - (ends - row["lengths"])[document], pa.int64())], names=["doc_id", "place"])

    return read_shards(spark, path).mapInArrow(lookup, "doc_id long, place long")
