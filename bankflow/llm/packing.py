"""Packing documents into training sequences along a space-filling curve.

A document's words are hashed to a vector, the vector is projected to three
dimensions, and its cell's place on a Hilbert curve becomes the sort key.
Documents with similar words lie near each other on the curve, so a sequence
holds related texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from bankflow.llm.tokens import slices, word_encoder
from bankflow.llm.words import blocks, word_hashes
from bankflow.llm.work import partitions

BUCKETS = 4096
DIMENSIONS = 3
CELL_BITS = 10
SEED = 11


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with ``bits``-bit coordinates (rows of ``cells``).

    Works from the highest bit down: each level's half-space bits say how the
    lower bits are mirrored and swapped, and a Gray code turns the corners
    into consecutive numbers (Skilling, 2004).
    """
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for level in reversed(range(1, bits)):
        lower = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = axis >> level & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & lower)
            axes[0] = np.where(upper, axes[0] ^ lower, axes[0] ^ swapped)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros_like(axes[0])
    for level in range(1, bits):
        turned ^= np.where(axes[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros_like(turned)
    for level in reversed(range(bits)):
        for axis in axes:
            key = key << 1 | ((axis ^ turned) >> level & 1)
    return key


@F.arrow_udf(LongType())
def curve_position(texts: pa.Array) -> pa.Array:
    """A text's place on the curve; texts without words lie at the middle of the space."""
    projection = np.random.default_rng(SEED).standard_normal((BUCKETS, DIMENSIONS))
    centres = np.zeros((len(texts), DIMENSIONS))
    for first, data, offsets in blocks(texts):
        words, bounds = word_hashes(data, offsets)
        filled = np.diff(bounds) > 0
        if len(words):
            values = projection[(words & np.uint64(BUCKETS - 1)).astype(np.int64)]
            means = np.add.reduceat(values, bounds[:-1][filled]) / np.diff(bounds)[filled, None]
            centres[first:first + len(filled)][filled] = means
    cells = ((np.tanh(4 * centres) + 1) / 2 * ((1 << CELL_BITS) - 1)).round()
    return pa.array(hilbert_keys(cells, CELL_BITS), pa.int64())


def tail_lengths(rest: int) -> list[int]:
    """Lengths of the last sequences of a task: the powers of two that add up to ``rest``, largest first."""
    return [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens, neighbours on the curve together.

    Returns a row for each piece of a document in a sequence: doc_id, start
    (ids of the document before it), length, ids (little-endian 32-bit
    integers), doc_tokens, sequence_id and offset.  Every document ends with
    ``end_id``, so one with a null or empty text still gives a piece.  A task's
    last tokens fill sequences whose lengths are powers of two, so no sequence
    needs padding.  Repeated rows are packed each; other columns are ignored.
    Documents at the same place on the curve are spread by a hash, so a large
    group of copies doesn't meet in one task.
    """
    text = F.coalesce("text", F.lit(""))
    order = ["curve", "spread"]
    placed = (docs.select("doc_id", text.alias("text"))
              .withColumn("curve", curve_position("text")).withColumn("spread", F.xxhash64("doc_id", "text"))
              .repartitionByRange(partitions(docs), *order).sortWithinPartitions(*order)
              .select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    ending = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = word_encoder(tokenizer_file), TaskContext.get().partitionId() << 32
        open_pieces, room = [], length

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            keys, at = batch.column("doc_id").to_pylist(), 0
            for texts in slices(batch.column("text").to_pylist()):
                full = []
                for key, ids in zip(keys[at:at + len(texts)], encoder.encode(texts)):
                    ids += ending
                    start, total = 0, len(ids) // 4
                    while start < total:
                        take = min(room, total - start)
                        open_pieces.append((key, start, take, ids[4 * start:4 * (start + take)], total,
                                            sequence, length - room))
                        start, room = start + take, room - take
                        if not room:
                            full += open_pieces
                            open_pieces, room, sequence = [], length, sequence + 1
                at += len(texts)
                if full:
                    yield packed(full)
        if open_pieces:
            yield packed(list(_tail(open_pieces, tail_lengths(length - room), sequence)))

    return placed.mapInArrow(pieces, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                     "sequence_id long, offset long")


def _tail(open_pieces: list[tuple], lengths: list[int], sequence: int) -> Iterator[tuple]:
    """Deal the pieces of an unfinished sequence to shorter ones of the given lengths."""
    filled, lengths = 0, iter(lengths)
    room = next(lengths)
    for key, start, size, ids, total, _, _ in open_pieces:
        done = 0
        while done < size:
            if filled == room:
                filled, room, sequence = 0, next(lengths), sequence + 1
            take = min(room - filled, size - done)
            yield key, start + done, take, ids[4 * done:4 * (done + take)], total, sequence, filled
            done, filled = done + take, filled + take
