"""Fingerprints of documents that add up: a document's is the sum of its paragraphs'.

Each paragraph is hashed to a wide vector, and vectors are added modulo powers
of two.  The order of paragraphs doesn't matter, and inserting or deleting one
means adding or subtracting its vector, without reading the rest.  The vector
has two parts: four 64-bit sums that tell whether two documents hold the same
paragraphs, and 128 signed 32-bit counters of word pairs that tell how alike
they are.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from bankflow.llm.words import blocks, mix, word_hashes

LANES = 128
BATCH_ROWS = 1000
# Two more bytes, always zero, make the size a multiple of 3, so vectors join without padding in base64.
_VECTOR = np.dtype([("same", "<u8", 4), ("alike", "<i4", LANES), ("zero", "u1", 2)])


def vectors(texts: list[str]) -> np.ndarray:
    """The vector of each text; paragraphs end at line feeds."""
    paragraphs = [text.split("\n") for text in texts]
    flat = [paragraph for found in paragraphs for paragraph in found]
    ends = np.cumsum([len(found) for found in paragraphs], dtype=np.int64)
    result = np.zeros(len(texts), _VECTOR)
    if not flat:
        return result
    digests = b"".join([blake2b(p.encode("utf-8", "surrogatepass"), digest_size=32).digest() for p in flat])
    sums = np.add.reduceat(np.frombuffer(digests, "<u8").reshape(-1, 4), np.concatenate([[0], ends[:-1]]))
    result["same"] = sums
    owner = np.repeat(np.arange(len(texts)), [len(found) for found in paragraphs])
    for first, data, offsets in blocks(pa.array(flat, pa.large_string())):
        words, bounds = word_hashes(data, offsets)
        if not len(words):
            continue
        following = np.append(words[1:], np.uint64(0))
        lasts = bounds[1:][np.diff(bounds) > 0] - 1
        following[lasts] = 0
        pairs = mix(words + following * np.uint64(3))
        row = np.repeat(owner[first:first + len(bounds) - 1], np.diff(bounds))
        low, high = row[0], row[-1] + 1
        cells = (row - low) * LANES + (pairs & np.uint64(LANES - 1)).astype(np.int64)
        signs = (pairs >> np.uint64(63)).astype(np.float64) * 2 - 1
        counts = np.bincount(cells, signs, (high - low) * LANES).reshape(-1, LANES)
        result["alike"][low:high] += counts.astype(np.int64).astype(np.int32)
    return result


def encoded(found: np.ndarray) -> list[str]:
    """Vectors as strings of equal length."""
    joined, width = base64.b64encode(found.tobytes()).decode(), _VECTOR.itemsize * 4 // 3
    return [joined[i:i + width] for i in range(0, len(joined), width)]


def decoded(fingerprints: list[str]) -> np.ndarray:
    return np.frombuffer(base64.b64decode("".join(fingerprints)), _VECTOR)


def combined(left: list[str], right: list[str], sign: int = 1) -> list[str]:
    """Fingerprints after inserting (``sign`` 1) or deleting (-1) the paragraphs of others."""
    a, b = decoded(left), decoded(right)
    result = a.copy()
    for part in ("same", "alike"):
        result[part] = a[part] + b[part] if sign > 0 else a[part] - b[part]
    return encoded(result)


def likenesses(left: list[str], right: list[str]) -> np.ndarray:
    """How alike fingerprints are: 1 for equal ones, else the cosine of their word-pair counters, 0 at least."""
    a, b = decoded(left), decoded(right)
    x, y = a["alike"].astype(np.float64), b["alike"].astype(np.float64)
    norms = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    cosine = np.clip((x * y).sum(axis=1) / np.where(norms > 0, norms, 1), 0, 1)
    return np.where(a == b, 1.0, cosine)


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of a text column; null counts as empty.  Equal texts have equal fingerprints."""
    return pa.array(encoded(vectors(texts.fill_null("").to_pylist())), pa.string())


def with_fingerprints(docs: DataFrame, texts: Mapping[str, str], compared: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Replace text columns by their fingerprints, and compare these.

    ``texts`` names the fingerprint column for each text column, and ``compared``
    names a column for the likeness of two fingerprint columns.  Null texts
    count as empty; other columns stay.  One pass in one Python process per
    task does it all, so wide texts are held once.
    """
    kept = [field for field in docs.schema.fields if field.name not in texts]
    schema = StructType([*kept, *[StructField(name, StringType()) for name in texts.values()],
                         *[StructField(name, DoubleType()) for name in compared]])

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                found = {name: encoded(vectors(batch.column(text).fill_null("").to_pylist()))
                         for text, name in texts.items()}
                columns = [batch.column(field.name) for field in kept]
                columns += [pa.array(found[name], pa.string()) for name in texts.values()]
                columns += [pa.array(likenesses(found[a], found[b])) for a, b in compared.values()]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(fingerprints, schema)


@F.arrow_udf(StringType())
def with_inserted(fingerprints: pa.Array, added: pa.Array) -> pa.Array:
    """Fingerprints of documents after paragraphs with the fingerprints ``added`` were inserted."""
    return pa.array(combined(fingerprints.to_pylist(), added.to_pylist()), pa.string())


@F.arrow_udf(StringType())
def with_deleted(fingerprints: pa.Array, removed: pa.Array) -> pa.Array:
    """Fingerprints of documents after paragraphs with the fingerprints ``removed`` were deleted."""
    return pa.array(combined(fingerprints.to_pylist(), removed.to_pylist(), -1), pa.string())
