"""Token counts of whole texts, for budgets and length limits, without keeping the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_CHARS = 20_000
BATCH_BYTES = 1 << 20


@lru_cache(maxsize=2)
def _processor(model_file: str):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=model_file)
    spaced = (processor.id_to_piece(i).lstrip("▁") for i in range(processor.get_piece_size()))
    return processor, not any("▁" in piece for piece in spaced)


def safe_parts(text: str, limit: int = PART_CHARS) -> list[str]:
    """Cut a long text at single spaces between two printed characters.

    The space is dropped: the model puts one before each text it encodes.
    Lengths of the parts then add up to that of the whole text, as long as no
    piece of the vocabulary spans a space.
    """
    parts, start = [], 0
    while len(text) - start > limit:
        cut = _CUT.search(text, start + limit)
        if not cut:
            break
        parts.append(text[start:cut.start()])
        start = cut.end()
    return [*parts, text[start:]]


_CUT = re.compile(r"(?<=[!-~]) (?=[!-~])")


def balanced(sizes: np.ndarray, limit: int = BATCH_BYTES) -> list[slice]:
    """Consecutive slices whose sizes add up to about ``limit``, one item at least."""
    edges, ends = [0], np.cumsum(sizes)
    while edges[-1] < len(sizes):
        done = ends[edges[-1] - 1] if edges[-1] else 0
        edges.append(max(edges[-1] + 1, int(np.searchsorted(ends, done + limit, "right"))))
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def count_tokens(texts: list[str], model_file: str) -> np.ndarray:
    """Tokens of each text, by a ``sentencepiece`` model, without begin and end tokens."""
    processor, splits = _processor(model_file)
    parts, owner = [], []
    for row, text in enumerate(texts):
        cut = safe_parts(text) if splits else [text]
        parts += cut
        owner += [row] * len(cut)
    counts = np.zeros(len(texts), np.int64)
    for run in balanced(np.array([len(part) for part in parts], np.int64)):
        lengths = [len(ids) for ids in processor.encode(parts[run], num_threads=1)]
        np.add.at(counts, owner[run], lengths)
    return counts


def with_token_counts(docs: DataFrame, model_file: str, limit: int) -> DataFrame:
    """Size of every document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).

    Whole texts are encoded in batches balanced by bytes, and only the lengths
    leave the task.  A null text counts as empty.  Other columns are ignored,
    and repeated rows stay.
    """
    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(count_tokens(texts.tolist(), model_file))

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
