"""Drawing the documents that look most like a target collection.

Documents and target texts are compared by their words, counted in hashed
buckets.  A document weighs more the more its words are at home in the target;
random noise of the Gumbel distribution added to the weights turns taking the
highest scores into a draw without replacement (Xie et al., 2023).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankflow.llm.tokens import slices
from bankflow.llm.work import stored

# What each byte of a UTF-8 text becomes: A-Z lower case, other ASCII characters but letters and digits a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def feature_hashes(text: str, longest: int) -> tuple[int, list[int]]:
    """The number of words, and the checksum of every run of 1 to ``longest`` words joined by spaces."""
    words = text.encode().translate(WORD_BYTES).split()
    found = runs = list(map(crc32, words))
    if longest > 1:
        following = [b" " + word for word in words]
        for length in range(1, longest):
            runs = list(map(crc32, following[length:], runs))  # each run goes on from the checksum of its beginning
            found = found + runs
    return len(words), found


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of the column text fall into each bucket; no more than ``buckets`` rows leave Spark."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for run in slices(batch.column("text").to_pylist()):
                seen: Counter[int] = Counter()
                for text in run:
                    seen.update(feature_hashes(text, longest)[1])
                np.add.at(total, np.fromiter(seen, np.int64, len(seen)) % buckets,
                          np.fromiter(seen.values(), np.int64, len(seen)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "features"])

    rows = (texts.select("text").mapInArrow(count, "bucket long, features long")
            .groupBy("bucket").agg(F.sum("features").alias("features")).toPandas())
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy(int)] = rows["features"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much likelier each bucket is in the target, rounded down."""
    in_corpus, in_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000,
             least_words: int = 20, seed: int = 0) -> DataFrame:
    """Draw ``percent`` of the documents, those most like the column text of ``target`` being likeliest.

    Returns doc_id, n_features, weight, score, rank and n_words of every
    document.  ``rank`` counts the drawn ones from the highest score, ties by
    smaller doc_id, and is null for the others.  Only documents of at least
    ``least_words`` words are drawn and make up the number to draw from.  Null
    texts count as empty, and their weight is 0.  Repeated rows are documents
    of their own; those without a doc_id share one random number.  Other
    columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words, found = feature_hashes(text or "", longest)
            total = int(gains[np.array(found, np.int64) % buckets].sum())
            rows.append((words, len(found), total // max(len(found), 1)))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    draw = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = stored(docs.select("doc_id", weigh("text").alias("found")).select("doc_id", "found.*").withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))), "resampling")

    # Scores are whole numbers within some ten thousand, whatever the number of documents.
    fit = F.col("n_words") >= least_words
    levels = scored.where(fit).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    size = percent * int(levels["count"].sum()) // 100
    levels["ahead"] = levels["count"].cumsum() - levels["count"]
    levels = levels[levels["ahead"] < size]
    lowest = int(levels["score"].min()) if size else None
    ahead = docs.sparkSession.createDataFrame(
        [(int(score), int(count)) for score, count in zip(levels["score"], levels["ahead"])], "score long, ahead long")
    high = fit & (F.col("score") >= lowest) if size else F.lit(False)
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    columns = ["doc_id", "n_features", "weight", "score", "rank", "n_words"]
    drawn = scored.where(high).join(F.broadcast(ahead), "score").withColumn("rank", place)
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= size, F.col("rank")))
    rest = scored.where(~high).withColumn("rank", F.lit(None).cast("long"))
    return drawn.select(columns).unionByName(rest.select(columns))
