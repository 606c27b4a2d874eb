"""Language of texts by the nearest of several centroids per language.

Texts become vectors of hashed byte n-grams, weighted by TF-IDF and scaled to
length 1.  Each language has a few centroids, found by clustering, since
headlines, prose and lists of one language look different.  A text that lies
too far from all centroids for its length is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.llm.words import blocks

FEATURES = 4096
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 400
BLOCK_ROWS = 128
LENGTHS = 16
LEAST_TEXTS = 10
UNKNOWN = "und"

# Bytes as the n-grams see them: lower case, and one value for all that is no letter.
_FOLDED = np.full(256, 32, np.uint8)
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


def ngram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Counts of hashed 2- and 3-byte sequences, as matrices of up to ``BLOCK_ROWS`` rows with their first row."""
    for first, data, offsets in blocks(texts):
        for low in range(0, len(offsets) - 1, BLOCK_ROWS):
            ends = offsets[low:low + BLOCK_ROWS + 1]
            found = _FOLDED[data[ends[0]:ends[-1]]].astype(np.int64)
            row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
            counts = np.zeros((len(ends) - 1) * FEATURES)
            if len(found) > 1:
                pairs = found[:-1] * 257 + found[1:]
                cells = [row[1:] * FEATURES + pairs * 40503 % 65521 % FEATURES,
                         row[2:] * FEATURES + (pairs[:-1] * 263 + found[2:]) * 40503 % 65521 % FEATURES]
                for size, cell in enumerate(cells, 1):
                    whole = (row[size:] == row[:-size]) & (found[size:] + found[size - 1:-1] != 64)
                    counts += np.bincount(cell[whole], minlength=len(counts))
            yield first + low, counts.reshape(-1, FEATURES)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1; zero for a text without n-grams."""
    vectors = np.log1p(counts) * idf
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def cluster(vectors: np.ndarray, count: int) -> np.ndarray:
    """Centroids of length 1 that the vectors gather around, by cosine.

    Those with less than a twentieth of the vectors are left out: they are
    mostly texts with a wrong label, and would draw other languages.
    """
    centres = vectors[:1]
    while len(centres) < min(count, len(vectors)):  # start from vectors far from one another
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(10):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.array([vectors[nearest == i].sum(axis=0) for i in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    sizes = np.bincount((vectors @ centres.T).argmax(axis=1), minlength=len(centres))
    return centres[20 * sizes >= len(vectors)]


def length_classes(counts: np.ndarray) -> np.ndarray:
    """Class of each row by its number of n-grams; each class reaches to four times the one before."""
    return (np.log2(np.maximum(counts.sum(axis=1), 1)) / 2).astype(int).clip(0, LENGTHS - 1)


def least_cosines(cosines: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The cosine that 99 of 100 texts of each length class reach.

    Longer texts lie nearer to their centroids.  A class with few texts takes
    the value of the next shorter one, 0 if there is none.
    """
    least = np.zeros(LENGTHS)
    for i in range(LENGTHS):
        found = cosines[lengths == i]
        least[i] = np.quantile(found, 0.01) if len(found) >= LEAST_TEXTS else least[max(i - 1, 0)]
    return least


@dataclass
class LanguageModel:
    """Centroids with their languages, the weights of n-grams, and the least cosines by length class."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def fit_languages(labelled: DataFrame, reject_share: float = 0.7) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows with a null in either don't count.

    Document frequencies come from all rows.  Centroids come from about
    ``SAMPLE_PER_LANGUAGE`` distinct texts of each language, chosen by a hash of the text.
    The least cosine is ``reject_share`` times that of the most remote hundredth
    of the language's sample of like length, as new texts lie further away.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for _, counts in ngram_counts(batch.column("text")):
                seen += (counts > 0).sum(axis=0)
                total += len(counts)
        yield pa.RecordBatch.from_pydict({"feature": np.arange(-1, FEATURES), "rows": np.append(total, seen)})

    counted = (rows.select("text").mapInArrow(frequencies, "feature long, rows long")
               .groupBy("feature").agg(F.sum("rows").alias("rows")).toPandas().set_index("feature")["rows"])
    counted = counted.reindex(range(-1, FEATURES), fill_value=0).to_numpy()
    idf = np.log((1 + counted[0]) / (1 + counted[1:])) + 1

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        found = [(weighted(counts, idf), length_classes(counts))
                 for _, counts in ngram_counts(pa.array(group["text"], pa.string()))]
        vectors, lengths = np.vstack([v for v, _ in found]), np.concatenate([n for _, n in found])
        centres = cluster(vectors, CENTROIDS)
        least = least_cosines((vectors @ centres.T).max(axis=1), lengths) * reject_share
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(centres), "least": [least] * len(centres)})

    sizes = rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("size"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = rows.join(F.broadcast(sizes), "lang").where(draw * F.col("size") < SAMPLE_PER_LANGUAGE)
    found = (sample.select("lang", "text").distinct().groupBy("lang")
             .applyInPandas(centroids, "lang string, centroid array<double>, least array<double>")
             .toPandas().sort_values("lang", kind="stable"))
    stacked = np.array(found["centroid"].tolist()).reshape(-1, FEATURES)
    return LanguageModel(idf, stacked, found["lang"].tolist(),
                         np.array(found["least"].tolist()).reshape(-1, LENGTHS))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (cosine to the nearest centroid) and rejected to the columns of ``docs``.

    A null text or one without a letter is ``und``, scores 0 and is rejected,
    as is every text if nothing was learned.  A text that is further from its
    language than the model allows for its length is rejected too, but keeps the nearest language.
    """
    @F.arrow_udf("lang string, score double, remote boolean")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = pa.array([*model.languages, UNKNOWN])
        for texts in batches:
            best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
            least = np.full(len(texts), 2.0)
            for first, counts in ngram_counts(texts):
                if model.languages:
                    cosines = weighted(counts, model.idf) @ model.centroids.T
                    best[first:first + len(counts)] = cosines.argmax(axis=1)
                    score[first:first + len(counts)] = cosines.max(axis=1)
                    least[first:first + len(counts)] = model.least[cosines.argmax(axis=1), length_classes(counts)]
            yield pa.StructArray.from_arrays([languages.take(pa.array(best)), pa.array(np.clip(score, 0, 1)),
                                              pa.array(score < least)], names=["lang", "score", "remote"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", nearest(F.coalesce("text", F.lit(""))))
    return (found.withColumn("lang_pred", F.when(letters, F.col("_found.lang")).otherwise(UNKNOWN))
            .withColumn("score", F.when(letters, F.col("_found.score")).otherwise(0.0))
            .withColumn("rejected", ~letters | F.col("_found.remote")).drop("_found"))
