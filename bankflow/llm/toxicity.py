"""Toxicity of texts by weak supervision.

Many weak voters, each a listed or mined word or word beginning, or a pattern
of the whole text, look at a sample of labelled documents.  A generative model estimates how often each voter
fires on toxic and on other texts, and how far voters repeat each other, and
turns the votes and the label into a probability for each text.  A linear
classifier learns these probabilities from all terms that tell toxic texts
apart, and then scores every document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.llm.words import blocks, term_hashes
from bankflow.llm.work import stored

SAMPLE_PER_CLASS = 4000
MOST_TERMS = 500
LEAST_DOCUMENTS = 3
TRUST = 0.98  # how likely a label is right
PREFIXES = (0, 4, 5, 6)

# Common English insults: each is a voter if the sample doesn't speak against it.
INSULTS = """asshole bastard bitch clown crap creep degenerate disgusting dumb dumbass filth filthy freak garbage idiot
    idiotic idiots imbecile jerk loser losers lowlife moron moronic morons parasite pathetic pig pigs retard retarded
    scum scumbag shit shut slut stupid sucker trash twat ugly useless vermin whore worthless""".split()

# Everything but letters ends a word here, so punctuation doesn't hide one.
_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def terms(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """Blocks of rows with the hashes of their words and word beginnings, and each row's bounds."""
    for first, data, offsets in blocks(texts):
        found, bounds = term_hashes(data, offsets, _SEPARATORS, PREFIXES)
        yield first, found, bounds


def patterns(text: str) -> list[bool]:
    """Votes on the text as a whole: shouting, and strings of exclamation marks."""
    return [len(text) > 20 and text.isupper(), "!!!" in text]


PATTERNS = 2


@dataclass
class ToxicityModel:
    """A linear classifier over terms (sorted hashes) and patterns."""

    known: np.ndarray
    weights: np.ndarray
    pattern_weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        texts = texts.fill_null("")
        total = np.full(len(texts), self.bias)
        total += np.array([patterns(t) for t in texts.to_pylist()], float).reshape(-1, PATTERNS) @ self.pattern_weights
        for first, found, bounds in terms(texts) if len(self.known) else ():
            row = np.repeat(np.arange(first, first + len(bounds) - 1), np.diff(bounds))
            hits = []
            for hashes in found:
                at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
                hit = self.known[at] == hashes
                hits.append(row[hit] * len(self.known) + at[hit])
            once = np.unique(np.concatenate(hits))
            np.add.at(total, once // len(self.known), self.weights[once % len(self.known)])
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each row of ``votes`` (0 or 1 for each voter) is toxic.

    A voter that doesn't fire abstains; one more voter fires where no other
    does.  From the probabilities ``start``, expectation maximisation finds how
    often each voter is right when it fires.  ``start`` stays evidence in every
    round, so a voter with few rows isn't drawn to the share of its class.  Voters that fire together more
    than their class explains count less: where several fire, each is divided by
    the sum of its correlations with them, that with itself included.
    """
    votes = np.hstack([votes, votes.sum(axis=1, keepdims=True) == 0]).astype(np.float64)
    fired, posterior, given = votes.sum(axis=0), start, np.log(start / (1 - start))
    for _ in range(rounds):
        share = posterior.mean()
        right = (posterior @ votes + share) / (fired + 1)
        expected = np.outer(posterior, right * fired / posterior.sum())
        expected += np.outer(1 - posterior, (1 - right) * fired / (1 - posterior).sum())
        rest = votes - expected
        rest /= np.sqrt((rest * rest).sum(axis=0)) + 1e-9
        correlated = rest.T @ rest
        repeated = (votes @ np.where(correlated > 0.1, correlated, 0)).clip(1)
        right, share = np.clip(right, 1e-3, 1 - 1e-3), np.clip(share, 1e-3, 1 - 1e-3)
        evidence = np.log(right / (1 - right)) - np.log(share / (1 - share))
        odds = np.log(share / (1 - share)) + (votes / repeated) @ evidence + given
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def linear_classifier(row: np.ndarray, column: np.ndarray, width: int, target: np.ndarray,
                      penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by accelerated gradient steps.

    Of ``width`` features, those at ``row`` and ``column`` are 1 and all others 0.
    """
    def totals(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row, weights[column], len(target)) + weights[-1]

    def sums(values: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(column, values[row], width), values.sum())

    steepest, largest = np.ones(width + 1), 1.0
    for _ in range(30):  # the largest ratio is never below the largest eigenvalue
        after = sums(totals(steepest))
        largest = (after[after > 0] / steepest[after > 0]).max()
        steepest = after / np.linalg.norm(after)
    weights = np.zeros(width + 1)
    momentum, step = weights.copy(), 4 * len(target) / largest
    for i in range(400):
        error = 1 / (1 + np.exp(-np.clip(totals(momentum), -30, 30))) - target
        after = momentum - step * (sums(error) / len(target) + penalty * np.append(momentum[:-1], 0))
        momentum, weights = after + i / (i + 3) * (after - weights), after
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from documents (doc_id, text) with labels (doc_id, toxic).

    The sample has about ``SAMPLE_PER_CLASS`` labelled documents of each class,
    chosen by a hash of the id; whole texts are read.  Rows with a null id or
    label don't count.  Without toxic or without other examples, only the listed insults count.
    """
    rated = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        "doc_id is not null and toxic in (0, 1)")
    sizes = {row["toxic"]: row["count"] for row in rated.groupBy("toxic").count().collect()}
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    size = F.when(F.col("toxic") == 1, sizes.get(1, 0)).otherwise(sizes.get(0, 0))
    sample = rated.where(share * size < SAMPLE_PER_CLASS)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            found = []
            for _, hashes, bounds in terms(texts):
                found += [np.unique(np.concatenate([h[a:b] for h in hashes])).view(np.int64)
                          for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column("toxic"), pa.array(found, pa.list_(pa.int64())),
                pa.array([patterns(t) for t in texts.to_pylist()], pa.list_(pa.bool_()))],
                names=["toxic", "terms", "patterns"])

    digested = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
                      .mapInArrow(digests, "toxic int, terms array<long>, patterns array<boolean>"), "toxic-terms")
    sizes = {row["toxic"]: row["count"] for row in digested.groupBy("toxic").count().collect()}
    listed = np.unique(term_hashes(*_bytes(INSULTS), _SEPARATORS, (0,))[0][0])
    if len(sizes) < 2:
        return ToxicityModel(listed, np.full(len(listed), 4.0), np.zeros(PATTERNS), -2.0)

    worth = telling_terms(digested, sizes[1] / (sizes[0] + sizes[1]))
    telling = np.array(list(worth), np.int64)
    wanted = np.union1d(telling, listed.view(np.int64))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.intersect1d(row.values.to_numpy(), wanted) for row in batch.column("terms")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(found, pa.list_(pa.int64())), batch.column("patterns")],
                names=["toxic", "terms", "patterns"])

    rows = digested.mapInArrow(hits, digested.schema).toArrow()
    toxic = rows.column("toxic").to_numpy().astype(bool)
    found = rows.column("terms").combine_chunks()
    owned = found.values.to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(toxic)), np.diff(found.offsets.to_numpy()))
    shaped = np.array(rows.column("patterns").to_pylist(), float).reshape(-1, PATTERNS)

    fair = [t for t in listed.view(np.int64) if 2 * toxic[owner[owned == t]].sum() >= (owned == t).sum()]
    known = np.unique(np.array([*telling, *fair], np.int64).view(np.uint64))
    voters = np.unique(np.array([*covering_terms(worth, toxic, owned, owner), *fair], np.int64).view(np.uint64))
    owned = owned.view(np.uint64)
    hit = np.isin(owned, voters)
    votes = np.zeros((len(toxic), len(voters) + PATTERNS), np.float32)
    votes[owner[hit], np.searchsorted(voters, owned[hit])] = 1
    votes[:, len(voters):] = shaped
    posterior = label_model(votes, np.where(toxic, TRUST, 1 - TRUST))
    hit = np.isin(owned, known)
    row, pattern = np.nonzero(shaped)
    weights, bias = linear_classifier(
        np.append(owner[hit], row), np.append(np.searchsorted(known, owned[hit]), len(known) + pattern),
        len(known) + PATTERNS, posterior)
    return ToxicityModel(known, weights[:len(known)], weights[len(known):], bias)


def telling_terms(digested: DataFrame, share: float) -> dict[int, float]:
    """All terms that set toxic documents apart, and how much each tells.

    ``digested`` holds each document's distinct terms, and ``share`` of them are
    toxic.  A term must be rarer in other documents than chance allows, given
    how many terms there are, so a few coincidences in a small sample don't count.
    """
    counts = stored(digested.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count_if(F.col("toxic") == 1).alias("inside"), F.count_if(F.col("toxic") == 0).alias("outside"))
        .where("inside > 0"), "toxic-terms")
    inside, outside = F.col("inside"), F.col("outside")
    gain = inside * F.log(inside / (inside + outside) / share)
    gain += outside * F.log(F.greatest(outside, F.lit(1)) / (inside + outside) / (1 - share))
    telling = (inside * (1 - share) > 4 * share * outside) & (gain > math.log(counts.count() + 1) + 3)
    return {term: worth for term, worth in counts.where(telling).select("term", gain / inside).collect()}


def covering_terms(worth: dict[int, float], toxic: np.ndarray, owned: np.ndarray, owner: np.ndarray) -> list[int]:
    """The voters among telling terms: each is chosen for the toxic documents that those before it don't cover.

    ``owned`` holds the terms found in documents and ``owner`` the document of each.
    """
    left: dict[int, list[int]] = {}
    for document, term in zip(owner.tolist(), owned.tolist()):
        if toxic[document] and term in worth:
            left.setdefault(document, []).append(term)
    chosen: list[int] = []
    while len(chosen) < MOST_TERMS:
        covers = Counter(term for found in left.values() for term in found)
        best = max(covers, key=lambda t: (covers[t] * worth[t], t), default=None)
        if best is None or covers[best] < LEAST_DOCUMENTS:
            break
        chosen.append(best)
        left = {i: found for i, found in left.items() if best not in found}
    return chosen


def _bytes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    joined = "".join(words).encode()
    return np.frombuffer(joined, np.uint8), np.cumsum([0, *map(len, words)])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity (0 to 1) to the columns of ``docs``; a null text counts as empty."""
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return docs.withColumn("toxicity", toxicity("text"))
