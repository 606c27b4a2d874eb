"""BPE with word ends, encoding every distinct fragment of a text once.

Two neighbouring bytes that stand together in no token of the vocabulary can
never be merged, so a text is certain to be cut between them.  White space is
such a place in every text; inside words the pairs of the vocabulary show the
others.  The fragments between cuts are encoded on their own, and their ids
are joined.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from bankflow.llm.tokens import JOINT_PIECES, SHORT, WHITE, pieces, slices

CACHED_CHUNKS = 500_000
WORD_END = "\n"  # marks fragments that end a word; none holds white space
_CHUNK = re.compile(f"[^{WHITE}]+")


class FragmentEncoder:
    """Encodes and decodes like the ``tokenizers`` file it is made from."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        model, ending = spec["model"], spec["model"]["end_of_word_suffix"] or ""
        bare = dict.fromkeys(["truncation", "padding", "normalizer", "pre_tokenizer", "post_processor", "decoder"])
        bare |= {"version": spec["version"], "added_tokens": []}
        self.last = Tokenizer.from_str(json.dumps(bare | {"model": model}))
        self.inner = Tokenizer.from_str(json.dumps(bare | {"model": model | {"end_of_word_suffix": None}}))
        self.together = {token[i:i + 2] for token in (t.removesuffix(ending) for t in model["vocab"])
                         for i in range(len(token) - 1)}
        self.added = {token["content"]: array("I", [token["id"]]).tobytes() for token in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.find_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})" if self.added else "(?!)")
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends[[number for token, number in vocabulary.items() if ending and token.endswith(ending)]] = True
        self.known: dict[str, bytes] = {}

    def fragments(self, word: str) -> list[str]:
        """Cut a word wherever the vocabulary never has both neighbours in one token."""
        cuts = [i for i, pair in enumerate(map(add, word, word[1:]), 1) if pair not in self.together]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])] if cuts else [word]

    def _words(self, texts: list[str]) -> Iterator[tuple[int, str]]:
        """The words of texts without white space, each with the place of its text."""
        spaced = self.tokenizer.normalizer.normalize_str(" ".join(texts))
        words = self.tokenizer.pre_tokenizer.pre_tokenize_str(spaced)
        ends = np.cumsum([len(text) + 1 for text in spaced.split(" ")])
        return zip(np.searchsorted(ends, [start for _, (start, _) in words], "right").tolist(), (word for word, _ in words))

    def _learn_words(self, words: list[str]) -> list[str]:
        """Encode new words of letters many at a time; returns those of runs where words and word ends differ in number."""
        runs = [words[i:i + JOINT_PIECES] for i in range(0, len(words), JOINT_PIECES)]
        left = []
        for run, found in zip(runs, self.tokenizer.encode_batch_fast(list(map(" ".join, runs)), add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            if len(ends) == len(run):
                data = ids.tobytes()
                self.known.update(zip(run, [data[start:end] for start, end in zip([0, *ends], ends)]))
            else:
                left += run
        return left

    def _learn(self, chunks: list[str]) -> None:
        """Put the ids of new chunks (texts without white space) into the table."""
        words = [chunk for chunk in chunks if chunk.isalpha() and not self.find_added.search(chunk)]
        chunks = list(set(chunks).difference(words)) + self._learn_words(words)
        parts = [[part for part in self.find_added.split(chunk) if part] for chunk in chunks]
        texts = list({part for found in parts for part in found} - self.added.keys())
        plans: list[list[str]] = [[] for _ in texts]
        inner: set[str] = set()
        for place, word in self._words(texts):
            *before, last = self.fragments(word)
            inner.update(before)
            plans[place] += [*before, last + WORD_END]
        last = {fragment for plan in plans for fragment in plan if fragment[-1] == WORD_END}
        ids = self._encode(self.inner, list(inner), "") | self._encode(self.last, [x[:-1] for x in last], WORD_END)
        known = self.added | {text: b"".join([ids[x] for x in plan]) for text, plan in zip(texts, plans)}
        self.known.update((chunk, b"".join([known[part] for part in found])) for chunk, found in zip(chunks, parts))

    @staticmethod
    def _encode(tokenizer: Tokenizer, fragments: list[str], mark: str) -> dict[str, bytes]:
        encoded = tokenizer.encode_batch_fast(fragments, add_special_tokens=False)
        return {fragment + mark: array("I", found.ids).tobytes() for fragment, found in zip(fragments, encoded)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers, without tokens added around it."""
        found, bounds = pieces(texts)
        chunks = [_CHUNK.findall(piece) for piece in found.dictionary.to_numpy(zero_copy_only=False)]
        distinct = {chunk for inside in chunks for chunk in inside}
        if len(self.known) + len(distinct) > CACHED_CHUNKS:
            # Short ones recur most.  If there are too many even of them, begin anew.
            short = {chunk: ids for chunk, ids in self.known.items() if len(chunk) <= SHORT}
            self.known = short if len(short) <= CACHED_CHUNKS // 2 else {}
        self._learn(list(distinct - self.known.keys()))
        encoded = [b"".join(map(self.known.__getitem__, inside)) for inside in chunks]
        ids = list(map(encoded.__getitem__, found.indices.to_numpy().tolist()))
        return [b"".join(ids[start:end]) for start, end in zip(bounds[:-1], bounds[1:])]

    def decode(self, ids: list[bytes]) -> list[str]:
        """The text of each row of ids, special tokens included."""
        return self.tokenizer.decode_batch([np.frombuffer(row, "<u4").tolist() for row in ids],
                                           skip_special_tokens=False)


@lru_cache(maxsize=2)
def fragment_encoder(tokenizer_file: str) -> FragmentEncoder:
    """The encoder of this process for a file, kept between tasks with its table of chunks."""
    return FragmentEncoder(tokenizer_file)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every document and the text they decode to: doc_id, n_tokens, ids, decoded.

    ``ids`` holds little-endian 32-bit integers.  A null text counts as empty
    and has no ids.  Other columns are ignored, and repeated rows stay.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fragment_encoder(tokenizer_file)
        for batch in batches:
            first = 0
            for texts in slices(batch.column("text").to_pylist()):
                ids = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)), pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()), pa.array(encoder.decode(ids), pa.string())],
                    names=["doc_id", "n_tokens", "ids", "decoded"])
                first += len(texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encoded, f"doc_id {id_type}, n_tokens long, ids binary, decoded string")
