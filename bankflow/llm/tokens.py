"""Token ids of whole texts from a ``tokenizers`` file, encoding each distinct word once.

A byte-level BPE tokenizer first cuts a text into words and never merges
across the cuts.  Cutting at places where it always cuts gives pieces whose
ids don't depend on what surrounds them, so a piece seen before comes from a
table instead of the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa

from bankflow.llm.words import text_bytes

CACHED_WORDS = 500_000
SHORT = 9
JOINT_PIECES = 128
SPACE_BYTE = "\u0120"  # how a byte-level vocabulary writes a space

# White space as the tokenizer's pattern has it: Unicode's White_Space property.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
ALL_WHITE = {"", *filter(re.compile(f"[{WHITE}]").match, map(chr, range(0x3001)))}


def _ends(characters: Iterable[str]) -> np.ndarray:
    """For every two bytes, as a little-endian number, whether a text that ends in them may end in one of the characters."""
    found = np.zeros((256, 256), bool)
    for character in characters:
        data = character.encode()
        found[data[-1], data[-2] if len(data) > 1 else slice(None)] = True
    return found.ravel()


_SPACES = np.zeros(256, bool)
_SPACES[[32, *range(9, 14)]] = True
_STOPS = np.zeros(256, bool)
_STOPS[[ord("."), ord(",")]] = True
_AFTER_WHITE = _ends(ALL_WHITE - {""})
_AFTER_WORD = _ends(c for c in map(chr, range(0x800)) if c.isalnum() and c.lower().isalnum())


def pieces(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts, and for each text the number of pieces before it.

    A piece begins at the first space, tab or line end after other characters, and
    at a comma or full stop after a letter or digit that stays one in lower case.
    """
    data, offsets = text_bytes(pa.array(texts, pa.large_string()))
    data = data[:offsets[-1]]
    begins = np.zeros(len(data), bool)
    for found, wanted, before in ((_SPACES, False, _AFTER_WHITE), (_STOPS, True, _AFTER_WORD)):
        places = np.flatnonzero(found[data[1:]]) + 1
        last = data[places - 1].astype(np.uint16) << 8 | data[np.maximum(places, 2) - 2]
        begins[places[before[last] == wanted]] = True
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
    return found.dictionary_encode(), np.searchsorted(starts, offsets)


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids with a byte-level BPE file.

    Each piece met gets a number.  Its ids lie in one array with those of all
    others, so texts are put together from numbers, not from many small objects.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import Split

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # For words of ASCII letters, which need no other cuts and no mapping of bytes.
        self.letters = Tokenizer.from_file(tokenizer_file)
        self.letters.pre_tokenizer = Split(SPACE_BYTE, "merged_with_next")
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.spaced[[number for token, number in vocabulary.items() if token.startswith(SPACE_BYTE)]] = True
        self._keep([], np.empty(0, "<u4"), np.empty(0, np.int64))

    def _keep(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        """Know these pieces and no others."""
        self.known = defaultdict(count(len(pieces)).__next__, zip(pieces, range(len(pieces))))
        self.ids, self.lengths, self.starts = ids, lengths, np.cumsum(lengths) - lengths

    def _learn(self, pieces: list[str]) -> None:
        """Encode the pieces that were numbered last.

        Those that begin with their only space are encoded many at a time: each
        begins with the one token that has a space.
        """
        spaced = np.fromiter((piece[0] == " " and piece[1:2] not in ALL_WHITE for piece in pieces), bool, len(pieces))
        plain = spaced & np.fromiter((piece.isascii() and piece[1:].isalpha() for piece in pieces), bool, len(pieces))
        single, encoded, order, lengths = np.flatnonzero(~spaced), [], [], []
        for tokenizer, space, joint in ((self.letters, SPACE_BYTE, np.flatnonzero(plain)),
                                        (self.tokenizer, " ", np.flatnonzero(spaced & ~plain))):
            runs = [joint[i:i + JOINT_PIECES] for i in range(0, len(joint), JOINT_PIECES)]
            texts = ["".join([pieces[i] for i in run]).replace(" ", space) for run in runs]
            for run, ids in zip(runs, self._encoded(tokenizer, texts)):
                begins = np.flatnonzero(self.spaced[ids])
                if len(begins) == len(run) and not begins[0]:
                    encoded.append(ids)
                    order.append(run)
                    lengths.append(np.diff(begins, append=len(ids)))
                else:
                    single = np.append(single, run)
        alone = list(self._encoded(self.tokenizer, [pieces[i] for i in single]))
        lengths = np.concatenate([*lengths, np.fromiter(map(len, alone), np.int64, len(alone))])
        place = np.argsort(np.concatenate([*order, single]))
        self.starts = np.append(self.starts, (len(self.ids) + np.cumsum(lengths) - lengths)[place])
        self.lengths = np.append(self.lengths, lengths[place])
        self.ids = np.concatenate([self.ids, *encoded, *alone])

    @staticmethod
    def _encoded(tokenizer, texts: list[str]) -> Iterator[np.ndarray]:
        for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(encoded.ids, "<u4")

    def _joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered pieces one after the other, and how many each has."""
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[numbers] - ends + lengths, lengths)
        return self.ids[places + np.arange(len(places))], lengths

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, without added special tokens; the same as encoding it whole."""
        if len(self.known) > CACHED_WORDS:
            # Short words recur most.  If there are too many even of them, begin anew.
            short = [piece for piece in self.known if len(piece) <= SHORT]
            short = short if len(short) <= CACHED_WORDS // 2 else []
            self._keep(short, *self._joined(np.array([self.known[piece] for piece in short], np.int64)))
        before, (found, bounds) = len(self.known), pieces(texts)
        words = found.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if len(self.known) > before:
            self._learn(list(islice(reversed(self.known), len(self.known) - before))[::-1])
        ids, lengths = self._joined(numbers[found.indices.to_numpy()])
        ends = np.append(0, np.cumsum(lengths))[bounds]
        return [ids[start:end].tobytes() for start, end in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this process for a file, kept between tasks with its table of words."""
    return WordEncoder(tokenizer_file)


def slices(texts: list[str | None], limit: int = 1 << 20):
    """Consecutive runs of texts of about ``limit`` characters, nulls as empty."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= limit:
            yield run
            run, size = [], 0
    if run:
        yield run
