"""Resampling, vector codes and fragment-wise BPE against plain versions, on small made-up tables with odd rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from bankflow.llm import fragments, resampling, vector_codes

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, score string"


def made_up_docs(count=300):
    draw = random.Random(4)
    words = ["river", "Stone", "ÉTÉ", "naïve", "x1", "don't", "日本", "and", "the", "A"]
    rows = [(i, draw.choice([" ", "\n", ", "]).join(draw.choices(words, k=draw.randint(0, 60))), "x") for i in range(count)]
    return rows + [(300, None, None), (301, "", "x"), (302, "river " * 30_000, "x"), (5, *rows[5][1:]), (None, "the " * 25, "x")]


def plain_resample(docs, target, longest, percent, buckets=10_000):
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    corpus, wanted = Counter(), Counter()
    for text in docs:
        corpus.update(features(text[1])[1])
    for text in target:
        wanted.update(features(text)[1])
    size, goal = corpus.total() + buckets, wanted.total() + buckets
    rows = []
    for doc_id, text, _ in docs:
        words, found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * size / ((corpus[b] + 1) * goal))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        key = f"7:{'' if doc_id is None else doc_id}"
        h = int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None, words])
    fit = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(fit[:percent * len(fit) // 100], 1):
        row[4] = rank
    return rows


def in_order(rows):
    return sorted((tuple(row) for row in rows), key=repr)


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (3, 50), (2, 0), (1, 100)])
def test_resampling_equals_plain_version(spark, longest, percent):
    docs, target = made_up_docs(), ["The river and the river-stone", None, "", "naïve x1"]
    got = resampling.resample(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(t,) for t in target], "text string"),
                              percent=percent, longest=longest, seed=7)
    assert in_order(got.collect()) == in_order(plain_resample(docs, target, longest, percent))


def test_resampling_of_empty_tables(spark):
    docs = spark.createDataFrame(made_up_docs(9), DOCS)
    none = docs.limit(0)
    assert resampling.resample(none, docs).count() == 0
    assert resampling.resample(docs, none).count() == docs.count()


def plain_codes(rows, places, entries, rounds):
    kept = sorted(((i, label, [math.floor(4096 * x) for x in v]) for i, label, v in rows
                   if v and all(x is not None and math.isfinite(x) for x in v)), key=lambda r: (r[0], r[2]))
    width = len(kept[0][2]) // places
    parts = [[v[p * width:(p + 1) * width] for p in range(places)] for _, _, v in kept]
    books = [[parts[i][p] for i in range(min(entries, len(parts)))] for p in range(places)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for part in parts:
                members.setdefault(nearest(part[p], book)[1], []).append(part[p])
            for k, found in members.items():
                book[k] = [sum(column) // len(found) for column in zip(*found)]
    found = [[nearest(part[p], books[p]) for p in range(places)] for part in parts]
    errors, of_label = [sum(d for d, _ in row) for row in found], Counter()
    for (_, label, _), error in zip(kept, errors):
        of_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [(i, "".join(f"{k:02x}" for _, k in row), error, of_label[label], digest)
            for (i, label, _), row, error in zip(kept, found, errors)]


@pytest.mark.parametrize("count", [7, 400])
def test_vector_codes_equal_plain_version(spark, count):
    draw = random.Random(count)
    rows = [(i, draw.choice([1, 2, None]), [draw.choice([0.0, 0.25, draw.gauss(0, 0.3)]) for _ in range(12)])
            for i in range(count)]
    rows += [(900, 1, None), (901, 1, [None] + [0.5] * 11), (902, 2, [float("nan")] * 12), (903, 2, [float("inf")] * 12),
             (904, None, []), *[(905 + i, 1, [0.125] * 12) for i in range(50)], (3, *rows[3][1:])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = vector_codes.compress_vectors(table, places=4, entries=16, rounds=3)
    assert in_order(got.collect()) == in_order(plain_codes(rows, 4, 16, 3))


def test_vector_codes_of_odd_tables(spark):
    table = spark.createDataFrame([(2, 1, [1.0] * 5), (1, 1, [2.0] * 3), (3, 1, [2.5, 2.0, 1e30])],
                                  "vec_id long, label int, embedding array<float>")
    got = {row["vec_id"]: row["error"] for row in vector_codes.compress_vectors(table).collect()}
    assert got == {1: 0, 3: 0}
    assert vector_codes.compress_vectors(table.limit(0)).count() == 0
    assert vector_codes.compress_vectors(table.where("vec_id = 2")).count() == 1


def test_trie_walk_equals_all_distances():
    draw = np.random.default_rng(1)
    parts = np.unique(draw.integers(-3, 3, (800, 5)), axis=0)
    entries = draw.integers(-3, 3, (9, 5))
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    index, distance = vector_codes.nearest_entries(parts, entries)
    assert (index == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


PIECES = ["a", "Hello", "the", "THE", "'s", "'", "ll", " ", " ", "\n", "\t", "\r", "\x1c", "\x85", "　", ".", "!!", "2", "é",
          "é", "́", "ß", "İ", "Σ", "日本", "語", "qzx", "<|endoftext|>", "<|startoftext|>", "<|", "\x00", "🎉", "_"]


def test_fragments_encode_and_decode_like_the_whole_text(monkeypatch):
    draw = random.Random(2)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 14))) for _ in range(5000)]
    encoder, whole = fragments.FragmentEncoder(WORD_BPE), Tokenizer.from_file(WORD_BPE)
    monkeypatch.setattr(fragments, "CACHED_CHUNKS", 3000)
    ids = [x for i in range(0, 5000, 500) for x in encoder.encode(texts[i:i + 500])]
    expected = [found.ids for found in whole.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == expected
    assert encoder.decode(ids) == [whole.decode(x, skip_special_tokens=False) for x in expected]
    assert len(encoder.fragments("qzxqzx")) > 1


def test_new_words_of_letters_are_encoded_together(monkeypatch):
    encoder = fragments.FragmentEncoder(WORD_BPE)
    monkeypatch.setattr(encoder, "fragments", None)  # nothing is left to cut
    text = " ".join("madeup" + chr(97 + i % 26) * (i // 26 + 1) for i in range(2500))
    expected = Tokenizer.from_file(WORD_BPE).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == expected


def test_encoding_of_odd_documents(spark):
    docs = made_up_docs(50)
    whole = Tokenizer.from_file(WORD_BPE)
    expected = [(i, whole.encode(text or "", add_special_tokens=False).ids) for i, text, _ in docs]
    table = spark.createDataFrame(docs, DOCS)
    got = fragments.encode_and_decode(table, WORD_BPE).collect()
    assert in_order((r["doc_id"], r["n_tokens"], bytes(r["ids"]), r["decoded"]) for r in got) == in_order(
        (i, len(x), np.array(x, "<u4").tobytes(), whole.decode(x, skip_special_tokens=False)) for i, x in expected)
    assert fragments.encode_and_decode(table.limit(0), WORD_BPE).count() == 0
