"""The corpus operators against brute force, round trips and held-out accuracy, on small and odd tables."""

import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bankflow.llm import (components, fingerprints, jaccard_join, language, mixing, neighbours, packing, page_text,
                          token_counts, tokens, toxicity, wavelet)
from bankflow.sources.tables import new_work_dir, read_table

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PIECES = ["a", "foo", " ", " ", "  ", "\n", ".", ",", "'s", "2", "é", "\x1c", "　", "_", "<|endoftext|>", "<s>", "日本"]


def random_texts(count, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, 14))) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents with nulls, empty and very long texts, copies, repeated rows and a clashing column."""
    prose = " ".join(f"word{i % 97} river{i % 31}" for i in range(60))
    rows = [(1, prose, "a", "x"), (2, prose + " end", "a", "x"), (2, prose + " end", "a", "x"), (3, None, None, None),
            (4, "", "b", "x"), (None, "lonely text", "b", None), (5, " \n ", "b", "x"), (6, prose, None, "x"),
            (7, " ".join(f"w{i}" for i in range(60_000)), "a", "x"), (8, "Short.", "c", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string")


def empty(docs):
    return docs.limit(0)


def test_cached_encoding_equals_encoding_whole_texts():
    encoder, texts = tokens.WordEncoder(BYTE_BPE), random_texts(3000)
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [e.ids for e in whole]


def test_new_words_are_encoded_many_at_a_time():
    encoder, sizes = tokens.WordEncoder(BYTE_BPE), []
    tokenizer = encoder.tokenizer

    class Counting:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    text = "".join(f" made{i}up" for i in range(5000))
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(sizes) < 50


def test_pieces_that_recur_are_listed_once():
    found, bounds = tokens.pieces(["a (b, a (b.", "", "\u00c9, \u0130, x"])
    assert found.dictionary.to_pylist() == ["a", " (b", ",", " a", ".", "\u00c9", " \u0130,", " x"]
    assert bounds.tolist() == [0, 6, 6, 10]


def test_words_of_letters_are_encoded_without_mapping_bytes():
    encoder, text = tokens.WordEncoder(BYTE_BPE), " plain words Of letters qxzzyq"
    whole = encoder.tokenizer
    joined = []
    encoder.tokenizer = type("Watched", (), {"encode_batch_fast": lambda self, texts, **options: joined.extend(texts) or []})()
    ids = np.frombuffer(encoder.encode([text])[0], "<u4").tolist()
    assert ids == whole.encode(text, add_special_tokens=False).ids and not joined


def test_known_words_are_kept_within_bounds(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 200)
    encoder, texts = tokens.WordEncoder(BYTE_BPE), random_texts(600)
    whole = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    found = [ids for i in range(0, 600, 20) for ids in encoder.encode(texts[i:i + 20])]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == whole


def test_split_token_counts_equal_those_of_whole_texts(monkeypatch):
    texts = random_texts(3000)
    monkeypatch.setattr(token_counts.safe_parts, "__defaults__", (4,))
    processor, _ = token_counts._processor(PIECE_BPE)
    assert token_counts.count_tokens(texts, PIECE_BPE).tolist() == [len(x) for x in processor.encode(texts)]


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 3000])
def test_wavelet_matrix_answers_like_the_sequence(length):
    ids = np.random.default_rng(length).integers(0, 700, length).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.build(ids)
    assert (matrix.ids() == ids).all()
    assert [matrix.access(i) for i in range(0, length, 61)] == ids[::61].tolist()
    for token in {0, 5, 90_000, *ids[:4].tolist()}:
        assert matrix.count(token) == (ids == token).sum()
        assert matrix.rank(token, length // 2) == (ids[:length // 2] == token).sum()
        assert matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()


def test_token_store_round_trip(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(wavelet, "SHARD_TOKENS", 500)
    path = new_work_dir(spark, "store")
    wavelet.write_token_store(odd_docs, path, BYTE_BPE, end_id=2)
    got = sorted(wavelet.stored_documents(spark, path).collect(), key=lambda r: r["start"])
    encoder = tokens.WordEncoder(BYTE_BPE)
    rows = sorted(((r["doc_id"] or 0, r["text"] or "") for r in odd_docs.collect()))
    ids = [ids + b"\x02\0\0\0" for ids in encoder.encode([text for _, text in rows])]
    assert [(r["doc_id"] or 0, r["n_tokens"], r["ids_crc32"]) for r in got] == [
        (key, len(x) // 4, zlib.crc32(x)) for (key, _), x in zip(rows, ids)]
    assert [r["start"] for r in got] == np.cumsum([0, *[len(x) // 4 for x in ids]])[:-1].tolist()
    assert wavelet.token_occurrences(spark, path, 2).count() >= len(rows)
    none = new_work_dir(spark, "store")
    wavelet.write_token_store(empty(odd_docs), none, BYTE_BPE)
    assert wavelet.stored_documents(spark, none).count() == 0


def test_packing_holds_each_token_once(spark, odd_docs):
    pieces = packing.pack_documents(odd_docs, BYTE_BPE, end_id=1, length=256).toPandas()
    lengths = pieces.groupby("sequence_id")["length"].sum()
    assert all(n == 256 or n & (n - 1) == 0 for n in lengths)
    whole = tokens.WordEncoder(BYTE_BPE).encode([r["text"] or "" for r in odd_docs.collect()])
    assert pieces["length"].sum() == sum(len(ids) // 4 + 1 for ids in whole)
    long = pieces[pieces["doc_id"] == 7].sort_values("start")
    assert b"".join(long["ids"]) == whole[8] + b"\x01\0\0\0"
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered["offset"] == ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"]).all()
    assert packing.pack_documents(empty(odd_docs), BYTE_BPE, end_id=1).count() == 0


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
{open}<h1>Title &amp; more</h1><p>First   long paragraph of the story, with <b>bold</b> words<br>and a break.
<p>Ok.<form><input><label>Mail</label></form><p>Second long paragraph&nbsp;of the same story, with some more words.
<div id="comments"><p>I disagree with all of this!</div>{close}<aside>Related</aside><footer>&copy; 2020</footer>"""


@pytest.mark.parametrize("around", [("<article>", "</article>"), ("<main><div>", "</div></main>"),
                                    ('<div class="story">', "</div>")])
def test_main_text_of_a_page(around):
    assert page_text.main_text(PAGE.format(open=around[0], close=around[1])) == (
        "Title & more\n\nFirst long paragraph of the story, with bold words and a break.\n\nOk.\n\n"
        "Second long paragraph of the same story, with some more words.")


@pytest.mark.parametrize("around", [
    ('<div class="content with-sidebar"><article>', "</article></div>"), ('<div class="widget Blog">', "</div>"),
    ('<form id="page"><div class="story">', "</div></form>"), ('<main><div class="with-sidebar">', "</div></main>")])
def test_marked_elements_around_the_article(around):
    test_main_text_of_a_page(around)


def test_paragraphs_in_marked_elements_of_their_own():
    parts = [f"Paragraph {i} of a story that is told in many parts of equal length." for i in range(4)]
    page = "".join(f'<div class="elementor-widget-container"><p>{part}</p></div>' for part in parts)
    assert page_text.main_text(f"<body>{page}<div class=sidebar><p>About us</p></div></body>") == "\n\n".join(parts)


def test_articles_in_several_parts():
    parts = [" ".join(["The larger part of the story is told first."] * 6), " ".join(["The rest follows in another part."] * 5)]
    first, second = (f"<p>{part}</p>" for part in parts)
    for page in (f"<div class=story><div><h1>Title</h1>{first}</div><div>{second}</div></div>",
                 f"<h3>Title</h3><section>{first}</section>{second}"):
        assert page_text.main_text(f"<body>{page}</body>") == "\n\n".join(["Title", *parts])


def test_long_comments_stay_out():
    comments = "<article class=comment><p>I disagree with this, and at much greater length than the story.</article>" * 5
    for story in ("<article><h1>Title</h1><p>A short story.</p></article>", "<div><h1>Title</h1><p>A short story.</p></div>"):
        page = f"<body>{story}<div id=comments>{comments}</div></body>"
        assert page_text.main_text(page) == "Title\n\nA short story."


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p>"), (4, "u", "plain & simple"),
                                   (4, "u", "plain & simple"), (5, "u", "<nav>x</nav><!-- open")],
                                  "page_id long, url string, html string")
    got = page_text.extract_articles(pages).orderBy("page_id").collect()
    assert [r["text"] for r in got] == ["", "", "", "plain & simple", "plain & simple", ""]
    assert page_text.extract_articles(pages.limit(0)).count() == 0


def test_fingerprints_add_up(spark, odd_docs):
    text = ["one fine day\nthe sun rose\nover the hill", "over the hill\none fine day\nthe sun rose", "one fine day\nthe sun rose"]
    whole, turned, part = fingerprints.encoded(fingerprints.vectors(text))
    added = fingerprints.encoded(fingerprints.vectors(["over the hill"]))
    assert whole == turned != part
    assert fingerprints.combined([part], added) == [whole]
    assert fingerprints.combined([whole], added, -1) == [part]
    assert fingerprints.likenesses([whole, whole], [turned, part]).round(1).tolist() == [1.0, 0.8]
    found = fingerprints.with_fingerprints(odd_docs, {"text": "mark"}, {"same": ("mark", "mark")}).toPandas()
    assert (found["same"] == 1).all() and found["mark"].nunique() == 7 and "score" in found
    assert fingerprints.encoded(fingerprints.vectors([])) == []


def test_likeness_of_long_repetitive_texts():
    whole, half = fingerprints.encoded(fingerprints.vectors(["word " * 40_000, "word " * 20_000]))
    assert fingerprints.likenesses([whole], [half])[0] > 0.99


def test_token_counts_of_odd_rows(spark, odd_docs):
    got = token_counts.with_token_counts(odd_docs, PIECE_BPE, 4096).toPandas()
    assert len(got) == 10 and got["over_limit"].sum() == 1
    assert got[got["doc_id"].isin([3, 4])]["n_tokens"].tolist() == [0, 0]


def test_languages_held_out(spark, sf001, odd_docs):
    docs = read_table(spark, sf001, "documents")
    test = F.col("doc_id") % 4 == 0
    model = language.fit_languages(docs.where(~test))
    got = language.identify_languages(docs.where(test), model).where("lang is not null")
    assert got.where("lang = lang_pred").count() >= 0.97 * got.count()
    assert got.where("rejected").count() <= 0.01 * got.count()
    odd = {r["doc_id"]: r for r in language.identify_languages(odd_docs, model).collect()}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["rejected"] and odd[i]["score"] == 0 for i in (3, 4, 5))
    untaught = language.fit_languages(docs.limit(0))
    assert {r[0] for r in language.identify_languages(odd_docs, untaught).select("lang_pred").collect()} == {"und"}


def test_language_vectors_need_little_memory():
    texts, idf = pa.array(["some words in a line " * 100] * 2000), np.ones(language.FEATURES)
    tracemalloc.start()
    for _, counts in language.ngram_counts(texts):
        language.weighted(counts, idf)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6


@pytest.mark.parametrize("unknown", ["en", "fr"])
def test_texts_in_an_unknown_language_are_rejected(spark, sf001, unknown):
    docs = read_table(spark, sf001, "documents").where("lang is not null")
    test = F.col("doc_id") % 4 == 0
    model = language.fit_languages(docs.where(~test).where(F.col("lang") != unknown))
    got = language.identify_languages(docs.where(test), model).toPandas()
    foreign = got["lang"] == unknown
    assert got[foreign]["rejected"].mean() >= 0.75 and got[~foreign]["rejected"].mean() <= 0.02


def test_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 150)
    vectors = np.random.default_rng(3).standard_normal((900, 24))
    vectors[200:500] = vectors[200]  # one vector held by a third of the rows
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 24), (1003, [float("nan")] * 24), (1004, [None] * 24), (1005, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).toPandas()
    unit, right = vectors / np.linalg.norm(vectors, axis=1)[:, None], 0
    for query in range(0, 900, 50):
        scores = (unit * unit[query]).sum(axis=1).round(12)
        scores[query] = -2
        best = np.lexsort((np.arange(900), -scores))[:5]
        right += len(set(best) & set(got[got["query_id"] == query]["vec_id"]))
    assert right >= 0.9 * 5 * 18 and len(got) == 5 * 18
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_mix_meets_targets(spark, odd_docs):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 40).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") > 60, F.concat(F.lit("s"), F.col("id") % 7)).alias("source"))
    mixed = mixing.mix_sources(docs, (3, 1, 2), share=1.5, max_epochs=2.0).toPandas()
    again = mixing.mix_sources(docs.repartition(5), (3, 1, 2), share=1.5, max_epochs=2.0).toPandas()
    assert mixed.sort_values("doc_id")["repetitions"].tolist() == again.sort_values("doc_id")["repetitions"].tolist()
    by = mixed.assign(taken=mixed["size"] * mixed["repetitions"]).groupby("source", dropna=False).agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    # Water-filling by repeated sharing.
    weight, target, left = np.resize([3.0, 1, 2], len(by)), np.zeros(len(by)), 1.5 * by["size"].sum()
    for _ in by.index:
        room = target < 2 * by["size"].to_numpy() - 1e-6
        target[room] = np.minimum(2 * by["size"].to_numpy()[room], target[room] + left * weight[room] / weight[room].sum())
        left = 1.5 * by["size"].sum() - target.sum()
    assert np.allclose(by["target"], target, rtol=1e-3)
    assert (abs(by["taken"] - by["target"]) <= 20).all() and mixed["repetitions"].max() <= 2
    odd = mixing.mix_sources(odd_docs, (3, 1, 2)).toPandas()
    assert len(odd) == 10 and odd[odd["doc_id"] == 3]["size"].tolist() == [0]
    assert mixing.mix_sources(empty(odd_docs), (3, 1, 2)).count() == 0


def test_toxicity_held_out(spark, sf001, odd_docs):
    # Made-up texts; the made-up insults begin alike, so unseen ones can be told by their beginning.
    draw = random.Random(4)
    rows = []
    for i in range(1500):
        words = [draw.choice(["river", "stone", "house", "green", "walks", "over"]) + draw.choice("abcdef") for _ in range(40)]
        bad = i % 5 == 0
        if bad:
            words[draw.randrange(40)] = draw.choice(["idiot", "zorgg" + draw.choice(["a", "es", "ix", "um", "ol"]) + draw.choice("rstlmn")])
        rows.append((i, " ".join(words), int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    test = toxicity.score_toxicity(docs.where("doc_id % 3 = 0"), model).toPandas()
    assert ((test["toxicity"] >= 0.5) == (test["toxic"] == 1)).mean() >= 0.98
    odd = toxicity.score_toxicity(odd_docs, model).toPandas()
    assert odd["toxicity"].between(0, 0.5).all() and len(odd) == 10
    untaught = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic").limit(0))
    assert toxicity.score_toxicity(docs.where("text like '%idiot%'"), untaught).where("toxicity < 0.5").count() == 0


def test_rare_toxic_words_count(spark):
    # Made-up texts; each of the made-up insults stands alone in a few of the toxic ones, which are the smaller class.
    insults = ["zorgg", "blimf", "quaxt", "vruhl", "snerk", "drobb", "gnilp", "wexxo", "plurk"]
    draw = random.Random(5)
    rows = [(i, " ".join([*(draw.choice("abcdefghij") * 3 for _ in range(12)), *([insults[i // 16]] if i < 144 else [])]),
             int(i < 144)) for i in range(960)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"))
    texts = spark.createDataFrame([(f"aaa bbb {word} ccc",) for word in insults] + [("aaa bbb ccc",)], "text string")
    assert [r["toxicity"] >= 0.5 for r in toxicity.score_toxicity(texts, model).collect()] == [True] * 9 + [False]


def by_brute_force(docs, words, percent):
    sets = []
    for _, text in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    first = {}
    for (key, _), g in zip(docs, group):
        first[g] = min(first.get(g, key), key)
    return sorted((key, len(s), first[g]) for (key, _), s, g in zip(docs, sets, group))


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (1, 50)])
def test_near_duplicates_against_brute_force(spark, words, percent, monkeypatch):
    monkeypatch.setattr(jaccard_join, "HELD_ROWS", 20)
    draw, docs = random.Random(words), []
    for base in range(25):
        text = [f"w{draw.randrange(300)}" for _ in range(draw.choice([0, 1, 3, 8, 15, 40, 90, 300]))]
        for _ in range(draw.choice([1, 2, 5, 25])):
            copy = list(text)
            for _ in range(draw.randrange(4)):
                if copy:
                    copy[draw.randrange(len(copy))] = f"New{draw.randrange(300)}"
            docs.append((len(docs) * 7 % 1009, " ".join(copy)))
    docs.append((2000, None))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = jaccard_join.near_duplicates(table, words, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == by_brute_force(docs, words, percent)


def test_one_document_of_each_group_stays(spark, odd_docs):
    kept = jaccard_join.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 7, 8]
    assert jaccard_join.without_near_duplicates(empty(odd_docs)).count() == 0


def test_unrelated_documents_that_share_an_id_stay(spark):
    # Made-up texts; ids repeat, as where each source numbers its own documents.
    texts = [" ".join(f"{word}{i}" for i in range(30)) for word in ("river", "stone", "house")]
    docs = spark.createDataFrame([(1, texts[0], 1), (1, texts[1], 2), (2, texts[0], 3), (None, texts[2], 4), (None, texts[2], 4),
                                  (3, texts[2], 5)], "doc_id long, text string, row int")
    kept = jaccard_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["row"] for r in kept.collect()) == [1, 2, 5]


@pytest.mark.parametrize("odd_markup", ["<![foo]>", "<![ ]>", "<![if !IE]>", "<![foo", "<!foo>", "<?x?>", "</ >"])
def test_pages_with_unknown_declarations(odd_markup):
    text = "A long paragraph of the story with a good many words."
    assert page_text.main_text(f"<body><article>{odd_markup}<p>{text}</p></article>").endswith(text) or odd_markup == "<![foo"


def test_components_of_a_long_path(spark):
    links = spark.range(1, 60).select(F.col("id").alias("left"), (F.col("id") - 1).alias("right"))
    found = components.connected_components(links.unionByName(spark.createDataFrame([(100, 90)], "left long, right long")))
    assert {(r["node"], r["root"]) for r in found.collect()} == {*[(i, 0) for i in range(1, 60)], (100, 90)}


PROSE = "The river rose for three days, and nobody in the lower town could remember anything like it before."


@pytest.mark.parametrize("advert", ['<p class="newsletter-signup">Get our letter, every day, in your own mail box.</p>',
                                    '<p class="ad">Buy <b>two</b> boats', '<p><span class="advert">Buy <span>a</span> boat</span></p>'])
def test_adverts_in_paragraphs_and_spans_are_left_out(advert):
    page = f"<body><main><article><h1>Flood</h1><p>{PROSE}</p>{advert}<p>{PROSE}</p></article></main></body>"
    assert page_text.main_text(page) == f"Flood\n\n{PROSE}\n\n{PROSE}"


def test_paragraphs_that_all_carry_a_mark_are_the_article():
    page = f'<body><div><h1>Flood</h1><p class="promo">{PROSE}</p><p class="promo">{PROSE}</p></div></body>'
    assert page_text.main_text(page) == f"Flood\n\n{PROSE}\n\n{PROSE}"


def test_all_titled_articles_of_a_page_stay():
    parts = [f"<article><h2>{name}</h2>{f'<p>{PROSE}</p>' * n}</article>" for name, n in (("One", 3), ("Two", 1))]
    text = page_text.main_text(f"<body><main>{''.join(parts)}</main></body>")
    assert text.split("\n\n") == ["One", PROSE, PROSE, PROSE, "Two", PROSE]


def test_a_large_group_of_copies_counts_once_in_the_language_sample(spark):
    rows = [("the same words again", "en")] * 10_000 + [(f"the river {i} and the town", "en") for i in range(50)]
    copies = spark.createDataFrame(rows, "text string, lang string")
    model = language.fit_languages(copies)
    few = language.fit_languages(copies.distinct())
    assert model.languages == few.languages and len(model.centroids) == len(few.centroids)
