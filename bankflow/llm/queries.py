"""The corpus operators with production settings over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm import (fragments, jaccard_join, language, mixing, neighbours, packing, page_text, resampling,
                          token_counts, toxicity, vector_codes, wavelet)
from bankflow.sources.tables import new_work_dir, read_table

STORE_TOKENIZER = "byte_bpe_50k.json"
COUNT_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as a store and report each document as read back from it."""
    path = new_work_dir(spark, "token-store")
    wavelet.write_token_store(read_table(spark, data_dir, "documents"), path, tokenizer_path(STORE_TOKENIZER), end_id=2)
    return wavelet.stored_documents(spark, path)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a window of 4096 tokens."""
    return token_counts.with_token_counts(read_table(spark, data_dir, "documents"), tokenizer_path(COUNT_MODEL), 4096)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words each document gives to a mix of one and a half times the corpus, at most two epochs of any source."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"),
                               weights=(3, 1, 2), share=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repetitions")).alias("taken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens: where each piece lies, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(STORE_TOKENIZER), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_articles(read_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    return (language.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
            .select("doc_id", "held_out", "lang_pred", "score", "rejected"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones; the rest is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (toxicity.score_toxicity(docs.withColumn("held_out", held_out), model)
            .select("doc_id", "held_out", F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= 0.5).cast("int").alias("predicted")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents of which 85 in 100 runs of four words agree."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=85)


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are those of the benchmark."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                               percent=10, longest=1, least_words=20, seed=2024)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of eight bytes, with the error it makes."""
    return vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))


def decoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    found = fragments.encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
