"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), where ``data_dir`` holds the tables
to learn from, and works on what the stage before it kept.  All but the last
return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm import jaccard_join, language, mixing, packing, queries, toxicity
from bankflow.llm.work import stored
from bankflow.sources.tables import read_table


def _whole(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns beside each whole document, so added columns can't clash with its own."""
    document: Column = F.struct(*docs.columns).alias("document")
    return docs.select(document, *columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those unlike all languages learned."""
    model = language.fit_languages(read_table(spark, data_dir, "documents"))
    return language.identify_languages(_whole(docs, "text"), model).where("not rejected").select("document.*")


def civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(_whole(docs, "text"), model).where("toxicity < 0.5").select("document.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring sources to their weights; a document stands once for each time the mix takes it."""
    mixed = mixing.mix_sources(_whole(docs, "doc_id", "source", "text"), weights=(3, 1, 2), share=1.5, max_epochs=2.0)
    return (mixed.where("repetitions > 0").select("document", F.explode(F.sequence(F.lit(1), "repetitions")))
            .select("document.*"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of 2048, related documents together."""
    return packing.pack_documents(docs, queries.tokenizer_path(queries.STORE_TOKENIZER), end_id=1)


STAGES = [
    ("language", known_language),
    ("toxicity", civil),
    ("near duplicates", distinct_texts),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each to the stored result of the one before it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
