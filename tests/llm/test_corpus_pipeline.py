"""The stages of the corpus pipeline over documents with odd rows."""

import pytest

import corpus_pipeline
from bankflow.llm.work import stored
from bankflow.sources.tables import read_table


@pytest.mark.parametrize("rows", [None, 0])
def test_stages_keep_the_columns_and_clean_documents(spark, odd, rows):
    docs = read_table(spark, odd, "documents")
    columns, sizes = docs.columns, []
    docs = docs if rows is None else docs.limit(rows)
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, odd), "test")
        sizes.append(docs.count())
        assert docs.columns == columns or name == "packing"
    assert sizes == [0] * 5 if rows == 0 else sizes[2] > 800
