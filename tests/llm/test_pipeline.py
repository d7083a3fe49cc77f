"""The corpus pipeline on small rows."""

from __future__ import annotations

import pytest

from corpus_pipeline import COLUMNS, STAGES
from docstream.llm.personal_data import redact


def test_redacts_in_place(spark):
    # The addresses are made up for the test.
    rows = [(1, "é write to a@b.org or 10.0.0.1, thanks", "k"), (2, None, "k"), (3, "none", None), (3, "none", None)]
    got = redact(spark.createDataFrame(rows, "doc_id long, text string, kind string")).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, "é write to <email> or <ip>, thanks", "k"), *rows[1:]]


@pytest.mark.parametrize("table", ["documents", "nothing"])
def test_stages_keep_columns_and_clean_documents(request, spark, table, corpus):
    docs = request.getfixturevalue(table).select(COLUMNS)
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, "")
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert docs.columns == COLUMNS
        if name == "near duplicates" and table == "documents":
            texts = {r["text"] for r in docs.collect()}
            assert corpus[30][1] in texts and len(texts) == docs.count()
    tokens = STAGES[-1][1](spark, docs, "")
    assert (tokens.count() > 0) == (table == "documents")
