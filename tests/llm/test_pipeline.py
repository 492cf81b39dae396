"""End-to-end pipeline tests on a corpus with a test case for every stage. The toxic term is synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import create_df, random_words, sha256, write_corpus
from tests.support import collect_sorted


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(1)
    clean_docs = {
        doc_id: " ".join(random_words(rng, 100, vocabulary=200)) for doc_id in range(80)
    }
    question = " ".join(random_words(rng, 12))
    docs = {
        doc_id: f"{text}\nAll rights reserved" for doc_id, text in clean_docs.items()
    }
    docs |= {
        doc_id: " ".join(random_words(rng, 100, vocabulary=200)) + " grobnik"
        for doc_id in range(100, 130)
    }
    docs |= {
        200: clean_docs[0],
        201: f"{clean_docs[1]} again",
        202: f"Answer this: {question.upper()}?",
        203: None,
        204: "",
    }
    labels = [(doc_id, None, int(doc_id >= 100)) for doc_id in docs if doc_id < 125]
    corpus_dir = write_corpus(
        tmp_path, documents=docs.items(), labels=labels, benchmark=[(1, question)]
    )
    assert collect_sorted(
        corpus_pipeline.run_pipeline(spark, corpus_dir), "doc_id", "decoded_sha256"
    ) == [
        (doc_id, sha256(text))
        for doc_id, text in (clean_docs | {203: "", 204: ""}).items()
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_clean_and_edge_case_rows_regardless_of_column_names(
    spark, tmp_path, stage
):
    extra_columns = [
        "score",
        "n_dropped",
        "kept_text",
        "contaminated",
        "row_key",
        "original",
        "found",
        "Fields",
        "a.b",
    ]
    docs_df = create_df(spark, [(1, "some words"), (2, None), (3, ""), (None, "no id")])
    docs_df = docs_df.withColumns(
        {name: lit(name) for name in extra_columns}
    ).withColumn("n_chars", lit(None).cast("long"))
    result_df = stage(spark, docs_df, write_corpus(tmp_path))
    assert result_df.dtypes == docs_df.dtypes and collect_sorted(
        result_df
    ) == collect_sorted(docs_df)


def test_drop_boilerplate_recomputes_n_chars(spark, tmp_path):
    docs_df = create_df(
        spark, [(doc_id, f"é{doc_id}\nmenu") for doc_id in range(10)]
    ).withColumn("n_chars", lit(7))
    result_df = corpus_pipeline.drop_boilerplate(spark, docs_df, write_corpus(tmp_path))
    assert collect_sorted(result_df) == [
        (doc_id, f"é{doc_id}", 2) for doc_id in range(10)
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path)).isEmpty()
