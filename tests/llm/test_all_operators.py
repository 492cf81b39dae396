"""Shared tests for all corpus operators: edge-case input, parity with reference SQL, and query plan structure."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, nullif

import winback
from tests.llm.support import EDGE_CASE_TEXTS, create_df, write_corpus
from tests.support import assert_same_rows, get_executed_plan, collect_sorted, sql_rows
from winback.llm import bpe, queries
from winback.llm.__main__ import main
from winback.llm.decontamination import find_contamination
from winback.llm.jaccard_join import JaccardJoin
from winback.llm.line_dedup import drop_common_lines
from winback.llm.main_text import extract_main_text
from winback.llm.personal_data import find_personal_data
from winback.llm.quality import apply_quality_rules, train_quality_rules
from winback.llm.secret_scan import find_secrets
from winback.llm.substring_dedup import remove_repeated_passages
from winback.llm.toxicity import score_toxicity, train_toxicity

BYTE_VOCABULARY = bpe.Vocabulary.from_ranks(
    {bytes([byte]): byte for byte in range(256)}
)

# The same DataFrame serves as the documents, labels, benchmark and pages tables.
OPERATORS = {
    "bpe": lambda df: bpe.decode(bpe.encode(df, BYTE_VOCABULARY), BYTE_VOCABULARY),
    "lines": lambda df: drop_common_lines(df, min_documents=2),
    "personal_data": find_personal_data,
    "secrets": find_secrets,
    "passages": lambda df: remove_repeated_passages(df, window=2),
    "quality": lambda df: apply_quality_rules(df, train_quality_rules(df, df)),
    "decontamination": lambda df: find_contamination(df, df),
    "main_text": extract_main_text,
    "toxicity": lambda df: score_toxicity(df, train_toxicity(df, df)),
    "jaccard": lambda df: JaccardJoin(df).components(),
}
CONFLICTING_COLUMNS = """block count fields found host kept label line lookup_key n_words node paths position row_key score segment
    size spans text_hash token_ids width words""".split()
REFERENCE_SQL = {
    queries.common_lines: queries.COMMON_LINES_SQL,
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
    queries.benchmark_hits: queries.BENCHMARK_HITS_SQL,
    queries.similarity_components: queries.SIMILARITY_COMPONENTS_SQL,
}
OTHER_QUERIES = [
    queries.bpe_round_trip,
    queries.personal_data,
    queries.secrets,
    queries.quality_verdicts,
    queries.page_texts,
    queries.toxicity_scores,
]


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_edge_case_row(spark, name):
    df = create_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (5, "one"),
            (5, "token=made-up-value"),
            (None, "one"),
            (None, None),
        ],
    )
    # The last text is intentionally invalid UTF-8.
    df = df.union(spark.sql("SELECT 99, CAST(X'61FF20C3' AS STRING)")).coalesce(2)
    label = nullif(col("doc_id") % 3, lit(2))
    input_cols = {
        "quality": label,
        "toxic": label,
        "item_id": col("doc_id"),
        "html": col("text"),
        "url": col("text"),
    }
    df = df.withColumns(
        input_cols | {name: lit(None).cast("date") for name in CONFLICTING_COLUMNS}
    )
    results = OPERATORS[name](df).drop("text", *input_cols).collect()
    assert_same_rows(([row.doc_id] for row in results), collect_sorted(df, "doc_id"))


@pytest.mark.parametrize(
    "query", [*REFERENCE_SQL, *OTHER_QUERIES], ids=lambda query: query.__name__
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_result_matches_reference_sql(spark, sample_data, query):
    sf_dir = str(sample_data / "sf0.01")
    assert_same_rows(
        query(spark, sf_dir).collect(), sql_rows(sf_dir, REFERENCE_SQL[query])
    )


@pytest.mark.parametrize(
    "query",
    [queries.personal_data, queries.quality_verdicts],
    ids=lambda query: query.__name__,
)
def test_row_level_rules_use_single_scan_without_shuffle_or_python_udfs(
    spark, folders, query
):
    plan = get_executed_plan(query(spark, folders["sample"]))
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Python|Arrow", plan)


def test_cli_writes_query_result(spark, tmp_path):
    main(
        [
            "common-lines",
            write_corpus(tmp_path, documents=[(7, "a\nb")]),
            str(tmp_path / "result"),
        ]
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "result")), "doc_id", "n_lines"
    ) == [(7, 2)]


def test_other_modules_do_not_depend_on_llm_package():
    modules = [
        path
        for path in Path(winback.__file__).parent.rglob("*.py")
        if path.parent.name != "llm"
    ]
    assert not [path for path in modules if "winback.llm" in path.read_text()]
