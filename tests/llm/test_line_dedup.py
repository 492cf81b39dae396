"""Test line deduplication against hand-computed results."""

from __future__ import annotations

import re

from tests.llm.support import create_df
from tests.support import (
    LARGE_JOIN_CONF,
    get_executed_plan,
    collect_sorted,
    session_settings,
)
from winback.llm.line_dedup import drop_common_lines


def test_drops_all_occurrences_of_lines_reaching_min_documents(spark):
    docs = [
        (1, "Menu\nfirst\n\nÉ\ntwo only"),
        (2, " \tMENU\r\nsecond\n\né\nmenu\ntwo only\ntwo only"),
        (3, "menu"),
        (4, "menu\N{NO-BREAK SPACE}\n\né\n"),
        (5, None),
    ]
    deduped_df = drop_common_lines(create_df(spark, docs), min_documents=3)
    assert collect_sorted(
        deduped_df, "doc_id", "n_lines", "n_dropped", "dropped_lines", "kept_text"
    ) == [
        (1, 5, 1, [0], "first\n\nÉ\ntwo only"),
        (2, 7, 2, [0, 4], "second\n\né\ntwo only\ntwo only"),
        (3, 1, 1, [0], ""),
        (4, 4, 0, [], docs[3][1]),
        (5, 1, 0, [], ""),
    ]


def test_rows_with_same_id_count_as_one_document_but_are_filtered_separately(spark):
    docs = [(1, "a\nb"), (1, "a\nb"), (1, "b\nc\na"), (None, "a\nd"), (None, "d")]
    assert collect_sorted(
        drop_common_lines(create_df(spark, docs), min_documents=2),
        "doc_id",
        "kept_text",
    ) == [
        (None, "d"),
        (None, "d"),
        (1, "b"),
        (1, "b"),
        (1, "b\nc"),
    ]


def test_heavily_duplicated_row_triggers_skew_join(spark):
    doc_ids = sorted([*range(20), *[7] * 20_000])
    docs = create_df(spark, [(doc_id, f"own {doc_id}\nmenu") for doc_id in doc_ids])
    # Lower the size thresholds because identical rows compress to almost nothing.
    size_conf = dict.fromkeys(
        [name for name in LARGE_JOIN_CONF if name.endswith("InBytes")], 1000
    )
    with session_settings(
        spark,
        LARGE_JOIN_CONF
        | size_conf
        | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        deduped_df = drop_common_lines(docs).select("doc_id", "kept_text")
        assert re.search(
            r"Join\(skew=true\) \[[^\]]*lookup_key", get_executed_plan(deduped_df)
        )
    assert collect_sorted(deduped_df) == [
        (doc_id, f"own {doc_id}") for doc_id in doc_ids
    ]


def test_handles_document_with_many_lines(spark):
    unique_lines = [f"line {i}" for i in range(60_000)]
    deduped_df = drop_common_lines(
        create_df(spark, [(1, "\nshared\n".join(unique_lines)), (2, "shared")]),
        min_documents=2,
    )
    assert collect_sorted(deduped_df, "doc_id", "kept_text") == [
        (1, "\n".join(unique_lines)),
        (2, ""),
    ]
