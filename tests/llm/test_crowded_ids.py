"""Test key skew: null ids and duplicates (a third of the rows each) must spread across tasks with complete results."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.llm.support import create_df, random_words
from tests.llm.test_substring_dedup import brute_force_dedup
from tests.support import assert_same_rows, collect_sorted
from winback.llm.blocks import DocumentBlocks
from winback.llm.jaccard_join import JaccardJoin
from winback.llm.substring_dedup import remove_repeated_passages

BLOCK_BYTES = 20_000
TEXTS = [" ".join(random_words(Random(seed), 40)) for seed in range(500)]
# The first 100 rows with a null id duplicate the text of rows with a non-null id.
DOCS = [
    *enumerate(TEXTS[:300]),
    *((None, text) for text in TEXTS[200:]),
    *[(7, TEXTS[7])] * 300,
]


@pytest.fixture(scope="module")
def join(spark):
    return JaccardJoin(create_df(spark, DOCS), block_bytes=BLOCK_BYTES)


def test_block_size_is_bounded_with_skewed_ids(spark):
    blocks = DocumentBlocks.of(create_df(spark, DOCS), BLOCK_BYTES)
    sizes = blocks.rows.groupBy("block").agg(F.sum(length("text"))).collect()
    assert max(size for _, size in sizes) < 2 * BLOCK_BYTES
    assert_same_rows(collect_sorted(blocks.rows, "doc_id", "text"), DOCS)


def test_rows_with_same_id_are_not_deduplicated_against_each_other_across_blocks(spark):
    deduped_df = remove_repeated_passages(
        create_df(spark, DOCS), block_bytes=BLOCK_BYTES
    )
    assert_same_rows(
        deduped_df.drop("removed_spans").collect(), brute_force_dedup(DOCS, 13)
    )


def test_assigns_every_row_to_its_component(join):
    expected = [
        (doc_id, TEXTS.index(text) if text in TEXTS[:300] else None)
        for doc_id, text in DOCS
    ]
    assert_same_rows(
        collect_sorted(join.components(), "doc_id", "component_id"), expected
    )


def test_keeps_one_row_per_distinct_text(join):
    expected = [*enumerate(TEXTS[:300]), *((None, text) for text in TEXTS[300:])]
    assert_same_rows(join.deduplicated().collect(), expected)
