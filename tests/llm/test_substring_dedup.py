"""Test substring deduplication against a brute-force reference that indexes every word n-gram."""

from __future__ import annotations

import math
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    random_words,
    word_ngrams,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan, collect_sorted
from winback.llm.substring_dedup import doubling_lengths, remove_repeated_passages


def brute_force_dedup(docs, window):
    ranks = [math.inf if doc_id is None else doc_id for doc_id, _ in docs]
    min_rank_by_ngram = {}
    for rank, (_, text) in zip(ranks, docs):
        for ngram in word_ngrams(split_words(text), window):
            min_rank_by_ngram[ngram] = min(min_rank_by_ngram.get(ngram, rank), rank)
    for rank, (doc_id, text) in zip(ranks, docs):
        words = split_words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(word_ngrams(words, window))
            if min_rank_by_ngram[ngram] < rank
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize(
    ("window", "first_length", "block_bytes"),
    [(13, 4, 50_000), (13, 1, 10**9), (50, 4, 200_000), (3, 4, 50_000)],
)
def test_dedup_matches_brute_force(spark, window, first_length, block_bytes):
    rng = Random(window)
    passages = [
        random_words(rng, length) for length in (4, 8, 12, 13, 14, 30, 49, 50, 120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 40,
        "x " * 13,
        " ".join(random_words(rng, 100_000) + passages[-1]),
    ]
    for _ in range(150):
        parts = [
            rng.choice(
                [*passages, random_words(rng, 3), random_words(rng, 30, vocabulary=2)]
            )
            for _ in range(3)
        ]
        texts.append(rng.choice([" ", "\n", " \t"]).join(sum(parts, [])))
    docs = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    docs += [
        docs[-1],
        (docs[-2][0], docs[-3][1]),
        (None, docs[-4][1]),
        (None, "y " * 60),
        (None, "y " * 60),
    ]
    deduplicated_df = remove_repeated_passages(
        create_df(spark, docs), window, first_length, block_bytes
    )
    assert_same_rows(
        deduplicated_df.drop("removed_spans").collect(), brute_force_dedup(docs, window)
    )


def test_removed_spans_are_offsets_into_input_text(spark):
    docs = [(1, "a b c"), (2, "🙂 a  b\nc é a b c"), (3, "a b c"), (4, "A b c")]
    assert collect_sorted(
        remove_repeated_passages(create_df(spark, docs), window=3),
        "doc_id",
        "removed_spans",
        "kept_text",
    ) == [
        (1, [], "a b c"),
        (2, [(2, 8), (11, 16)], "🙂 é"),
        (3, [(0, 5)], ""),
        (4, [], "A b c"),
    ]


def test_lengths_double_up_to_window_size():
    assert doubling_lengths(1, 13) == [1, 2, 4, 8, 13]
    assert doubling_lengths(4, 16) == [4, 8, 16]
    with pytest.raises(ValueError):
        doubling_lengths(0, 13)


def test_texts_are_shuffled_once_for_all_levels(spark, folders):
    plan = get_executed_plan(
        remove_repeated_passages(
            spark.read.parquet(f"{folders['sample']}/documents.parquet")
        )
    )
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 3
