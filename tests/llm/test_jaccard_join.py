"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    lowercase_ascii,
    create_df,
    random_words,
    word_ngrams,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan, collect_sorted
from winback.llm.jaccard_join import JaccardJoin
from winback.llm.prefix_tree import PrefixTree, ShingleSet


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = random_words(
            rng, rng.randrange(2), vocabulary=8
        )
    return words


@pytest.fixture(scope="module")
def texts():
    """Generate clusters near the threshold, a chain of successive edits, prefixes of one text, and very short texts."""
    rng, word_lists = Random(1), []
    for length, n_copies in [(30, 10), (70, 90), (150, 40), (20_000, 2)]:
        original = random_words(rng, length)
        word_lists += [
            apply_random_edits(rng, original, rng.randrange(4)) for _ in range(n_copies)
        ]
    for _ in range(25):
        word_lists.insert(
            0,
            apply_random_edits(
                rng,
                word_lists[0] if len(word_lists[0]) > 50 else random_words(rng, 100),
                1,
            ),
        )
    word_lists += [original[:length] for length in range(1, 60, 2)]
    rng.shuffle(word_lists)
    return [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\nB",
        "É",
        "é",
        "x x x x x x",
        "x " * 50,
        *map(" ".join, word_lists),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "chunk_sets", "block_bytes"),
    [(3, "0.9", 8, 20_000), (5, "0.8", 256, 10**9)],
)
def test_pairs_and_components_match_brute_force(
    spark, texts, width, threshold, chunk_sets, block_bytes
):
    word_lists = (split_words(lowercase_ascii(text)) for text in texts)
    sets = [
        frozenset(word_ngrams(words, min(width, len(words))) if words else ())
        for words in word_lists
    ]
    classes = {
        doc_id: sets.index(shingles) for doc_id, shingles in enumerate(sets) if shingles
    }
    pairs, components = [], [classes.get(doc_id, doc_id) for doc_id in range(len(sets))]
    for left, right in combinations(sorted(set(classes.values())), 2):
        overlap = len(sets[left] & sets[right])
        if (
            similarity := Fraction(
                overlap, len(sets[left]) + len(sets[right]) - overlap
            )
        ) >= Fraction(threshold):
            pairs.append((left, right, float(similarity)))
            min_id, max_id = sorted([components[left], components[right]])
            components = [
                min_id if component == max_id else component for component in components
            ]

    join = JaccardJoin(
        create_df(spark, enumerate(texts)),
        width,
        float(threshold),
        chunk_sets,
        block_bytes,
    )
    assert collect_sorted(join.components()) == list(
        zip(range(len(sets)), map(len, sets), components)
    )
    assert collect_sorted(join.classes()) == list(classes.items())
    assert_same_rows(join.pairs().collect(), pairs)


def test_threshold_is_inclusive(spark):
    docs = [(length, " ".join("abcdefghij"[:length])) for length in (8, 9, 10)]
    assert collect_sorted(JaccardJoin(create_df(spark, docs), 1, 0.9).components()) == [
        (8, 8, 8),
        (9, 9, 9),
        (10, 10, 9),
    ]


def test_keeps_one_row_per_component(spark):
    docs = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (2, "other"),
        (None, "own"),
        (4, None),
        (5, ""),
    ]
    deduped_df = JaccardJoin(create_df(spark, docs)).deduplicated()
    assert collect_sorted(deduped_df) == [
        (None, "own"),
        (2, "A  b"),
        (2, "other"),
        (4, None),
        (5, ""),
    ]


def test_skips_text_aggregation_without_duplicate_rows(spark):
    deduped_df = JaccardJoin(
        create_df(spark, [(1, "a b"), (2, "a b"), (2, "other")])
    ).deduplicated()
    assert "first(text" not in get_executed_plan(deduped_df)
    assert collect_sorted(deduped_df) == [(1, "a b"), (2, "other")]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 511), st.integers(0, 2)), max_size=25),
    st.integers(1, 10),
)
def test_prefix_tree_does_not_prune_similar_sets(set_specs, threshold_tenths):
    threshold = Fraction(threshold_tenths, 10)
    sets = [
        ShingleSet(node, node, bits.bit_count() + n_unshared, bits)
        for node, (bits, n_unshared) in enumerate(set_specs)
    ]
    tree = PrefixTree(threshold)
    for probe in sets:
        overlaps = [
            (stored, (stored.bits & probe.bits).bit_count())
            for stored in sets[: probe.node]
        ]
        expected = [
            stored.node
            for stored, overlap in overlaps
            if overlap >= threshold * (stored.size + probe.size - overlap)
        ]
        assert sorted(stored.node for stored, _ in tree.similar(probe)) == expected
        tree.insert(probe)
