"""Test decontamination against a brute-force comparison of every benchmark window at every document position."""

from __future__ import annotations

import re
from fractions import Fraction
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    lowercase_ascii,
    create_df,
    random_words,
    word_ngrams,
    sha256,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted
from winback.llm import decontamination, queries


def normalize_and_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def brute_force_contamination(docs, items, shingle_width, containment):
    windows = [
        (item_id, len(window), word_ngrams(window, min(shingle_width, len(window))))
        for item_id, text in items
        if (words := normalize_and_tokenize(text))
        for window in word_ngrams(words, min(10, len(words)))
    ]
    for doc_id, text in docs:
        words, hit_positions, matched_item_ids = (
            normalize_and_tokenize(text),
            set(),
            set(),
        )
        shingles_by_width = {
            width: word_ngrams(words, width) for width in range(1, shingle_width + 1)
        }
        for item_id, length, shingles in windows:
            doc_shingles = shingles_by_width[len(shingles[0])]
            for start in range(len(words) - length + 1):
                if sum(
                    a == b for a, b in zip(shingles, doc_shingles[start : start + 10])
                ) >= containment * len(shingles):
                    hit_positions.update(range(start, start + length))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_item_ids - {None}
        ), bool(hit_positions)


@pytest.mark.parametrize(
    ("shingle_width", "containment", "broadcast_bytes"),
    [(5, "1", 10**6), (2, "0.7", 0)],
)
def test_hits_match_brute_force(
    spark, monkeypatch, shingle_width, containment, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MOST_BROADCAST_BYTES", broadcast_bytes)
    rng = Random(1)
    passages = [
        random_words(rng, length, vocabulary=40) for length in (1, 3, 5, 9, 10, 11, 25)
    ] + [["ha"] * 12]
    items = [
        *enumerate(map(" ".join, passages)),
        (6, " ".join(passages[4])),
        (20, None),
        (21, "?!"),
        (None, "É é"),
    ]
    texts = [*EDGE_CASE_TEXTS, "ha " * 9, "ha " * 30]
    for _ in range(80):
        excerpt = rng.choice(passages)[rng.randrange(2) :][: rng.choice([9, 10, 30])]
        words = [word.upper() if rng.random() < 0.95 else "other" for word in excerpt]
        texts.append(
            rng.choice([" ", ", ", "_\n"]).join(
                random_words(rng, 2, 40)[: rng.randrange(3)] + words
            )
        )
    docs = [*enumerate(texts), (9, texts[9]), (9, texts[10]), (None, texts[9])]
    benchmark = create_df(spark, items + items[:2], "benchmark")
    result_df = decontamination.find_contamination(
        create_df(spark, docs), benchmark, 10, shingle_width, float(containment)
    )
    assert_same_rows(
        result_df.select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ).collect(),
        brute_force_contamination(docs, items, shingle_width, Fraction(containment)),
    )


def test_hashes_item_ids_in_lexicographic_order_and_scans_long_texts_fully(
    spark, tmp_path
):
    docs = [(1, "filler " * 200_000 + "The capital, of peru!"), (2, "the capital of")]
    sf_dir = write_corpus(
        tmp_path,
        documents=docs,
        benchmark=[(9, "the capital of Peru"), (10, "of Peru")],
    )
    assert collect_sorted(queries.benchmark_hits(spark, sf_dir)) == [
        (1, 200_004, 4, 2, sha256("10,9"), True),
        (2, 3, 0, 0, sha256(""), False),
    ]
