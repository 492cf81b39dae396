"""Test quality statistics against a Python reference implementation, and learned rules against held-out labels."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_words,
    word_ngrams,
    split_words,
    write_corpus,
)
from tests.support import collect_sorted
from winback.llm import queries
from winback.llm.corpus import is_held_out, read_table
from winback.llm.decision_list import Condition, DecisionList, Rule


def base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(word_ngrams(words, 3))
    repeated = {
        start + offset
        for start, ngram in enumerate(word_ngrams(words, 3))
        if counts[ngram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_base_statistics_and_verdicts_match_reference_without_labels(spark, tmp_path):
    rng = Random(1)
    unique_words = [f"w{i}" for i in range(50)]
    fragments = [
        "a ",
        "a ",
        "b ",
        "A\t",
        "\n",
        "\r\n",
        "é🙂 ",
        "#<",
        "\N{NO-BREAK SPACE}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(unique_words),
        " ".join(unique_words[1:]),
        " ".join(random_words(rng, 200_000, vocabulary=60)),
    ]
    texts += [" ".join(unique_words[:25] + ["x"] * repeats) for repeats in (25, 26)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(500)]
    verdicts_df = queries.quality_verdicts(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    expected = map(base_statistics, texts)
    assert collect_sorted(verdicts_df) == [
        (doc_id, *row, not row[-1], None) for doc_id, row in enumerate(expected)
    ]


def test_sequential_covering_recovers_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(1)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = ~(
        (features["a"] > 0.85) | ((features["b"] <= 0.3) & (features["c"] > 0.6))
    )
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    model = DecisionList.learn(
        {name: values[:4000] for name, values in features.items()}, noisy_labels[:4000]
    )

    assert {
        frozenset(condition.feature for condition in rule.conditions)
        for rule in model.rules[:2]
    } == {
        frozenset("a"),
        frozenset("bc"),
    }
    rejected = np.any([rule.covers(features) for rule in model.rules], axis=0)
    assert (
        model.default
        and len(model.rules) <= 4
        and (rejected != true_labels)[4000:].mean() > 0.98
    )


def test_uninformative_features_produce_no_rules():
    assert DecisionList.learn({"a": np.ones(9)}, np.arange(9) < 3) == DecisionList(
        (), False
    )
    assert DecisionList.learn({"a": np.ones(0)}, np.ones(0, bool)) == DecisionList(
        (), True
    )


def test_first_matching_rule_determines_verdict(spark):
    model = DecisionList(
        [
            Rule((Condition("id", True, 1.5),), True),
            Rule((Condition("id", True, 0.5),), False),
        ]
    )
    features = {"id": col("id")}
    assert collect_sorted(
        spark.range(3).select("id", model.verdict(features), model.reason(features))
    ) == [
        (0, True, None),
        (1, False, "id > 0.5"),
        (2, True, "id > 1.5"),
    ]


def test_learned_rules_agree_with_held_out_labels(spark, folders):
    verdicts_df = queries.quality_verdicts(spark, folders["large"]).filter(
        is_held_out()
    )
    rows = verdicts_df.join(
        read_table(spark, folders["large"], "labels"), "doc_id"
    ).collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.kept == quality
                    for row in rows
                    if row.quality == quality and not row.base_failed
                ]
            )
            > 0.95
        )
