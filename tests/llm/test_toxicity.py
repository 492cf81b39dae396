"""Test toxicity scoring against held-out labels. The toxic terms in the generated corpus are synthetic."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest

from tests.llm.support import create_df, random_words, write_corpus
from tests.support import collect_sorted, sql_rows
from winback.llm import queries
from winback.llm.noisy_or import Bags, NoisyOr
from winback.llm.toxicity import score_toxicity, train_toxicity


@pytest.fixture(scope="module")
def corpus():
    rng, docs, labels = Random(1), [], []
    for doc_id in range(600):
        sentences = [
            random_words(rng, 8, vocabulary=300) for _ in range(rng.randint(1, 30))
        ]
        if is_toxic := doc_id % 6 == 0:
            rng.choice(sentences)[3] = rng.choice(
                ["grobnik", "Snarfing", "snarfer", "snarfed"]
            )
        docs.append((doc_id, ". ".join(map(" ".join, sentences))))
        labels.append((doc_id, None, int(is_toxic != (doc_id % 97 == 1))))
    return docs, labels


def test_locates_toxic_sentences_using_only_document_labels(spark, corpus):
    docs, labels = corpus
    labels = create_df(spark, [*labels, (5, 1, None), (None, 1, 1)], "labels")
    model = train_toxicity(create_df(spark, docs + docs[:50]), labels)
    clean_text = ". ".join(
        " ".join(random_words(Random(seed), 8, vocabulary=300)) for seed in range(5000)
    )
    texts = [
        "Très bien. You “GROBNIK” v1.2, go!\nFine\nsuch snarfery",
        clean_text,
        f"{clean_text}. A grobnik.",
        None,
    ]
    rows = collect_sorted(
        score_toxicity(create_df(spark, enumerate(texts)), model),
        "doc_id",
        "score",
        "toxic_sentences",
    )
    assert [score >= 0.5 for _, score, _ in rows] == [True, False, True, False]
    assert [
        [texts[doc_id][start:end] for start, end, _ in sentences]
        for doc_id, _, sentences in rows
    ] == [
        ["You “GROBNIK” v1.2, go", "such snarfery"],
        [],
        ["A grobnik"],
        [],
    ]


def test_distinguishes_toxic_terms_from_their_benign_stem(spark):
    rng, docs = Random(2), []
    for doc_id in range(400):
        suffix = random_words(rng, 1)[0] if doc_id % 5 == 0 else ""
        docs.append(
            (
                doc_id,
                " ".join([*random_words(rng, 30, vocabulary=300), f"dunkel{suffix}"]),
            )
        )
    labels_df = create_df(
        spark, [(doc_id, None, int(doc_id % 5 == 0)) for doc_id, _ in docs], "labels"
    )
    model = train_toxicity(create_df(spark, docs), labels_df)
    scored_df = score_toxicity(
        create_df(spark, [(1, "so dunkel"), (2, "so dunkelwartig")]), model
    )
    assert collect_sorted(scored_df.filter("score >= 0.5"), "doc_id") == [(2,)]


def test_held_out_labels_do_not_affect_scores(spark, corpus, tmp_path_factory):
    def compute_scores(labels):
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        return collect_sorted(queries.toxicity_scores(spark, corpus_dir))

    docs, labels = corpus
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, _ in docs]
    baseline = compute_scores(labels)
    assert [row[1] for row in baseline] == held_out
    assert (
        compute_scores(
            [
                (doc_id, 0, toxic ^ held_out[doc_id])
                for doc_id, _, toxic in reversed(labels)
            ]
        )
        == baseline
    )


def test_bag_score_is_noisy_or_of_instance_scores():
    bags = Bags(
        2,
        bag=np.array([0, 0]),
        instance=np.array([0, 1, 1]),
        feature=np.array([0, 0, 1]),
    )
    bag_scores, instance_scores = NoisyOr(
        -np.log([0.5, 0.2]), leak=-np.log(0.9)
    ).scores(bags)
    assert instance_scores == pytest.approx([0.5, 0.9]) and bag_scores == pytest.approx(
        [1 - 0.5 * 0.1 * 0.9, 0.1]
    )


def test_held_out_accuracy_on_sample_data(spark, folders):
    # Some toxic texts in the sample have no toxic term left, and such terms also occur in clean non-English texts.
    true_labels = dict(sql_rows(folders["large"], "SELECT doc_id, toxic FROM labels"))
    rows = queries.toxicity_scores(spark, folders["large"]).filter("held_out").collect()
    assert (
        np.mean([row.predicted for row in rows if true_labels.get(row.doc_id) == 1])
        >= 0.85
    )
    assert (
        np.mean([row.predicted for row in rows if true_labels.get(row.doc_id) == 0])
        <= 0.01
    )
