"""Classify text quality with interpretable rules, learned from labels and evaluated as native Spark expressions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from winback.functions.records import make_struct
from winback.llm.corpus import sample_labelled_docs, sanitize_text, expand_struct
from winback.llm.decision_list import DecisionList
from winback.llm.expressions import (
    NON_WHITESPACE_PATTERN,
    extract_matches,
    covered_length,
    let,
    shingles,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_NGRAM_SIZE = 3

_SENTENCE_END = r"""[.!?。]["')]?\s*$"""


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add count columns computed over each document's full text. All counts are 0 for null or empty text.

    Words are separated by ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts non-blank
    lines, ``n_dup_lines`` those that duplicate an earlier line, and ``n_closed_lines`` those that end in terminal
    punctuation. ``n_repeat_words`` counts the words covered by any trigram that occurs more than once in the text.
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_closed_lines": size(
                F.filter(lines, lambda line: right(line, lit(8)).rlike(_SENTENCE_END))
            ),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "n_punctuation": regexp_count(text, lit(r"\p{Punct}")),
        }
        return make_struct(
            **{name: count.cast("long") for name, count in counts.items()}
        )

    def compute_statistics(text: Column) -> Column:
        nonblank = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        return let(
            extract_matches(text, NON_WHITESPACE_PATTERN),
            lambda words: let(nonblank, lambda lines: build_counts(text, words, lines)),
        )

    return expand_struct(docs, let(sanitize_text(), compute_statistics))


def train_quality_rules(
    docs: DataFrame, labels: DataFrame, max_samples: int = 20_000
) -> DecisionList:
    """Fit a decision list to ``labels.quality`` (1 is good), using the documents that pass the base filter.

    Features for at most ``max_samples`` labelled documents, about ten values each, are collected to the driver.
    Without usable labels, the rules keep every document that passes the base filter.
    """
    features = _build_features()
    sample = with_statistics(sample_labelled_docs(docs, labels, "quality", max_samples))
    example = struct(
        _fails_base_filter().alias("failed"),
        "label",
        array(*features.values()).alias("values"),
    )
    per_document = sample.groupBy(xxhash64("doc_id").alias("draw")).agg(
        F.min(example).alias("example")
    )
    examples = [
        row.example for row in sorted(per_document.collect()) if not row.example.failed
    ]
    values = np.array([example["values"] for example in examples], float).reshape(
        -1, len(features)
    )
    return DecisionList.learn(
        dict(zip(features, values.T)),
        np.array([example.label for example in examples], bool),
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add text statistics, the ``base_failed`` and ``kept`` flags, and the learned ``rule`` that matched, if any.

    The base filter rejects texts with fewer than 50 words, including null or empty ones, and texts with more than half
    of their words in repeated trigrams. Rows are evaluated independently, without a shuffle.
    """
    features = _build_features()
    failed = _fails_base_filter()
    return with_statistics(docs).withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & rules.verdict(features),
            "rule": when(~failed, rules.reason(features)),
        }
    )


def _fails_base_filter() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )


def _build_features() -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(col(denominator), lit(1))

    return {
        "words": col("n_words").cast("double"),
        "chars_per_word": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "closed_line_share": ratio("n_closed_lines", "n_lines"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, found by sorting the n-grams and comparing adjacent entries."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_ngrams, index - 1)
            next_entry = get(sorted_ngrams, index + 1)
            return (entry["run"] == prev_entry["run"]) | (
                entry["run"] == next_entry["run"]
            )

        starts = sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])
        return covered_length(
            transform(
                starts,
                lambda start: make_struct(start=start, end=start + REPEAT_NGRAM_SIZE),
            )
        )

    ngrams = transform(
        shingles(words, REPEAT_NGRAM_SIZE),
        lambda ngram, start: make_struct(run=ngram, start=start),
    )
    return let(sort_array(ngrams), count_covered_words)
