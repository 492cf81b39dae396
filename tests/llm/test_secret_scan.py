"""Test secret scanning against a brute-force scan of every text with every rule. All credentials are fake."""

from __future__ import annotations

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, create_df, sha256, write_corpus
from tests.support import collect_sorted, sql_rows
from winback.llm import queries, secret_scan, trigram_index
from winback.llm.secret_scan import RULES, SecretRule, find_secrets

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
TEXT_FRAGMENTS = [
    *"=: \"'\né🙂",
    "PassWord",
    "passwd=",
    "secret",
    "token: ",
    "api_key",
    "APIKEY",
    "toKen=",
    "AKIA",
    "Z9Z9Z9",
]
TEXT_FRAGMENTS += [
    "0123abcd",
    "0123abcd" * 3,
    "x",
    "ghp_" + "x" * 36,
    "xoxb-" + "1" * 10,
    "db://me:made-up@host",
]


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    return [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(3000)
        ),
    ]


def test_base_rules_match_reference_regexes(spark, tmp_path, folders, texts):
    texts = [
        *texts,
        "f" * 1_000_000,
        *(
            text
            for (text,) in sql_rows(folders["sample"], "SELECT text FROM documents")
        ),
    ]
    rows = collect_sorted(
        queries.secrets(spark, write_corpus(tmp_path, documents=enumerate(texts, -100)))
    )
    for text, (_, *counts, digest, spans) in zip(texts, rows, strict=True):
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        expected_spans = [span for *_, span in matches]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_RULES
        ], text
        assert digest == sha256(",".join(expected_spans)) and set(
            expected_spans
        ) <= set(spans.split(","))


def test_prebuilt_index_with_shuffle_join_finds_all_matches(spark, monkeypatch, texts):
    monkeypatch.setattr(secret_scan, "MOST_BROADCAST_BITMAPS", 0)
    docs_df = create_df(
        spark, [(None if i % 7 == 0 else i // 2, text) for i, text in enumerate(texts)]
    )
    rules = [SecretRule(rule.kind, rule.pattern) for rule in RULES]
    for text, spans in (
        find_secrets(docs_df, rules, trigram_index.build_index(docs_df))
        .select("text", "spans")
        .collect()
    ):
        matches = [
            (rule.kind, *match.span())
            for rule in rules
            for match in re.finditer(rule.pattern, text or "", re.A)
        ]
        assert list(map(tuple, spans)) == sorted(matches, key=lambda span: span[1])


def test_search_intersects_posting_lists(spark):
    docs_df = create_df(
        spark,
        [
            (0, "aki"),
            (1, "kia"),
            (2, "Akia"),
            (3, "kia aki"),
            (4, "ak"),
            (5, "ia kia"),
            (127, "AKIA"),
        ],
    )
    candidates_df = trigram_index.search(
        trigram_index.build_index(docs_df.coalesce(1)),
        [trigram_index.query_for("AKIA[A-Z]+")],
    )
    assert collect_sorted(candidates_df) == [(0, [0b1100]), (1, [-(2**63)])]


def test_only_rules_without_required_trigrams_use_full_scan(spark):
    assert [
        rule.kind for rule in RULES if not trigram_index.query_for(rule.pattern)
    ] == ["hex"]
    assert not any(
        map(
            trigram_index.query_for,
            ["ab", "abc|d", "(abc)?", "(abc)*x", "a.c", "a[^b]c"],
        )
    )
    assert trigram_index.query_for("x+(abc|def)") == {frozenset([b"abc", b"def"])}
    docs_df = create_df(spark, [(1, "AKIA" + "Z" * 16 + " " + "a" * 32)])
    empty_index = trigram_index.build_index(docs_df.limit(0))
    assert find_secrets(docs_df, index=empty_index).first().spans == [("hex", 21, 53)]


PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "ab",
            "abc",
            "cab",
            "[ab]",
            "[^a]",
            "[a-c]",
            ".",
            "é",
            r"\b",
            "(?=a)",
        ]
    ),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "{}{}", "({}|{})", "({})?{}", "({})+{}", "{}({}){{2,3}}"]
        ),
        inner,
        inner,
    ),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(PATTERNS)
def test_trigram_query_has_no_false_negatives(pattern):
    query = trigram_index.query_for(pattern)
    rng = Random(0)
    for match in re.finditer(
        pattern, "".join(rng.choices(["a", "B", "ab", "abc", "cab", "é", "\n"], k=600))
    ):
        assert all(
            any(trigram in match[0].encode().lower() for trigram in clause)
            for clause in query
        )
