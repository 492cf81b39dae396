"""Test PII detection against reference Python regular expressions. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
from random import Random

from tests.llm.support import EDGE_CASE_TEXTS, create_df, sha256, write_corpus
from tests.support import collect_sorted, sql_rows
from winback.llm import queries
from winback.llm.personal_data import find_personal_data


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def test_basic_pii_types_match_reference_regexes(spark, tmp_path, folders):
    rng = Random(1)
    fragments = [
        *"@..-- +_(é🙂\n",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "25",
        "0255",
        "256",
        "1.2.3",
        "+1 555",
        "4111 1111 1111 1111",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 30 + "1.1.1.1",
        "1.1.1.1 é " * 700,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += [
        text for (text,) in sql_rows(folders["sample"], "SELECT text FROM documents")
    ]
    results = collect_sorted(
        queries.personal_data(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )
    for text, (_, *counts, digest, spans) in zip(texts, results, strict=True):
        spans_by_kind = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        basic_spans = ",".join(sum(spans_by_kind, []))
        assert (counts, digest) == (
            list(map(len, spans_by_kind)),
            sha256(basic_spans),
        ) and spans.startswith(basic_spans), text


def test_checksum_validation_and_context_scoring(spark):
    cases = {
        "pay 4111-1111-1111-1111": [("card", "4111-1111-1111-1111", 0.7)],
        "Credit card: 4111111111111111": [("card", "4111111111111111", 1.0)],
        "card 4111111111111112": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.3)],
        "🙂 GB82 WEST 1234 5698 7654 32.": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "IBAN GB82WEST12345698765432": [("iban", "GB82WEST12345698765432", 1.0)],
        "IBAN GB83WEST12345698765432": [],
        "123-45-6789": [("ssn", "123-45-6789", 0.5)],
        "serial 123-45-6789": [],
        "ssn 666-45-6789": [],
        "routing 123456780": [("routing", "123456780", 0.6)],
        "routing 123456781 or just 123456780x": [],
        "call (555) 010-0199 today": [("local_phone", "(555) 010-0199", 0.6)],
        "(555) 010-0199": [],
        "call +1 (555) 010-0199": [("phone", "+1 (555) 010-0199", 0.9)],
    }
    results = (
        find_personal_data(create_df(spark, enumerate(cases)))
        .select("text", "spans")
        .collect()
    )
    actual = {
        text: [(kind, text[start:end], score) for kind, start, end, score in spans]
        for text, spans in results
    }
    assert actual == cases


def test_long_repetitive_input_does_not_overflow_or_stall(spark):
    texts = [
        "7" * 10**6,
        "a" * 10**6 + " b@c.d",
        "a@b" + ".c" * 300_000,
        "+1 " * 100_000,
        "12,1.1.1.1;" * 30_000,
    ]
    span_counts_df = find_personal_data(create_df(spark, enumerate(texts))).selectExpr(
        "doc_id", "size(spans)"
    )
    assert collect_sorted(span_counts_df) == list(enumerate([0, 1, 1, 0, 30_000]))
