"""Detect personal data (PII) with native Spark expressions: match patterns, validate matches and score by context."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    forall,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from winback.functions.records import make_struct
from winback.llm.corpus import sanitize_text
from winback.llm.expressions import array_sum, let, extract_match_spans

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3

# Context words suggesting that a number is a non-personal identifier.
NON_PII_CONTEXT_WORDS = (
    "version",
    "build",
    "release",
    "isbn",
    "sku",
    "serial",
    "tracking",
    "invoice",
    "order",
)


@dataclass(frozen=True)
class Recognizer:
    """The detection rule for one kind of personal data.

    Attributes:
        pattern: a Java regular expression whose leftmost non-overlapping matches are the candidates.
        clue: a cheaper prefilter pattern that must match every text that ``pattern`` matches.
        validator: checks whether a candidate is valid. Invalid ones are dropped and their substrings are not retried.
        score: the base confidence of a validated match, before adjusting for context.
        context: words that raise the score when they appear near the match.
        always: report validated matches regardless of their score.
    """

    kind: str
    pattern: str
    clue: str
    validator: Callable[[Column], Column]
    score: float
    context: Sequence[str]
    always: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    """Return a validator that checks that the digit count is within the given inclusive range."""
    return lambda value: length(_extract_digits(value)).between(min_digits, max_digits)


def is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = array_sum(
        transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    )
    return when(
        make_digit_count_validator(13, 19)(value), checksum % 10 == 0
    ).otherwise(False)


def is_iban(value: Column) -> Column:
    """Validate an IBAN's length and mod-97 checksum.

    With the first four characters moved to the end and A to Z mapped to 10 to 35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def is_routing_number(value: Column) -> Column:
    """Validate a nine-digit US bank routing number: its digits, weighted 3, 7, 1, must sum to a multiple of 10."""
    weights = lit([3, 7, 1])
    return (
        array_sum(
            transform(
                split(value, ""), lambda digit, i: digit.cast("int") * weights[i % 3]
            )
        )
        % 10
        == 0
    )


def is_ipv4(value: Column) -> Column:
    """Check that every octet is at most 255."""
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_social_security_number(value: Column) -> Column:
    """Check that no segment is all zeros and that the area number is neither 666 nor above 899."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


# Quantifiers are possessive, and a match can begin only at the start of a run or the end of the previous match. This
# gives the same matches, but in linear time and constant stack depth on runs of a million letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        validator=lambda value: lit(True),
        score=0.7,
        context=("email", "mail", "contact", "write"),
        always=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        clue="[0-9]",
        validator=is_ipv4,
        score=0.6,
        context=("ip", "address", "host", "server", "client", "login"),
        always=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        clue="[0-9]",
        validator=is_card_number,
        score=0.7,
        context=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "cvv",
            "expires",
        ),
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue="[0-9]",
        validator=make_digit_count_validator(9, 15),
        score=0.6,
        context=("phone", "telephone", "tel", "mobile", "call", "fax", "whatsapp"),
        always=True,
    ),
    Recognizer(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
        clue="[0-9]",
        validator=is_iban,
        score=0.8,
        context=("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clue="[0-9]",
        validator=is_social_security_number,
        score=0.5,
        context=("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "routing",
        r"(?<![\w.-])[0-9]{9}(?![\w-])",
        clue="[0-9]",
        validator=is_routing_number,
        score=0.3,
        context=("routing", "aba", "bank", "wire"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(.-])(?<![0-9] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![ .-]?[0-9])",
        clue="[0-9]",
        validator=make_digit_count_validator(9, 12),
        score=0.3,
        context=("phone", "telephone", "tel", "mobile", "call", "fax", "whatsapp"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` array of ``(kind, start, end, score)``, ordered by recognizer and then by start.

    Offsets are in code points. A nearby context word adds ``CONTEXT_WEIGHT`` to the score, and a non-PII context word
    subtracts it. Spans below ``min_score`` are dropped, except for kinds that are always reported. Spans of different
    kinds may overlap. Null or empty text has no spans. Rows are scanned independently, so there is no shuffle and
    duplicate rows are preserved.
    """
    prefilters = list(dict.fromkeys(recognizer.clue for recognizer in recognizers))

    def scan(text: Column, hits: Column) -> Column:
        spans_by_kind = (
            when(
                hits[prefilters.index(recognizer.clue)],
                _spans(text, recognizer, min_score),
            ).otherwise(array())
            for recognizer in recognizers
        )
        return concat(*spans_by_kind)

    spans = let(
        sanitize_text(),
        lambda text: let(
            array(*map(text.rlike, prefilters)), lambda hits: scan(text, hits)
        ),
    )
    return docs.withColumn("spans", spans)


def _spans(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    def score_match(match: Column) -> Column:
        evidence = _contains_keyword(
            match["nearby"], recognizer.context
        ) - _contains_keyword(match["nearby"], NON_PII_CONTEXT_WORDS)
        score = greatest(
            lit(0.0),
            least(lit(1.0), F.round(recognizer.score + CONTEXT_WEIGHT * evidence, 6)),
        )
        return make_struct(
            kind=lit(recognizer.kind),
            start=match["start"],
            end=match["end"],
            score=score,
        )

    candidates = extract_match_spans(text, recognizer.pattern, CONTEXT_CHARACTERS)
    spans = transform(
        F.filter(candidates, lambda match: recognizer.validator(match["value"])),
        score_match,
    )
    return (
        spans
        if recognizer.always
        else F.filter(spans, lambda span: span["score"] >= min_score)
    )


def _contains_keyword(context: Column, keywords: Sequence[str]) -> Column:
    return (
        context.rlike(rf"(?i)\b(?:{'|'.join(map(re.escape, keywords))})\b").cast("int")
        if keywords
        else lit(0)
    )
