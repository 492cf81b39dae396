"""Column expressions for words, shingles and regex match spans, with near-linear cost in the text length."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    element_at,
    flatten,
    greatest,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

from winback.functions.records import make_struct

WHITE_SPACE = " \t\n\v\f\r"
# In Java, \s matches exactly the six characters in WHITE_SPACE.
NON_WHITESPACE_PATTERN = r"\S+"
ALPHANUMERIC_WORD_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"

_SUMS_PER_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def extract_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as an array of strings."""
    return regexp_extract_all(text, lit(pattern), 0)


def shingles(words: Column, width: Column | int) -> Column:
    """Return all space-joined n-grams of ``width`` words. ``words`` should be bound with ``let``."""
    starts = sequence(lit(1), size(words) - width + 1)
    ngrams = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, width))
    )
    return when(size(words) >= width, ngrams).otherwise(array())


def array_sum(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def covered_length(spans: Column) -> Column:
    """Return the length of the union of ``(start, end)`` spans, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_struct(
            length=acc["length"] + max_end - greatest(acc["reach"], span["start"]),
            reach=max_end,
        )

    return aggregate(spans, make_struct(length=0, reach=0), merge_span)["length"].cast(
        "long"
    )


def extract_match_spans(text: Column, pattern: str, context: int = 0) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, value, nearby)`` structs.

    Offsets are in code points and end-exclusive. ``nearby`` contains up to ``context`` characters from each side,
    truncated at adjacent matches. Offsets are derived from the lengths of the matches and the gaps between them, so
    the pattern must not match the empty string.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            nearby = concat_ws(
                " ",
                right(gaps[index], lit(context)),
                left(gaps[index + 1], lit(context)),
            )
            return make_struct(
                start=end - length(matches[index]),
                end=end,
                value=matches[index],
                nearby=nearby,
            )

        offset_deltas = transform(
            matches, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(let(offset_deltas, _prefix_sums), build_span)

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return let(extract_matches(text, pattern), build_spans_or_empty)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _prefix_sums(steps: Column) -> Column:
    """Compute prefix sums of a non-empty array, in blocks because each append copies the accumulator array."""

    def cumulative_sums(initial: Column, numbers: Column) -> Column:
        return aggregate(
            numbers,
            array(initial),
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )

    def scan_blocks(blocks: Column, offsets: Column) -> Column:
        return flatten(
            transform(
                blocks,
                lambda block, i: F.slice(
                    cumulative_sums(offsets[i], block), 2, _SUMS_PER_BLOCK
                ),
            )
        )

    starts = sequence(lit(1), size(steps), lit(_SUMS_PER_BLOCK))
    return let(
        transform(starts, lambda start: F.slice(steps, start, _SUMS_PER_BLOCK)),
        lambda blocks: let(
            cumulative_sums(lit(0), transform(blocks, array_sum)),
            lambda offsets: scan_blocks(blocks, offsets),
        ),
    )
