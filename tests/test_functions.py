"""Check rounding, number formatting, strict parsing and time arithmetic against plain Python."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from tests.awkward_shop import BAD_PRICES, BAD_TIMES
from winback.functions import numbers, text, times


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema)
        .coalesce(1)
        .select(expression)
        .collect()
    ]


def test_rounded_ratio_rounds_half_to_even(spark):
    pairs = [(num, denom) for denom in (0, 3, 8, 200, 4000) for num in range(-60, 60)]
    pairs += [(10**27 + 5 * 10**12 + offset, 10**15) for offset in (-1, 0, 1)]
    rows = [(Decimal(num), denom) for num, denom in pairs]
    rounded = evaluate(
        spark,
        numbers.rounded_ratio(col("a"), col("b")),
        "a decimal(38,0), b bigint",
        rows,
    )
    assert list(map(Fraction, rounded)) == [
        round(Fraction(num, denom), 2) if denom else 0 for num, denom in pairs
    ]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e12, 1e12), min_size=200, max_size=200))
def test_round_double_matches_python_round(spark, values):
    values = values + [thousandths / 1000 for thousandths in range(-2995, 3000, 10)]
    rounded = evaluate(
        spark,
        numbers.round_double(col("a")),
        "a double",
        [(value,) for value in values],
    )
    assert rounded == [round(value, 2) for value in values]


def test_format_plain_decimal_avoids_scientific_notation(spark):
    cases = {
        10.0: "10.0",
        7.5: "7.5",
        0.0001: "0.0001",
        12345678.9: "12345678.9",
        1e7: "10000000.0",
        -0.25: "-0.25",
    }
    assert evaluate(
        spark,
        numbers.format_plain_decimal(col("a")),
        "a double",
        [(value,) for value in cases],
    ) == list(cases.values())


def test_format_with_commas_rounds_half_to_even_and_groups_thousands(spark):
    rows = [
        (Decimal(value),) for value in ("34566.50", "34567.50", "-0.40", "1234567.51")
    ]
    formatted = evaluate(
        spark, numbers.format_with_commas(col("a")), "a decimal(20,2)", rows
    )
    assert formatted == ["34,566", "34,568", "0", "1,234,568"]


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "decimal(10,2)",
            {
                "12": Decimal(12),
                "-0.5": Decimal("-0.5"),
                "99999999.99": Decimal("99999999.99"),
            },
            BAD_PRICES,
        ),
        (
            "timestamp_ntz",
            {"2025-03-09T02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500000)},
            BAD_TIMES,
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-1", "2025-01-01T", "2025"],
        ),
        ("int", {"-007": -7}, ["1.0", "1234567890", "-", "1 "]),
        ("double", {"-1.50": -1.5}, ["NaN", "Infinity", "1e3", ".5", "1d"]),
    ],
)
def test_strict_cast_parses_only_well_formed_values(spark, data_type, good, bad):
    values = evaluate(
        spark,
        text.strict_cast(col("a"), data_type),
        "a string",
        [(raw_value,) for raw_value in [*good, *bad]],
    )
    assert values == [*good.values(), *[None] * len(bad)]


def test_render_template_inserts_values_literally(spark):
    rendered = text.render_template("{a} is 100% {a}", {"a": col("a")})
    assert evaluate(spark, rendered, "a string", [("{a} %s $1 \\",)]) == [
        "{a} %s $1 \\ is 100% {a} %s $1 \\"
    ]


def test_strips_all_unicode_whitespace(spark):
    assert all(character.isspace() for character in text.WHITE_SPACE)
    rows = [(f"{text.WHITE_SPACE}a \n b{text.WHITE_SPACE}",), (text.WHITE_SPACE,)]
    assert evaluate(spark, text.strip_whitespace(col("a")), "a string", rows) == [
        "a \n b",
        "",
    ]


def test_time_arithmetic_ignores_daylight_saving(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 30),
    ]
    ts_col = col("a")
    time_parts = struct(
        times.time_bucket(ts_col, times.HOUR) % 24,
        times.seconds_between(ts_col - lit(times.DAY), ts_col),
        times.week_start_of(ts_col),
    )
    assert list(
        map(
            tuple,
            evaluate(
                spark, time_parts, "a timestamp_ntz", [(ts,) for ts in timestamps]
            ),
        )
    ) == [
        (ts.hour, 86400, ts.date() - timedelta(days=ts.weekday())) for ts in timestamps
    ]
