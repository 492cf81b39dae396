"""Ratio, rounding and number formatting expressions that are deterministic across runs and clusters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    format_number,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(20,2)"

_EXACT_DECIMAL_TYPE = "decimal(38,6)"
_HALF_MANTISSA_SPLITTER = float(2**27 + 1)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or 0 if the denominator is 0."""
    return coalesce(
        try_divide(numerator.cast("double"), denominator.cast("double")), lit(0.0)
    )


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` rounded half-even to 2 decimals, or 0 if the denominator is not positive.

    Rounding uses the remainder of an integer division, so ties are detected exactly at any magnitude.
    Both operands must be integers or decimals with a scale of at most 6.
    """
    hundredths = F.abs(numerator).cast(_EXACT_DECIMAL_TYPE) * 100
    divisor = denominator.cast(_EXACT_DECIMAL_TYPE)
    quotient = call_function("div", hundredths, divisor)
    midpoint_sign = signum(hundredths % divisor * 2 - divisor)
    rounded = quotient + (midpoint_sign + quotient % 2 > 0).cast("bigint")
    signed = (rounded * signum(numerator).cast("bigint")).cast("decimal(20,0)") / 100
    return when(denominator > 0, signed).otherwise(0).cast(MONEY_TYPE)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded like :func:`rounded_ratio`."""
    return rounded_ratio(numerator * 100, denominator)


def round_double(value: Column) -> Column:
    """Round a double half-even to 2 decimals based on its exact binary value.

    ``bround`` uses the decimal string representation, so it treats 2.675 (stored as 2.67499...) as a tie, and it
    allocates a BigDecimal per row. This function computes the exact floating-point error of multiplying by 100
    (Dekker, 1971) and uses it to resolve such false ties.
    """
    scaled = value * 100.0
    split_product = value * _HALF_MANTISSA_SPLITTER
    high = split_product - (split_product - value)
    error = (high * 100.0 - scaled) + (value - high) * 100.0
    tie_correction = when(
        F.abs(scaled - rint(scaled)) == 0.5, signum(error) * 0.25
    ).otherwise(0.0)
    return rint(scaled + tie_correction) / 100.0


def format_plain_decimal(value: Column) -> Column:
    """Format as the shortest string with at least one decimal place and no exponent: ``10.0``, ``7.5``, ``0.0001``."""
    text = value.cast("double").cast("string")
    plain_text = call_function("format_number", value, lit("0.0" + "#" * 323))
    return when(text.contains("E"), plain_text).otherwise(text)


def format_fixed_point(value: Column, scale: int) -> Column:
    """Format with exactly ``scale`` decimal places, rounded half-even, without thousands separators."""
    return bround(value, scale).cast(f"decimal(38,{scale})").cast("string")


def format_with_commas(value: Column) -> Column:
    """Round half-even to an integer and format with commas as thousands separators."""
    return format_number(bround(value, 0), 0)
