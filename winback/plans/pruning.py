"""Range predicates that prune scans of a large table to the data a small batch can affect."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, floor, lit

from winback.functions.times import date_of, timestamp_lit

ValueRange = tuple[Any, Any]

_MAX_RANGES = 16


def compute_covering_ranges(df: DataFrame, column: str) -> list[ValueRange]:
    """Return a few inclusive ranges that cover all values of a timestamp or id column.

    With a single min-to-max range, one late-arriving row could force a scan of the full history. Instead, values
    are bucketed by day or magnitude, and the widest gaps between buckets are excluded.
    """
    value = col(column)
    magnitude = floor(asinh(value) * 64)
    bucket = magnitude if dict(df.dtypes)[column] == "bigint" else date_of(value)
    bucket_bounds = (
        df.dropna(subset=column)
        .groupBy(bucket)
        .agg(F.min(value), F.max(value))
        .collect()
    )
    ranges = sorted((low, high) for _, low, high in bucket_bounds)
    if not ranges:
        return []
    indices_by_gap = sorted(
        range(1, len(ranges)),
        key=lambda i: ranges[i][0] - ranges[i - 1][1],
        reverse=True,
    )
    starts = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1])]
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip(starts, [*starts[1:], len(ranges)])
    ]


def in_ranges(column: str, ranges: Sequence[ValueRange]) -> Column:
    """Build a predicate matching ``column`` against any of the ranges, in a form Spark can push down to Parquet."""

    def to_literal(bound: Any) -> Column:
        return lit(bound) if isinstance(bound, int) else timestamp_lit(bound)

    if len(ranges) > 1:
        return in_ranges(column, ranges[: len(ranges) // 2]) | in_ranges(
            column, ranges[len(ranges) // 2 :]
        )
    return col(column).between(*map(to_literal, ranges[0])) if ranges else lit(False)
