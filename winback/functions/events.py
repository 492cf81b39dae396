"""Predicates and aggregates over the columns of ``user_events``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bool_or, col, count_if, when

from winback.domain import PURCHASE, STAGE_COUNTS
from winback.functions.numbers import money_sum


def is_event(*event_types: str) -> Column:
    """Return whether the event matches any of the given types."""
    return col("event_type").isin(*event_types)


def when_event(event_type: str, column: str) -> Column:
    """Return ``column`` for events of the given type and null otherwise, so aggregates ignore other events."""
    return when(is_event(event_type), col(column))


def any_event(event_type: str) -> Column:
    """Return an aggregate that checks whether the group contains an event of the given type."""
    return bool_or(is_event(event_type))


def stage_counts() -> list[Column]:
    """Return the ``view_count``, ``cart_count``, ``checkout_count`` and ``purchase_count`` aggregates."""
    return [
        count_if(is_event(stage)).alias(name) for stage, name in STAGE_COUNTS.items()
    ]


def revenue() -> Column:
    """Return the ``revenue`` aggregate: the sum of product prices at the time of purchase."""
    return money_sum(when_event(PURCHASE, "product_price")).alias("revenue")
