"""Reconstruct product price history from events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
)

from winback.domain import PURCHASE
from winback.functions.events import is_event
from winback.functions.times import HOUR, time_bucket
from winback.sources.schemas import PRICE_TYPE, TIMESTAMP_TYPE


def build_price_history(events: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 ``price`` history, with event and purchase counts per period.

    Periods run from ``valid_from`` to ``valid_to``. On timestamp ties, the highest event id sets the price. Periods
    are first computed per hour to spread a hot product across tasks. Only the first and last period of each hour can
    cross an hour boundary, so only those are then merged per product.
    """
    price_points = events.groupBy(
        "product_id", col("event_ts").alias("valid_from")
    ).agg(
        lit(None).cast(TIMESTAMP_TYPE).alias("valid_to"),
        max_by("product_price", "event_id").alias("price"),
        lit(None).cast(PRICE_TYPE).alias("previous_price"),
        count("*").alias("event_count"),
        count_if(is_event(PURCHASE)).alias("purchases"),
    )
    hourly = _merge_adjacent_periods(
        price_points.withColumn("hour", time_bucket(col("valid_from"), HOUR)),
        "product_id",
        "hour",
    ).drop("hour")
    is_closed = col("previous_price").isNotNull() & col("valid_to").isNotNull()
    return hourly.filter(is_closed).union(
        _merge_adjacent_periods(hourly.filter(~is_closed), "product_id")
    )


def _merge_adjacent_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Fill open period boundaries from adjacent rows per key, then merge consecutive periods with the same price."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    fill_values = {"previous_price": lag("price"), "valid_to": lead("valid_from")}
    filled = periods.withColumns(
        {
            name: coalesce(name, value.over(window))
            for name, value in fill_values.items()
        }
    )
    period_start = F.max(
        when(~col("price").eqNullSafe(col("previous_price")), col("valid_from"))
    ).over(window)
    grouped = filled.withColumns(
        {"since": col("valid_from"), "valid_from": period_start}
    ).groupBy(*keys, "valid_from")
    return grouped.agg(
        max_by("valid_to", "since").alias("valid_to"),
        F.min("price").alias("price"),
        min_by("previous_price", "since").alias("previous_price"),
        *(F.sum(name).alias(name) for name in ("event_count", "purchases")),
    )
