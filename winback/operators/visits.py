"""Sessionize user events into visits separated by inactivity gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, lit

from winback.domain import CART, PURCHASE
from winback.functions.events import any_event, revenue
from winback.functions.numbers import money_sum
from winback.functions.times import time_bucket
from winback.plans.execution import materialize
from winback.plans.joins import skew_safe_join


def sessionize_events(
    events: DataFrame, timeout: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Split each user's events into visits at inactivity gaps longer than ``timeout``, flagging abandoned carts.

    A time bucket of width ``timeout`` cannot contain such a gap, so events are pre-aggregated per bucket and product.
    Visit boundaries are then detected between buckets, of which even the guest account has only a few dozen a day.
    """
    activity = events.groupBy(
        "user_id", time_bucket(col("event_ts"), timeout).alias("slot"), "product_id"
    ).agg(
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"),
        count("*").alias("event_count"),
        revenue(),
        any_event(CART).alias("carted"),
        any_event(PURCHASE).alias("bought"),
    )
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    activity = materialize(activity, "touches")
    buckets = _with_visit_numbers(
        activity.groupBy("user_id", "slot").agg(*time_bounds), timeout
    )
    sessionized = skew_safe_join(
        activity, buckets.select("user_id", "slot", "visit"), ["user_id", "slot"]
    )
    totals = sessionized.groupBy("user_id", "visit").agg(
        *time_bounds,
        F.sum("event_count").alias("event_count"),
        count_distinct("product_id").alias("product_count"),
        money_sum("revenue").alias("revenue"),
        (bool_or("carted") & ~bool_or("bought")).alias("abandoned"),
    )
    return totals.drop("visit")


def _with_visit_numbers(intervals: DataFrame, timeout: timedelta) -> DataFrame:
    """Assign per-user visit numbers to intervals, assuming none contains a gap longer than ``timeout``."""
    window = Window.partitionBy("user_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "resumes", col("started_at") > previous_end + lit(timeout)
    )
    return flagged.withColumn("visit", count_if("resumes").over(window))
