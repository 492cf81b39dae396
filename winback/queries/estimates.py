"""Approximate aggregations using probabilistic sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.jobs.summaries import update_daily_reach
from winback.operators import sketches
from winback.sources.store import Store, open_shop


def approx_funnel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per funnel stage by day, week and month from stored daily sketches."""
    return sketches.estimate_reach_by_period(
        update_daily_reach(Store.scratch(spark), open_shop(spark, data_dir).events)
    )


def approx_time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the time from first add-to-cart to purchase, per category."""
    shop = open_shop(spark, data_dir)
    return sketches.estimate_time_to_purchase(shop.events, shop.products)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and products with at least 0.5% of all events, such as shared logins, bots and bestsellers."""
    return sketches.find_heavy_hitters(open_shop(spark, data_dir).events)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the add-to-cart audience overlap for each pair of categories."""
    return sketches.estimate_audience_overlap(open_shop(spark, data_dir).events)
