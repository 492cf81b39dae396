"""ML model queries. Most train on data before a cut-off and include the actual outcomes after it for evaluation."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from winback.functions.times import timestamp_lit
from winback.models import (
    churn,
    clusters,
    forecast,
    propensity,
    recommendations,
    response,
)
from winback.operators.behaviour import aggregate_user_activity
from winback.queries.common import NEXT_RUN_AT
from winback.settings import DEFAULTS, Settings
from winback.sources.schemas import CUSTOMER_JOURNEYS
from winback.sources.store import open_shop


def purchase_propensity_model(
    spark: SparkSession, data_dir: str, cut_off: datetime = datetime(2025, 3, 25)
) -> DataFrame:
    """Predict the one-week purchase probability for each pair open at the cut-off, alongside the actual outcome."""
    shop = open_shop(spark, data_dir)
    return propensity.predict_purchase_propensity(shop.events, shop.products, cut_off)


def offer_response_model(
    spark: SparkSession, data_dir: str, cut_off: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Predict the conversion probability for each message sent since the cut-off, alongside the actual outcome."""
    shop = open_shop(spark, data_dir)
    return response.predict_response(shop.offers, shop.products, shop.events, cut_off)


def discount_uplift_policy(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = NEXT_RUN_AT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate each discount's purchase uplift per open pair and choose the most profitable affordable discount."""
    shop = open_shop(spark, data_dir)
    return response.choose_discounts_by_uplift(
        shop.offers, shop.products, shop.events, run_at, settings=settings
    )


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into four clusters by funnel activity."""
    return clusters.cluster_users_by_behaviour(
        aggregate_user_activity(open_shop(spark, data_dir).events)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cut_off: datetime = datetime(2025, 3, 18)
) -> DataFrame:
    """Recommend five unseen products to each user with events before the cut-off."""
    shop = open_shop(spark, data_dir)
    return recommendations.recommend_products(
        shop.events.filter(col("event_ts") < timestamp_lit(cut_off)), shop.products
    )


def journey_churn_model(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 3, 1)
) -> DataFrame:
    """Predict the churn probability for customer journey visits since the cut-off, alongside the actual outcome."""
    return churn.predict_churn(
        open_shop(spark, data_dir).read(CUSTOMER_JOURNEYS), cut_off
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 3, 18)
) -> DataFrame:
    """Forecast daily revenue per category for the two weeks from the cut-off, alongside the actual revenue."""
    return forecast.forecast_revenue(open_shop(spark, data_dir).events, cut_off)
