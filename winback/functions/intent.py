"""Intent tiers derived from ``view_count``, ``cart_count``, ``checkout_count`` and ``purchase_count``.

Null counts are treated as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from winback.domain import CONVERTED, HIGH_INTENT, LOW_INTENT, VERY_HIGH_INTENT
from winback.settings import DEFAULTS, Settings


def pair_intent_tier(settings: Settings = DEFAULTS) -> Column:
    """Return the intent tier for a user-product pair. Any add-to-cart event qualifies as at least high intent."""
    return _intent_tier(lit(True), settings)


def user_intent_tier(settings: Settings = DEFAULTS) -> Column:
    """Return a user's intent tier across all products. High intent needs a cart and at least ``high_views`` views."""
    return _intent_tier(col("view_count") >= settings.high_views, settings)


def has_bought() -> Column:
    """Return whether there is at least one purchase."""
    return coalesce(col("purchase_count") > 0, lit(False))


def has_abandoned() -> Column:
    """Return whether there is at least one add-to-cart event and no purchase."""
    return (col("cart_count") > 0) & ~has_bought()


def _intent_tier(high_intent_condition: Column, settings: Settings) -> Column:
    has_cart = col("cart_count") > 0
    is_very_high_intent = (
        has_cart
        & (col("checkout_count") > 0)
        & (col("view_count") >= settings.very_high_views)
    )
    return (
        when(has_bought(), CONVERTED)
        .when(is_very_high_intent, VERY_HIGH_INTENT)
        .when(has_cart & high_intent_condition, HIGH_INTENT)
        .otherwise(LOW_INTENT)
    )
