"""Column expressions for purchase probability, discount selection and margin checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from winback.domain import CONVERTED, HIGH_INTENT, LOW_INTENT, VERY_HIGH_INTENT
from winback.functions.text import map_lookup
from winback.settings import DEFAULTS, Settings

# Probability, in percent, that a user-product pair in each tier converts without an offer. Checkout abandonment
# indicates price sensitivity, so higher intent means a lower probability.
BASELINE_PURCHASE_PCT = {
    VERY_HIGH_INTENT: 15,
    HIGH_INTENT: 35,
    LOW_INTENT: 65,
    CONVERTED: 100,
}

# Hesitation signals: each count that reaches its threshold lowers the probability by the penalty, in percentage points.
HESITATION_THRESHOLDS = {"view_count": 13, "cart_count": 2}
HESITATION_PENALTY_POINTS = 5

# Report label for each standard discount percentage.
DISCOUNT_LABELS = {
    0: "No Discount (Nudge)",
    5: "5% Discount",
    10: "10% Discount",
    15: "15% Discount",
}
OTHER_DISCOUNT_LABEL = "Other"


def purchase_probability_pct(tier: Column) -> Column:
    """Return the probability of a purchase without an offer, in whole percent. Unknown tiers default to low intent."""
    baseline_pct = map_lookup(tier, BASELINE_PURCHASE_PCT).otherwise(
        BASELINE_PURCHASE_PCT[LOW_INTENT]
    )
    hesitation_penalty = sum(
        when(col(count_col) >= threshold, HESITATION_PENALTY_POINTS).otherwise(0)
        for count_col, threshold in HESITATION_THRESHOLDS.items()
    )
    return baseline_pct - when(tier == CONVERTED, 0).otherwise(hesitation_penalty)


def proposed_discount(purchase_pct: Column) -> Column:
    """Map a purchase probability to a discount percentage. Lower probabilities get larger discounts."""
    return (
        when(purchase_pct < 20, 15.0)
        .when(purchase_pct < 50, 10.0)
        .when(purchase_pct <= 80, 5.0)
        .otherwise(0.0)
    )


def net_price(discount_pct: Column) -> Column:
    """Return ``selling_price`` after the discount, as a double."""
    return col("selling_price").cast("double") * (1.0 - discount_pct / 100.0)


def margin_pct(price: Column) -> Column:
    """Return the margin over ``cost_price`` as a percentage of ``price``, or 0 if the price is not positive."""
    cost = coalesce(col("cost_price").cast("double"), lit(0.0))
    return when(price > 0, (price - cost) / price * 100.0).otherwise(0.0)


def meets_margin_floor(discount_pct: Column, margin_floor: Column | float) -> Column:
    """Check that the discounted price is positive and its unrounded margin is at least ``margin_floor``."""
    price = net_price(discount_pct)
    return coalesce((price > 0) & (margin_pct(price) >= margin_floor), lit(False))


def discount_label(discount_pct: Column) -> Column:
    """Return the report label for a discount percentage."""
    return map_lookup(discount_pct, DISCOUNT_LABELS).otherwise(OTHER_DISCOUNT_LABEL)


def message_cost(channel: Column, settings: Settings = DEFAULTS) -> Column:
    """Return the exact cost of one message, or 0 if the channel has no configured cost."""
    return map_lookup(channel, settings.channel_costs).otherwise(0)
