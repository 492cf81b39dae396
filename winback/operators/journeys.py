"""Reports on the marketing journey sheet, which has one row per visit and a 0/1 flag for each funnel stage."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping_id,
    inline,
    least,
    lower,
    when,
)

from winback.operators.funnel import dropoff_pct, funnel_steps

# Stage flag columns and their corresponding ``funnel_stage`` values, in funnel order.
STAGE_FLAGS = (
    "product_viewed",
    "add_to_cart",
    "checkout_started",
    "purchase_completed",
)
STAGE_NAMES = (
    "Product Viewed",
    "Add to Cart",
    "Checkout Started",
    "Purchase Completed",
)

CAMPAIGN_DIMENSIONS = ("customer_segment", "acquisition_channel", "campaign_name")


def compute_journey_funnel(journeys: DataFrame) -> DataFrame:
    """Compute distinct customers per stage and the drop-off to the next stage. Only flags equal to 1 are counted."""
    by_customer = journeys.dropna(subset="customer_id").groupBy("customer_id")
    stages_reached = by_customer.agg(
        *(bool_or(col(flag) == 1).alias(flag) for flag in STAGE_FLAGS)
    )
    totals = stages_reached.agg(*(count_if(flag).alias(flag) for flag in STAGE_FLAGS))
    return totals.select(
        inline(funnel_steps({flag: flag for flag in STAGE_FLAGS}))
    ).select(
        "stage_no",
        "stage",
        col("users").alias("customers"),
        dropoff_pct(col("users"), col("next_users")).alias("dropoff_to_next_pct"),
    )


def compute_campaign_breakdown(journeys: DataFrame) -> DataFrame:
    """Aggregate visits, bounces, carts, purchases and revenue by segment, channel and campaign, with all subtotals.

    ``subtotal_level`` is a bitmask of the rolled-up dimensions (segment = 4, channel = 2, campaign = 1), which
    distinguishes a subtotal from a null dimension value.
    """
    purchase_value = col("purchase_value")
    is_purchase = col("purchase_completed") == 1
    is_finite = F.abs(purchase_value) < float("inf")
    metrics = {
        "visits": count("*"),
        "bounces": count_if(col("bounce_status") == "Bounced"),
        "carts": count_if(col("add_to_cart") == 1),
        "purchases": count_if(is_purchase),
        "revenue": F.sum(when(is_purchase & is_finite, purchase_value).otherwise(0.0)),
    }
    base_totals = (
        journeys.distinct()
        .groupBy(*CAMPAIGN_DIMENSIONS)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    cube_totals = base_totals.cube(*CAMPAIGN_DIMENSIONS).agg(
        grouping_id().cast("int").alias("subtotal_level"),
        *(F.sum(name).alias(name) for name in metrics),
    )
    conversion_rate = col("purchases") / col("visits")
    return cube_totals.select(
        "subtotal_level",
        *CAMPAIGN_DIMENSIONS,
        *metrics,
        conversion_rate.alias("conversion_rate"),
    )


def audit_journeys(journeys: DataFrame) -> DataFrame:
    """Count the rows that violate each of seven data quality rules. Label comparisons are case-insensitive.

    A non-null ``funnel_stage`` contradicts the flags if it is not the furthest flagged stage, or if no flag is set.
    """
    flags = [col(flag) for flag in STAGE_FLAGS]
    furthest_stage = coalesce(
        *reversed(
            [when(flag == 1, name.lower()) for flag, name in zip(flags, STAGE_NAMES)]
        )
    )
    rules = {
        "no_customer": col("customer_id").isNull(),
        "flag_not_0_or_1": (least(*flags) < 0) | (greatest(*flags) > 1),
        "stage_skipped": greatest(
            *(
                (previous_flag == 0) & (flag == 1)
                for previous_flag, flag in pairwise(flags)
            )
        ),
        "stage_contradicts_flags": col("funnel_stage").isNotNull()
        & ~lower("funnel_stage").eqNullSafe(furthest_stage),
        "status_contradicts_flags": (lower("conversion_status") == "converted")
        != (flags[-1] == 1),
        "negative_value": least("page_views", "purchase_value", "session_duration") < 0,
    }
    row_count = col("count")
    violations = [
        F.sum(when(is_violated, row_count)).alias(rule)
        for rule, is_violated in rules.items()
    ]
    totals = (
        journeys.groupBy(*journeys.columns)
        .count()
        .agg(F.sum(row_count - 1).alias("row_repeated"), *violations)
    )
    return totals.fillna(0).unpivot([], None, "rule", "violations")
