"""User activity aggregates, overall and per product, on which segments, offers and KPIs are built.

An *activity* table has the four stage counts, ``revenue``, ``cart_value`` (the total price of all carted items),
``first_ts`` and ``last_ts`` per key. All of these are mergeable, so activity can be accumulated across batches and
rolled up from pairs to users without rescanning the events. Spark prunes the columns that a caller does not use.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from winback.domain import CART, PAIR_KEY, PURCHASE, STAGE_COUNTS
from winback.functions.events import is_event, when_event, revenue, stage_counts
from winback.functions.intent import has_abandoned
from winback.functions.numbers import money_sum
from winback.functions.times import timestamp_lit
from winback.plans.joins import skew_safe_join

COUNT_COLUMNS = list(STAGE_COUNTS.values())

_MERGE_FUNCTIONS = {
    **dict.fromkeys(COUNT_COLUMNS, F.sum),
    "revenue": money_sum,
    "cart_value": money_sum,
    "first_ts": F.min,
    "last_ts": F.max,
}


def activity_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute activity from a group of events."""
    return [
        *stage_counts(),
        revenue(),
        money_sum(when_event(CART, "product_price")).alias("cart_value"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    ]


def aggregate_activity(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate activity per key, including unknown users and products. Events are not deduplicated."""
    return events.groupBy(*keys).agg(*activity_aggregates())


def aggregate_pair_activity(events: DataFrame) -> DataFrame:
    """Aggregate activity per user and product."""
    return aggregate_activity(events, *PAIR_KEY)


def aggregate_user_activity(events: DataFrame) -> DataFrame:
    """Aggregate activity per user across all products."""
    return aggregate_activity(events, "user_id")


def merge_activity(activity: DataFrame, *keys: str) -> DataFrame:
    """Roll up partial or finer-grained activity rows by key, merging whichever measures are present."""
    return activity.groupBy(*keys).agg(
        *(
            merge(name).alias(name)
            for name, merge in _MERGE_FUNCTIONS.items()
            if name in activity.columns
        )
    )


def with_details(
    pairs: DataFrame, users: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the user's name and contact details and the product's ``product_name``, prices and category.

    An inner join drops pairs with an unknown user or product; a left join keeps them with nulls. Both dimension tables
    grow with the shop, so there is no broadcast hint. Spark broadcasts them while they are small and otherwise splits
    skewed keys, even when an aggregation by user follows.
    """
    with_products = pairs.join(
        products.withColumnRenamed("name", "product_name"), "product_id", how
    )
    return skew_safe_join(with_products, users, ["user_id"], how)


def build_pair_summary(
    pairs: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the stage counts of every known pair, with the contact and price details needed for offers."""
    user_columns = ["user_id", "name", "email", "phone"]
    product_columns = ["product_name", "cost_price", "selling_price", "category"]
    return with_details(pairs, users, products).select(
        *user_columns, "product_id", *product_columns, *COUNT_COLUMNS
    )


def is_known() -> Column:
    """Return whether a left join in :func:`with_details` matched both the user and the product."""
    return col("name").isNotNull() & col("product_name").isNotNull()


def counts_before(cutoff: datetime) -> Column:
    """Aggregate the stage counts before ``cutoff`` into a struct, or null if the group has no earlier events."""
    is_before_cutoff = col("event_ts") < timestamp_lit(cutoff)
    counts = [
        count_if(is_before_cutoff & is_event(stage)).alias(name)
        for stage, name in STAGE_COUNTS.items()
    ]
    return when(F.min("event_ts") < timestamp_lit(cutoff), struct(*counts))


def find_cart_abandoners(events: DataFrame) -> DataFrame:
    """Return the users who added an item to the cart but never made a purchase."""
    return (
        aggregate_user_activity(events.filter(is_event(CART, PURCHASE)))
        .filter(has_abandoned())
        .select("user_id")
    )
