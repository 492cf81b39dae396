"""Offer attribution: joining offers to user activity before and after they were sent."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stack, struct, when

from winback.domain import PAIR_KEY, PURCHASE, STAGE_COUNTS
from winback.functions.events import is_event
from winback.functions.intent import has_bought
from winback.functions.times import WEEK
from winback.operators.behaviour import COUNT_COLUMNS
from winback.operators.campaigns import filter_pending_offers
from winback.plans.joins import union_by_name
from winback.plans.skew import HotKeys
from winback.plans.timeline import as_of_join, aggregate_preceding

# Shares are decimals so that the difference of two running totals is exact.
_SHARE_TYPE = "decimal(28,16)"


def attribute_purchases_to_offers(
    sent_offers: DataFrame, events: DataFrame, window: timedelta = WEEK
) -> DataFrame:
    """Return the pending offers that converted within the attribution window, each with its earliest purchase."""
    pending = filter_pending_offers(sent_offers).select(
        "offer_id", *PAIR_KEY, "sent_at"
    )
    first_purchase = {"purchase": (F.min, struct("event_ts", "event_id"))}
    purchases = events.filter(is_event(PURCHASE))
    hot_keys = HotKeys.among(PAIR_KEY, pending, purchases)
    joined = as_of_join(
        pending,
        purchases,
        PAIR_KEY,
        "sent_at",
        first_purchase,
        hot_keys,
        looking_ahead=True,
    )
    return joined.filter(
        col("purchase.event_ts") <= col("sent_at") + lit(window)
    ).select(
        *pending.columns,
        col("purchase.event_ts").alias("conversion_timestamp"),
        col("purchase.event_id").alias("purchase_event_id"),
    )


def with_state_at_send(sent_offers: DataFrame, events: DataFrame) -> DataFrame:
    """Add the user's activity on the product strictly before each offer was sent.

    The added columns are the four stage counts, ``last_event_ts``, ``last_price`` and ``already_bought``.
    """
    measures = {
        name: (F.sum, is_event(stage).cast("bigint"))
        for stage, name in STAGE_COUNTS.items()
    }
    measures["last"] = (F.max, struct("event_ts", "event_id", "product_price"))
    states = as_of_join(
        sent_offers,
        events,
        PAIR_KEY,
        "sent_at",
        measures,
        HotKeys.among(PAIR_KEY, sent_offers, events),
    )
    return states.fillna(0, COUNT_COLUMNS).select(
        *sent_offers.columns,
        *COUNT_COLUMNS,
        col("last.event_ts").alias("last_event_ts"),
        col("last.product_price").alias("last_price"),
        has_bought().alias("already_bought"),
    )


def attribute_revenue_to_channels(
    events: DataFrame, sent_offers: DataFrame, window: timedelta = WEEK
) -> DataFrame:
    """Attribute purchases and revenue to channels using linear multi-touch attribution.

    Each purchase is split equally among the messages sent within the preceding window. Unattributed purchases go to
    a row with a null channel. Messages are never joined to purchases. Instead, a running count of open windows over
    each pair's timeline gives the number of touches per purchase, and a message is credited with the increase in the
    running total of shares while its window is open.
    """
    purchases = events.filter(is_event(PURCHASE))
    sent_at = col("sent_at")
    window_bounds = stack(
        lit(2), sent_at, lit(1), sent_at + lit(window), lit(-1)
    ).alias("event_ts", "change")
    timeline = union_by_name(
        [
            purchases.select(
                *PAIR_KEY, "event_ts", "product_price", col("event_id").alias("row_id")
            ),
            sent_offers.select(
                *PAIR_KEY, "channel", col("offer_id").alias("row_id"), window_bounds
            ),
        ]
    )
    change = col("change")
    touches = col("touches")
    is_purchase = change.isNull()
    order = ["event_ts", ~is_purchase]
    amounts = {
        "credited_purchases": lit(Decimal(1)),
        "credited_revenue": col("product_price"),
    }

    def compute_credits(part: DataFrame) -> DataFrame:
        with_touches = aggregate_preceding(
            part.withColumn("touches", change), PAIR_KEY, order, {"touches": F.sum}
        )
        shares = {
            name: when(is_purchase & (touches > 0), amount / touches).cast(_SHARE_TYPE)
            for name, amount in amounts.items()
        }
        running_totals = aggregate_preceding(
            with_touches.withColumns(shares),
            PAIR_KEY,
            order,
            dict.fromkeys(amounts, F.sum),
        )
        credit_columns = [
            when(is_purchase, amount)
            .when(change > 0, -col(name))
            .otherwise(col(name))
            .alias(name)
            for name, amount in amounts.items()
        ]
        return running_totals.filter(
            ~is_purchase | (coalesce(touches, lit(0)) == 0)
        ).select("channel", *credit_columns)

    parts = HotKeys.among(PAIR_KEY, purchases, sent_offers).parts(
        timeline, [*PAIR_KEY, *order, "row_id"]
    )
    channel_totals = (
        union_by_name(map(compute_credits, parts))
        .groupBy("channel")
        .agg(*(F.sum(name).cast("double").alias(name) for name in amounts))
    )
    return channel_totals.filter("credited_purchases > 0")
