"""Cost and conversion metrics for sent offers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    inline,
    lag,
    lit,
    row_number,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from winback.domain import CHANNELS, EMAIL, PAIR_KEY, SMS, WHATSAPP
from winback.functions.numbers import rounded_percent
from winback.functions.pricing import discount_label, message_cost
from winback.functions.records import make_struct
from winback.functions.times import date_of
from winback.plans.ranking import find_rank_cutoff
from winback.settings import DEFAULTS, Settings

CHANNEL_TOTALS = {EMAIL: "emails_sent", SMS: "sms_sent", WHATSAPP: "whatsapp_sent"}


def aggregate_campaign_totals(
    sent_offers: DataFrame, messages_per_row: Column | int = 1
) -> DataFrame:
    """Aggregate message, conversion and per-channel counts into the single row used for all offer KPIs.

    For pre-aggregated input, ``messages_per_row`` is the number of messages each row represents.
    """
    return sent_offers.agg(
        _count_messages_if(lit(True), messages_per_row).alias("total_offers_sent"),
        _count_messages_if(col("converted"), messages_per_row).alias(
            "total_conversions"
        ),
        *(
            _count_messages_if(col("channel") == channel, messages_per_row).alias(name)
            for channel, name in CHANNEL_TOTALS.items()
        ),
    )


def offer_performance(
    sent_offers: DataFrame, messages_per_row: Column | int = 1
) -> DataFrame:
    """Compute messages, conversions and conversion rate (%) per discount tier, weighted by ``messages_per_row``."""
    tiers = sent_offers.groupBy(
        discount_label(col("discount_applied")).alias("discount_tier")
    ).agg(
        _count_messages_if(lit(True), messages_per_row).alias("messages_sent"),
        _count_messages_if(col("converted"), messages_per_row).alias("conversions"),
    )
    rate = rounded_percent(col("conversions"), col("messages_sent"))
    return tiers.withColumn("conversion_rate", rate.cast("double"))


def channel_costs(sent_offers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute volume, cost and cost per conversion for all three channels, including unused ones."""

    def build_channel_row(channel: str) -> Column:
        is_channel = col("channel") == channel
        unit_cost = lit(settings.channel_costs[channel])
        return make_struct(
            channel=channel,
            messages=count_if(is_channel),
            unit_cost=unit_cost.cast("double"),
            total_cost=(count_if(is_channel) * unit_cost).cast("double"),
            conversions=count_if(is_channel & col("converted")),
        )

    channels = sent_offers.agg(
        array(*map(build_channel_row, CHANNELS)).alias("rows")
    ).select(inline("rows"))
    return channels.withColumn(
        "cost_per_conversion", try_divide("total_cost", "conversions")
    )


def compute_offer_profit(
    sent_offers: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute profit and conversion lift over zero-discount offers, per category and discount.

    Profit is net of cost of goods, discounts and message costs.
    """
    conversions = col("conversions")
    discount = col("discount_applied")
    per_product = sent_offers.groupBy("product_id", discount).agg(
        F.count("*").alias("messages"),
        count_if("converted").alias("conversions"),
        F.sum(message_cost(col("channel"), settings)).alias("message_cost"),
    )
    per_category = (
        per_product.join(products, "product_id")
        .groupBy("category", discount)
        .agg(
            F.sum("messages").alias("messages"),
            F.sum(conversions).alias("conversions"),
            (F.sum(conversions * col("selling_price")) * (1 - discount / 100)).alias(
                "net_revenue"
            ),
            F.sum(conversions * col("cost_price")).cast("double").alias("goods_cost"),
            F.sum("message_cost").cast("double").alias("message_cost"),
        )
    )
    rate = conversions / col("messages")
    baseline_rate = F.max(when(discount == 0, rate)).over(
        Window.partitionBy("category")
    )
    profit = col("net_revenue") - col("goods_cost") - col("message_cost")
    return per_category.withColumns(
        {"profit": profit, "lift": try_divide(rate, baseline_rate)}
    )


def compute_offer_fatigue(sent_offers: DataFrame) -> DataFrame:
    """Compute conversion rate by contact number. A contact is all messages for a user-product pair on one day."""
    contacts = sent_offers.groupBy(*PAIR_KEY, date_of("sent_at").alias("day")).agg(
        F.count("*").alias("messages"), bool_or("converted").alias("converted")
    )
    contact_window = Window.partitionBy(*PAIR_KEY).orderBy("day")
    numbered_contacts = contacts.withColumns(
        {
            "contact_no": row_number().over(contact_window),
            "gap_days": datediff("day", lag("day").over(contact_window)),
        }
    )
    return numbered_contacts.groupBy("contact_no").agg(
        F.count("*").alias("contacts"),
        F.sum("messages").alias("messages"),
        count_if("converted").alias("conversions"),
        (count_if("converted") / F.count("*")).alias("conversion_rate"),
        avg("gap_days").alias("mean_gap_days"),
    )


def find_duplicate_sends(
    sent_offers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the days with duplicate sends (e.g. from a job running twice) and the cost of the duplicates.

    Sends are duplicates if they share a date, user, product, message type, discount and channel.
    """
    duplicate_count = col("count") - 1
    offer_key = [*PAIR_KEY, "message_type", "discount_applied"]
    send_counts = sent_offers.groupBy(
        date_of("sent_at").alias("send_date"), *offer_key, "channel"
    ).count()
    daily_totals = send_counts.groupBy("send_date").agg(
        F.sum("count").alias("messages"),
        F.sum(duplicate_count).alias("repeats"),
        F.sum(duplicate_count * message_cost(col("channel"), settings))
        .cast("double")
        .alias("wasted_cost"),
    )
    return daily_totals.filter("repeats > 0")


def filter_pending_offers(sent_offers: DataFrame) -> DataFrame:
    """Return the offers that have not converted."""
    return sent_offers.filter(~col("converted"))


def sample_pending_offers(
    sent_offers: DataFrame, fraction: Fraction = Fraction(3, 10), seed: int = 0
) -> DataFrame:
    """Sample an exact fraction of the pending offers (rounded down, at least one) as a test or holdout group.

    Offers are ranked by a hash of the seed and offer id, which is unique per id, and the lowest hashes are
    selected. The sample is therefore independent of row order and partitioning.
    """
    if not 0 < fraction <= 1:
        raise ValueError("share must be above 0 and at most 1")
    pending = filter_pending_offers(sent_offers)
    sample_hash = xxhash64(lit(seed).cast("bigint"), "offer_id")
    hash_cutoff = find_rank_cutoff(
        pending, sample_hash, lambda count: max(1, int(count * fraction))
    )
    return pending.filter(sample_hash <= lit(hash_cutoff)).select(
        "offer_id", *PAIR_KEY, "channel"
    )


def _count_messages_if(condition: Column, messages_per_row: Column | int) -> Column:
    return zeroifnull(F.sum(when(condition, messages_per_row)))
