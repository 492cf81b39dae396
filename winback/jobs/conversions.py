"""Record offer conversions.

Conversions have two sources. Checkout confirmations reference an offer with no purchase event yet, so one is
appended. Attribution matches offers to existing purchase events, so it appends no events.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from winback.domain import PAIR_KEY, PURCHASE
from winback.functions.events import is_event
from winback.functions.times import WEEK
from winback.operators.attribution import attribute_purchases_to_offers
from winback.plans.execution import cached, run_concurrently
from winback.plans.joins import skew_safe_join
from winback.plans.pruning import compute_covering_ranges, in_ranges
from winback.plans.ranking import with_new_ids
from winback.sources.schemas import (
    PRICE_TYPE,
    SENT_OFFERS,
    TIMESTAMP_TYPE,
    USER_EVENTS,
    Table,
)
from winback.sources.store import Store, repartition_for_write

SESSION_PREFIX = "conv-"

CONFIRMED_CONVERSIONS = Table.of(
    "confirmed_conversions",
    key=("offer_id",),
    offer_id="bigint",
    user_id="string",
    product_id="string",
    conversion_timestamp=TIMESTAMP_TYPE,
    purchase_session_id="string",
    purchase_price=PRICE_TYPE,
    purchase_category="string",
)
REJECTED_CONFIRMATIONS = Table.of(
    "rejected_confirmations",
    offer_id="bigint",
    converted_at=TIMESTAMP_TYPE,
    reason="string",
)
ATTRIBUTED_CONVERSIONS = Table.of(
    "attributed_conversions",
    key=("offer_id",),
    offer_id="bigint",
    conversion_timestamp=TIMESTAMP_TYPE,
    purchase_event_id="bigint",
)


def write_back_conversions(
    store: Store, confirmations: DataFrame, eligible_offers: DataFrame | None = None
) -> DataFrame:
    """Mark each pending offer as converted at its earliest valid confirmation.

    A purchase event is appended if the product is known. Both tables are updated atomically and only pending offers
    convert, so the job is idempotent. ``eligible_offers`` restricts which stored offers the confirmations can match.
    Returns every offer's state, with the details of any purchase added by this call.
    """
    offers = (store.offers if eligible_offers is None else eligible_offers).select(
        "offer_id", *PAIR_KEY, "sent_at", "converted"
    )
    pruned_offers = offers.filter(
        in_ranges("offer_id", compute_covering_ranges(confirmations, "offer_id"))
    )
    matched_offers = pruned_offers.join(
        confirmations.select("offer_id").distinct(), "offer_id", "left_semi"
    )
    rejection_reason = (
        when(col("offer_id").isNull() | col("converted_at").isNull(), "missing")
        .when(col("sent_at").isNull(), "unknown_offer")
        .when(col("converted_at") < col("sent_at"), "before_sending")
    )
    with cached(
        skew_safe_join(confirmations, matched_offers, ["offer_id"], "left").withColumn(
            "reason", rejection_reason
        )
    ) as validated:
        invalid = validated.dropna(subset="reason").select(
            *REJECTED_CONFIRMATIONS.columns
        )
        staged_conversions, staged_rejects, max_event_id = run_concurrently(
            store.spark,
            partial(
                store.stage,
                CONFIRMED_CONVERSIONS,
                _build_new_conversions(validated, store.products),
            ),
            partial(
                store.stage,
                REJECTED_CONFIRMATIONS,
                invalid.subtract(store.read(REJECTED_CONFIRMATIONS)),
            ),
            partial(store.highest_id, USER_EVENTS),
        )

    conversions = store.read_staged(staged_conversions)
    staged_offers, staged_purchases = run_concurrently(
        store.spark,
        partial(store.stage_update, SENT_OFFERS, _build_offer_updates(conversions)),
        partial(
            store.stage,
            USER_EVENTS,
            repartition_for_write(
                USER_EVENTS, _build_purchase_events(conversions, max_event_id)
            ),
        ),
    )
    store.publish(
        replace=[staged_offers],
        append=[staged_conversions, staged_rejects, staged_purchases],
    )

    new_conversions = conversions.select(
        "offer_id",
        lit(True).alias("newly_converted"),
        conversions.colRegex("`purchase_.*`"),
    )
    return (
        _get_offer_states(store)
        .join(new_conversions, "offer_id", "left")
        .fillna(False, "newly_converted")
    )


def attribute(store: Store, window: timedelta = WEEK) -> DataFrame:
    """Mark each pending offer as converted if the user bought the product within ``window`` after it was sent.

    Returns every offer's state, with ``purchase_event_id`` set for offers converted by this call.
    """
    purchases = convert_purchased_offers(store, window).select(
        "offer_id", "purchase_event_id"
    )
    return _get_offer_states(store).join(purchases, "offer_id", "left")


def convert_purchased_offers(store: Store, window: timedelta = WEEK) -> DataFrame:
    """Like :func:`attribute`, but return only the newly converted offers, with their user-product key."""
    # Cache the purchases: they are a small subset of the events, read by both hot key detection and offer matching.
    with cached(
        store.events.filter(is_event(PURCHASE)).select(
            *PAIR_KEY, "event_id", "event_type", "event_ts"
        )
    ) as purchases:
        staged_conversions = store.stage(
            ATTRIBUTED_CONVERSIONS,
            attribute_purchases_to_offers(store.offers, purchases, window),
        )
    conversions = store.read_staged(staged_conversions)
    store.publish(
        replace=[store.stage_update(SENT_OFFERS, _build_offer_updates(conversions))],
        append=[staged_conversions],
    )
    return conversions


def _build_new_conversions(validated: DataFrame, products: DataFrame) -> DataFrame:
    valid_pending = validated.filter(col("reason").isNull() & ~col("converted"))
    earliest = valid_pending.groupBy("offer_id", *PAIR_KEY, "sent_at").agg(
        F.min("converted_at").alias("conversion_timestamp")
    )
    session_id = when(
        col("selling_price").isNotNull(), concat(lit(SESSION_PREFIX), "offer_id")
    )
    return earliest.join(products, "product_id", "left").select(
        *earliest.columns,
        session_id.alias("purchase_session_id"),
        col("selling_price").alias("purchase_price"),
        col("category").alias("purchase_category"),
    )


def _build_purchase_events(conversions: DataFrame, max_event_id: int) -> DataFrame:
    purchases = with_new_ids(
        conversions.dropna(subset="purchase_session_id"),
        ["offer_id"],
        max_event_id,
        "event_id",
    )
    return purchases.select(
        "event_id",
        "user_id",
        col("purchase_session_id").alias("session_id"),
        "product_id",
        lit(PURCHASE).alias("event_type"),
        col("conversion_timestamp").alias("event_ts"),
        col("purchase_price").alias("product_price"),
        col("purchase_category").alias("product_category"),
    )


def _build_offer_updates(conversions: DataFrame) -> DataFrame:
    return conversions.select(
        "offer_id", "sent_at", lit(True).alias("converted"), "conversion_timestamp"
    )


def _get_offer_states(store: Store) -> DataFrame:
    return store.offers.select("offer_id", "converted", "conversion_timestamp")
