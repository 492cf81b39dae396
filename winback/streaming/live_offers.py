"""Streaming updates to the intent tier and offer for each user-product pair."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from winback.domain import DISCOUNT, NUDGE, PAIR_KEY
from winback.jobs.summaries import stage_activity
from winback.operators.behaviour import (
    COUNT_COLUMNS,
    is_known,
    aggregate_pair_activity,
    with_details,
)
from winback.operators.offers import with_offer_decisions
from winback.settings import DEFAULTS, Settings
from winback.sources.schemas import TIMESTAMP_TYPE, Table
from winback.sources.store import Store
from winback.sources.tables import Shop
from winback.streaming.runner import StagedChanges, start_stream

LIVE_PAIRS = Table.of(
    "live_pairs",
    key=tuple(PAIR_KEY),
    user_id="string",
    product_id="string",
    **dict.fromkeys(COUNT_COLUMNS, "bigint"),
    last_ts=TIMESTAMP_TYPE,
    intent_tier="string",
    final_discount_pct="double",
    message_type="string",
)


def start(
    events: DataFrame,
    shop: Shop,
    store: Store,
    settings: Settings = DEFAULTS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start the stream that recomputes offers for the pairs in each micro-batch, using the batch job's rules.

    Event counts are stored with each pair's offer. Purchase counts never decrease, so a withdrawn offer is not reissued.
    """

    def compute_offers(pairs: DataFrame) -> DataFrame:
        offers = with_offer_decisions(
            with_details(pairs, shop.users, shop.products, "left"), settings
        )
        return offers.withColumn("message_type", when(is_known(), col("message_type")))

    def stage_batch(batch: DataFrame) -> StagedChanges:
        new_activity = aggregate_pair_activity(batch).select(
            *PAIR_KEY, *COUNT_COLUMNS, "last_ts"
        )
        return StagedChanges(
            replace=[stage_activity(store, LIVE_PAIRS, new_activity, compute_offers)]
        )

    return start_stream(events, store, stage_batch, every)


def read(store: Store) -> DataFrame:
    """Return the active discount and nudge offers."""
    offers = store.read(LIVE_PAIRS).filter(col("message_type").isin(DISCOUNT, NUDGE))
    return offers.selectExpr(
        *PAIR_KEY,
        "intent_tier",
        "final_discount_pct",
        "message_type",
        "last_ts AS last_seen",
    )
