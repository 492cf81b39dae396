"""Match the stream of purchases to the stream of sent offers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from winback.domain import PAIR_KEY, PURCHASE
from winback.functions.events import is_event
from winback.functions.times import WEEK, time_bucket
from winback.plans.joins import union_by_name
from winback.plans.pruning import compute_covering_ranges, in_ranges
from winback.sources.schemas import PRICE_TYPE, TIMESTAMP_TYPE, Table
from winback.sources.store import Store
from winback.streaming.runner import StagedChanges, start_stream

_PAIR_COLUMN_TYPES = dict.fromkeys(PAIR_KEY, "string")
SEEN_OFFERS = Table.of(
    "seen_offers",
    offer_id="bigint",
    **_PAIR_COLUMN_TYPES,
    channel="string",
    sent_at=TIMESTAMP_TYPE,
)
SEEN_PURCHASES = Table.of(
    "seen_purchases",
    event_id="bigint",
    **_PAIR_COLUMN_TYPES,
    purchased_at=TIMESTAMP_TYPE,
    product_price=PRICE_TYPE,
)
OFFER_MATCHES = Table.of(
    "offer_matches",
    key=("offer_id", "event_id"),
    offer_id="bigint",
    event_id="bigint",
    channel="string",
    sent_at=TIMESTAMP_TYPE,
    purchased_at=TIMESTAMP_TYPE,
    product_price=PRICE_TYPE,
)


def start(
    offers: DataFrame,
    events: DataFrame,
    store: Store,
    window: timedelta = WEEK,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start the stream that matches each offer to purchases for its user-product pair within ``window`` after sending.

    A match is appended once both records have arrived. Either side can be arbitrarily late, so a stream-stream join
    could never evict state, nor could it split a skewed key. Both sides are stored in tables instead, and each
    micro-batch reads only the weeks that could contain a match.
    """
    purchases = events.filter(is_event(PURCHASE)).withColumnRenamed(
        "event_ts", "purchased_at"
    )
    combined_stream = union_by_name(
        [offers.select(*SEEN_OFFERS.columns), purchases.select(*SEEN_PURCHASES.columns)]
    )

    def stage_batch(batch: DataFrame) -> StagedChanges:
        staged_writes = store.stage_split(
            batch, col("offer_id").isNotNull(), SEEN_OFFERS, SEEN_PURCHASES
        )
        new_offers, new_purchases = (
            store.read_staged(staged).select(*staged.table.columns)
            for staged in staged_writes
        )
        matches = [_match_purchases_to_offers(new_offers, new_purchases, window)]
        if store.folders(SEEN_OFFERS):
            offer_ranges = [
                (lower - window, upper)
                for lower, upper in compute_covering_ranges(
                    new_purchases, "purchased_at"
                )
            ]
            matches.append(
                _match_purchases_to_offers(
                    store.read(SEEN_OFFERS).filter(in_ranges("sent_at", offer_ranges)),
                    new_purchases,
                    window,
                )
            )
        if store.folders(SEEN_PURCHASES):
            purchase_ranges = [
                (lower, upper + window)
                for lower, upper in compute_covering_ranges(new_offers, "sent_at")
            ]
            matches.append(
                _match_purchases_to_offers(
                    new_offers,
                    store.read(SEEN_PURCHASES).filter(
                        in_ranges("purchased_at", purchase_ranges)
                    ),
                    window,
                )
            )
        return StagedChanges(
            append=[*staged_writes, store.stage(OFFER_MATCHES, union_by_name(matches))]
        )

    return start_stream(combined_stream, store, stage_batch, every)


def read(store: Store) -> DataFrame:
    """Return the offer-purchase matches found so far."""
    return store.read(OFFER_MATCHES)


def _match_purchases_to_offers(
    offers: DataFrame, purchases: DataFrame, window: timedelta
) -> DataFrame:
    """Range join purchases to offers in the same or previous window-sized bucket to avoid joining a pair's full history."""
    sent_at = col("sent_at")
    purchased_at = col("purchased_at")
    purchase_bucket = time_bucket(purchased_at, window)
    bucketed_purchases = purchases.withColumn(
        "slot_no", explode(array(purchase_bucket - 1, purchase_bucket))
    )
    candidates = bucketed_purchases.join(
        offers.withColumn("slot_no", time_bucket(sent_at, window)),
        [*PAIR_KEY, "slot_no"],
    )
    return candidates.filter(
        (sent_at < purchased_at) & (purchased_at <= sent_at + lit(window))
    ).select(*OFFER_MATCHES.columns)
