"""Daily refresh job: merge the day's feeds into the store and report the resulting offer changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from winback.domain import PAIR_KEY
from winback.jobs.conversions import convert_purchased_offers
from winback.jobs.merging import append_events, upsert_products, upsert_users
from winback.jobs.summaries import update_pair_activity
from winback.operators.behaviour import build_pair_summary
from winback.operators.offers import select_eligible_offers
from winback.plans.joins import union_by_name
from winback.settings import DEFAULTS, Settings
from winback.sources.schemas import EVENT_FEED, PRODUCT_FEED, USER_FEED
from winback.sources.store import Store
from winback.sources.tables import Shop


def refresh(store: Store, feeds: Shop, settings: Settings = DEFAULTS) -> DataFrame:
    """Merge the user, product and event feeds, in that order, and mark offers followed by a purchase as converted.

    The refresh is idempotent and published atomically. Offers are computed from the stored activity per user-product
    pair, which is updated incrementally. Returns the pairs with ``new_events``, ``conversions`` or an
    ``offer_change``, along with their old and new discounts; a null discount means no offer.
    """

    def compute_discounts(column_name: str) -> DataFrame:
        summary = build_pair_summary(
            update_pair_activity(store, store.events), store.users, store.products
        )
        return select_eligible_offers(summary, settings).select(
            *PAIR_KEY, col("discount_applied").alias(column_name)
        )

    with store.publishing_once():
        old_discounts = compute_discounts("old_discount")
        upsert_users(store, feeds.read(USER_FEED))
        upsert_products(store, feeds.read(PRODUCT_FEED))
        new_events = append_events(store, feeds.read(EVENT_FEED)).select(
            *PAIR_KEY, "event_id"
        )
        new_discounts = compute_discounts("new_discount")
        conversions = convert_purchased_offers(store).select(*PAIR_KEY, "offer_id")

    old = col("old_discount")
    new = col("new_discount")
    change = (
        when(old.eqNullSafe(new), "same")
        .when(old.isNull(), "opened")
        .when(new.isNull(), "withdrawn")
    )
    aggregates = {
        "new_events": count("event_id"),
        "conversions": count("offer_id"),
        "old_discount": F.max(old),
        "new_discount": F.max(new),
    }
    pairs = union_by_name(
        [old_discounts, new_discounts, new_events, conversions]
    ).groupBy(*PAIR_KEY)
    pairs = pairs.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    affected_pairs = pairs.filter(
        (col("new_events") + col("conversions") > 0) | ~old.eqNullSafe(new)
    )
    enriched = affected_pairs.join(store.users, "user_id", "left")
    return enriched.select(
        *PAIR_KEY,
        "email",
        *aggregates,
        change.otherwise("changed").alias("offer_change"),
    )
