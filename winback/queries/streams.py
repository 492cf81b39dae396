"""Streaming queries that run until all available input is processed. The SQL defines the expected final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.queries.common import REVENUE_SQL, STAGE_USERS_SQL
from winback.queries.loading import VALID_EVENTS_SQL
from winback.queries.messaging import LOG_ENTRIES_SQL, OPEN_OFFERS_SQL
from winback.sources.schemas import (
    EVENT_FEED,
    NOTIFICATION_LOG,
    SENT_OFFERS,
    USER_EVENTS,
)
from winback.sources.store import Store, open_shop
from winback.streaming import (
    cart_alerts,
    delivery_health,
    event_ingest,
    hourly_funnel,
    live_offers,
    offer_conversions,
)


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw events into a typed table, deduplicating redeliveries and quarantining invalid rows."""
    source = open_shop(spark, data_dir)
    store = Store.scratch(spark)
    event_ingest.start(source.stream(EVENT_FEED), source, store).awaitTermination()
    return event_ingest.read(store)


INGESTED_EVENTS_SQL = f"SELECT *, product_id IN (SELECT product_id FROM products) AS known_product FROM ({VALID_EVENTS_SQL})"


def stream_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly revenue and users per funnel stage, updating the results as late events arrive."""
    store = Store.scratch(spark)
    hourly_funnel.start(
        open_shop(spark, data_dir).stream(USER_EVENTS), store
    ).awaitTermination()
    return hourly_funnel.read(store)


HOURLY_FUNNEL_SQL = f"""
SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS event_count, {STAGE_USERS_SQL}, {REVENUE_SQL}
FROM user_events GROUP BY ALL
"""


def stream_abandoned_cart_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each product added to a cart and then abandoned for an hour."""
    store = Store.scratch(spark)
    cart_alerts.start(
        open_shop(spark, data_dir).stream(USER_EVENTS), store
    ).awaitTermination()
    return cart_alerts.read(store)


CART_ALERTS_SQL = """
SELECT * FROM (
    SELECT user_id, product_id, event_ts AS carted_at, event_ts + INTERVAL 1 HOUR AS alert_at,
        max(product_price) AS cart_price
    FROM user_events WHERE event_type = 'add_to_cart' GROUP BY ALL
) c
WHERE alert_at <= (SELECT max(event_ts) FROM user_events) AND NOT EXISTS (
    SELECT 1 FROM user_events e
    WHERE e.user_id = c.user_id AND e.product_id = c.product_id AND event_ts BETWEEN carted_at AND alert_at
        AND (event_type IN ('purchase', 'remove_from_cart') OR event_type = 'add_to_cart' AND event_ts > carted_at)
)
"""


def stream_live_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each open pair's intent tier and offer as events arrive, withdrawing the offer on purchase."""
    source = open_shop(spark, data_dir)
    store = Store.scratch(spark)
    live_offers.start(source.stream(USER_EVENTS), source, store).awaitTermination()
    return live_offers.read(store)


LIVE_OFFERS_SQL = f"""
SELECT user_id, product_id, intent_tier, discount_applied AS final_discount_pct, message_type, last_seen
FROM ({OPEN_OFFERS_SQL})
"""


def stream_offer_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each offer to all purchases for the same user-product pair in the following seven days."""
    source = open_shop(spark, data_dir)
    store = Store.scratch(spark)
    offer_conversions.start(
        source.stream(SENT_OFFERS), source.stream(USER_EVENTS), store
    ).awaitTermination()
    return offer_conversions.read(store)


OFFER_MATCHES_SQL = """
SELECT offer_id, event_id, channel, sent_at, event_ts AS purchased_at, product_price
FROM sent_offers JOIN user_events USING (user_id, product_id)
WHERE event_type = 'purchase' AND sent_at < event_ts AND event_ts <= sent_at + INTERVAL 7 DAY
"""


def stream_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute notification attempts, failures and an alarm flag per channel over 15-minute sliding windows."""
    store = Store.scratch(spark)
    delivery_health.start(
        open_shop(spark, data_dir).stream(NOTIFICATION_LOG), store
    ).awaitTermination()
    return delivery_health.read(store)


DELIVERY_HEALTH_SQL = f"""
SELECT window_start, channel, count(*) AS attempts, count(*) FILTER (failed) AS failures,
    attempts >= 10 AND failures > attempts / 2 AS alarm
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, logged_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM ({LOG_ENTRIES_SQL})
)
GROUP BY window_start, channel
"""
