"""Ingestion, upserts, partitioning and data quality checks for the shop's tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from winback.jobs import loading, merging
from winback.jobs.audit import audit
from winback.jobs.erasure import erase_idle_accounts
from winback.jobs.refresh import refresh
from winback.jobs.summaries import update_pair_activity
from winback.queries.common import (
    NEXT_RUN_AT,
    REVENUE_SQL,
    STAGE_COUNTS_SQL,
    working_copy,
)
from winback.queries.messaging import OPEN_OFFERS_SQL
from winback.settings import DEFAULTS, Settings
from winback.sources.event_archive import EventArchive
from winback.sources.files import generate_scratch_path
from winback.sources.schemas import EVENT_FEED, PRODUCT_FEED, USER_FEED
from winback.sources.store import Store, open_shop

VALIDATED_USERS_SQL = """
SELECT DISTINCT *,
    CASE WHEN user_id || name || email || phone IS NULL THEN 'missing'
         WHEN length(user_id) > 36 OR length(name) > 120 OR length(email) > 200 OR length(phone) > 30 THEN 'too_long'
    END AS fault
FROM user_feed
"""

VALIDATED_PRODUCTS_SQL = """
SELECT DISTINCT *,
    CASE WHEN product_id || name || cost_price || selling_price || category IS NULL THEN 'missing'
         WHEN length(product_id) > 36 OR length(name) > 200 OR length(category) > 100 THEN 'too_long'
         WHEN NOT regexp_full_match(cost_price, '-?[0-9]{1,8}([.][0-9]{1,2})?')
           OR NOT regexp_full_match(selling_price, '-?[0-9]{1,8}([.][0-9]{1,2})?') THEN 'malformed'
    END AS fault
FROM product_feed
"""

VALIDATED_EVENTS_SQL = r"""
SELECT DISTINCT *,
    CASE WHEN user_id || session_id || product_id || event_type || event_ts || product_price || product_category IS NULL
            THEN 'missing'
         WHEN greatest(length(user_id), length(session_id), length(product_id)) > 36
           OR length(event_type) > 30 OR length(product_category) > 100 THEN 'too_long'
         WHEN NOT regexp_full_match(product_price, '-?[0-9]{1,8}([.][0-9]{1,2})?')
           OR NOT regexp_full_match(event_ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d([.]\d{1,6})?')
           OR try_cast(event_ts AS TIMESTAMP) IS NULL OR event_ts LIKE '0000%' THEN 'malformed'
    END AS fault
FROM event_feed
"""

VALID_EVENTS_SQL = f"""
SELECT * EXCLUDE (fault) REPLACE (
    try_cast(event_ts AS TIMESTAMP) AS event_ts, try_cast(product_price AS DECIMAL(10, 2)) AS product_price
)
FROM ({VALIDATED_EVENTS_SQL}) WHERE fault IS NULL
"""


def store_setup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three raw feeds into a new store and return the load outcome of each input row."""
    source = open_shop(spark, data_dir)
    return loading.load_raw_feeds(
        Store.scratch(spark), *map(source.read, (USER_FEED, PRODUCT_FEED, EVENT_FEED))
    )


INITIAL_LOAD_SQL = f"""
WITH u AS ({VALIDATED_USERS_SQL}), p AS ({VALIDATED_PRODUCTS_SQL}), e AS ({VALIDATED_EVENTS_SQL})
SELECT 'user_feed' AS feed, row_id, coalesce(fault, if(
    row_id > min(row_id) FILTER (fault IS NULL) OVER (PARTITION BY user_id), 'duplicate_key', 'loaded'
)) AS outcome FROM u
UNION ALL
SELECT 'product_feed', row_id, coalesce(fault, if(
    row_id > min(row_id) FILTER (fault IS NULL) OVER (PARTITION BY product_id), 'duplicate_key', 'loaded'
)) FROM p
UNION ALL
SELECT 'event_feed', row_id, coalesce(fault, if(
    user_id IN (SELECT user_id FROM u WHERE fault IS NULL)
        AND product_id IN (SELECT product_id FROM p WHERE fault IS NULL),
    'loaded', 'orphan'
)) FROM e
"""


def user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user feed and return the users table with each row's merge outcome."""
    return merging.upsert_users(
        working_copy(spark, data_dir), open_shop(spark, data_dir).read(USER_FEED)
    )


USER_UPSERT_SQL = f"""
WITH latest AS (
    SELECT user_id, name, email, phone FROM ({VALIDATED_USERS_SQL}) WHERE fault IS NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY user_id)
)
SELECT m.*, CASE WHEN u.user_id IS NULL THEN 'inserted'
    WHEN (m.name, m.email, m.phone) = (u.name, u.email, u.phone) THEN 'unchanged' ELSE 'updated' END AS outcome
FROM (FROM latest UNION ALL FROM users ANTI JOIN latest USING (user_id)) m LEFT JOIN users u ON u.user_id = m.user_id
"""


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed and return the products table with each row's previous price and merge outcome."""
    return merging.upsert_products(
        working_copy(spark, data_dir), open_shop(spark, data_dir).read(PRODUCT_FEED)
    )


PRODUCT_UPSERT_SQL = f"""
WITH latest AS (
    SELECT product_id, name, cost_price::DECIMAL(10, 2) AS cost_price, selling_price::DECIMAL(10, 2) AS selling_price,
        category
    FROM ({VALIDATED_PRODUCTS_SQL}) WHERE fault IS NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY product_id)
)
SELECT m.*, p.selling_price AS old_selling_price,
    CASE WHEN p.product_id IS NULL THEN 'inserted' WHEN m = p THEN 'unchanged' ELSE 'updated' END AS outcome
FROM (FROM latest UNION ALL FROM products ANTI JOIN latest USING (product_id)) m
LEFT JOIN products p ON p.product_id = m.product_id
"""


def event_feed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new, valid events from the feed to the events table and return the appended rows."""
    return merging.append_events(
        working_copy(spark, data_dir), open_shop(spark, data_dir).read(EVENT_FEED)
    )


# Omits the new event IDs because they are surrogate keys generated by the job.
APPENDED_EVENTS_SQL = f"""
SELECT * FROM ({VALID_EVENTS_SQL})
SEMI JOIN users USING (user_id)
SEMI JOIN products USING (product_id)
ANTI JOIN user_events USING (user_id, session_id, product_id, event_type, event_ts)
QUALIFY row_id = min(row_id) OVER (PARTITION BY user_id, session_id, product_id, event_type, event_ts)
"""


def daily_store_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the three daily feeds into a copy of the tables and return the changed user-product pairs."""
    source = open_shop(spark, data_dir)
    store = Store.scratch(spark)
    loading.import_tables(store, source)
    return refresh(store, source, settings)


REFRESHED_PAIRS_SQL = f"""
WITH new_users AS ({USER_UPSERT_SQL}), new_products AS ({PRODUCT_UPSERT_SQL}), appended AS (
    WITH users AS (FROM new_users), products AS (FROM new_products) {APPENDED_EVENTS_SQL}
), all_events AS (
    FROM user_events UNION ALL BY NAME FROM appended
), new_offers AS (
    WITH users AS (FROM new_users), products AS (FROM new_products), user_events AS (FROM all_events) {OPEN_OFFERS_SQL}
), converting AS (
    SELECT user_id, product_id, count(DISTINCT offer_id) AS converted FROM sent_offers
    JOIN all_events USING (user_id, product_id)
    WHERE NOT converted AND event_type = 'purchase' AND sent_at < event_ts AND event_ts <= sent_at + INTERVAL 7 DAY
    GROUP BY ALL
), pairs AS (
    SELECT user_id, product_id, coalesce(added, 0) AS new_events, coalesce(converted, 0) AS conversions, old_discount,
        new_discount
    FROM (SELECT user_id, product_id, discount_applied AS old_discount FROM ({OPEN_OFFERS_SQL}))
    FULL JOIN (SELECT user_id, product_id, discount_applied AS new_discount FROM new_offers) USING (user_id, product_id)
    FULL JOIN (SELECT user_id, product_id, count(*) AS added FROM appended GROUP BY ALL) USING (user_id, product_id)
    FULL JOIN converting USING (user_id, product_id)
)
SELECT user_id, product_id, email, new_events, conversions, old_discount, new_discount,
    CASE WHEN old_discount IS NOT DISTINCT FROM new_discount THEN 'same' WHEN old_discount IS NULL THEN 'opened'
         WHEN new_discount IS NULL THEN 'withdrawn' ELSE 'changed' END AS offer_change
FROM pairs LEFT JOIN new_users USING (user_id)
WHERE new_events > 0 OR conversions > 0 OR offer_change <> 'same'
"""


def idle_account_erasure(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = NEXT_RUN_AT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Copy the tables to a new store, excluding accounts inactive for 30 days; return removed row counts per table."""
    return erase_idle_accounts(
        open_shop(spark, data_dir), Store.scratch(spark), run_at, settings
    )


ERASED_ROWS_SQL = """
WITH erased AS (
    FROM users SEMI JOIN (
        SELECT user_id FROM user_events GROUP BY ALL HAVING max(event_ts) < TIMESTAMP '2025-03-02 09:00:00'
    ) USING (user_id)
), lost_contacts AS (
    SELECT unnest([email, phone]) FROM erased
    EXCEPT SELECT unnest([email, phone, '']) FROM users ANTI JOIN erased USING (user_id)
), counted(table_name, rows_before, rows_removed) AS (
    SELECT 'users', count(*), count(e.name) FROM users LEFT JOIN erased e USING (user_id)
    UNION ALL SELECT 'user_events', count(*), count(name) FROM user_events LEFT JOIN erased USING (user_id)
    UNION ALL SELECT 'sent_offers', count(*), count(name) FROM sent_offers LEFT JOIN erased USING (user_id)
    UNION ALL SELECT 'model_replies', count(*), count(name) FROM model_replies LEFT JOIN erased USING (user_id)
    UNION ALL SELECT 'offer_conversions', count(*), count(name)
        FROM offer_conversions LEFT JOIN (FROM sent_offers JOIN erased USING (user_id)) USING (offer_id)
    UNION ALL SELECT 'notification_log', count(*), count(*) FILTER (recipient IN (FROM lost_contacts))
        FROM notification_log
)
SELECT *, rows_before - rows_removed AS rows_after FROM counted
"""


def incremental_pair_counts(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Incrementally aggregate event batches into a summary table of activity per user-product pair."""
    return update_pair_activity(
        Store.scratch(spark), open_shop(spark, data_dir).events, batches
    ).drop("cart_value")


INCREMENTAL_PAIR_COUNTS_SQL = f"""
SELECT user_id, product_id, {STAGE_COUNTS_SQL}, {REVENUE_SQL}, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM user_events GROUP BY ALL
"""


def event_table_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events to a date-partitioned archive, read it back, and return statistics by date and event type."""
    archive = EventArchive(spark, generate_scratch_path(spark, "archive"))
    archive.write_days(open_shop(spark, data_dir).events)
    return archive.stock()


EVENT_TABLE_BY_DAY_SQL = """
SELECT event_ts::DATE AS event_date, event_type, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
    sum(product_price)::DECIMAL(20, 2) AS price_sum, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM user_events GROUP BY ALL
"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nine checks on events and offers, covering referential integrity, allowed values, duplicates and consistency."""
    return audit(working_copy(spark, data_dir))


CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'event_unknown_user' AS rule, count(*) AS violations, min(event_id) AS first_id
FROM user_events ANTI JOIN users USING (user_id)
UNION ALL
SELECT 'event_unknown_product', count(*), min(event_id) FROM user_events ANTI JOIN products USING (product_id)
UNION ALL
SELECT 'event_unknown_type', count(*), min(event_id) FROM user_events
WHERE event_type NOT IN ('product_view', 'add_to_cart', 'remove_from_cart', 'checkout_started', 'purchase')
UNION ALL
SELECT 'event_repeated', count(*), min(event_id) FROM (
    FROM user_events QUALIFY event_id > min(event_id) OVER (
        PARTITION BY user_id, session_id, product_id, event_type, event_ts, product_price, product_category
    )
)
UNION ALL
SELECT 'offer_unknown_user', count(*), min(offer_id) FROM sent_offers ANTI JOIN users USING (user_id)
UNION ALL
SELECT 'offer_unknown_product', count(*), min(offer_id) FROM sent_offers ANTI JOIN products USING (product_id)
UNION ALL
SELECT 'offer_unknown_channel', count(*), min(offer_id) FROM sent_offers
WHERE channel NOT IN ('email', 'sms', 'whatsapp')
UNION ALL
SELECT 'offer_type_mismatch', count(*), min(offer_id) FROM sent_offers
WHERE NOT (message_type = 'discount' AND discount_applied > 0 OR message_type = 'nudge' AND discount_applied = 0)
UNION ALL
SELECT 'offer_conversion_mismatch', count(*), min(offer_id) FROM sent_offers
WHERE converted <> (conversion_timestamp IS NOT NULL)
"""
