"""Queries for the retention run and related jobs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from winback.jobs import conversions
from winback.jobs.cycle import run_cycle
from winback.jobs.reports import export_reports, summarize_reports
from winback.jobs.retention import Campaign, run_daily, run_retention
from winback.queries.common import (
    KNOWN_PAIRS_SQL,
    NEXT_RUN_AT,
    REVENUE_SQL,
    resolve_report_folder,
    working_copy,
)
from winback.queries.messaging import OPEN_OFFERS_SQL, TEMPLATE_MESSAGE_SQL
from winback.settings import DEFAULTS, Settings
from winback.sources.schemas import OFFER_CONVERSIONS
from winback.sources.store import Store, open_shop


def retention_run(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = NEXT_RUN_AT,
    report_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Execute a full retention run, logging messages and writing reports, and return the appended offer rows."""
    campaign = Campaign(settings, reports=resolve_report_folder(spark, report_dir))
    return run_retention(working_copy(spark, data_dir), run_at, campaign)


# Excludes the new offer IDs, which the job generates.
APPENDED_OFFERS_SQL = f"""
SELECT user_id, product_id, discount_applied, message_type, unnest(['email', 'sms', 'whatsapp']) AS channel,
    {TEMPLATE_MESSAGE_SQL} AS message_text, TIMESTAMP '2025-04-01 09:00:00' AS sent_at, false AS converted,
    NULL::TIMESTAMP AS conversion_timestamp
FROM ({OPEN_OFFERS_SQL})
"""


def daily_retention_runs(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 30),
    last_day: date = NEXT_RUN_AT.date(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the daily retention runs for a date range and return the run log."""
    return run_daily(
        working_copy(spark, data_dir), first_day, last_day, Campaign(settings)
    )


DAILY_RETENTION_RUNS_SQL = """
WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-03-30 09:00:00', TIMESTAMP '2025-04-01 09:00:00', INTERVAL 1 DAY))
        AS run_at
), pairs AS (
    SELECT run_at, user_id, product_id, NOT bool_or(event_type = 'purchase') AS is_open
    FROM user_events SEMI JOIN users USING (user_id) SEMI JOIN products USING (product_id)
    JOIN runs ON event_ts < run_at
    GROUP BY ALL
), counted AS (
    SELECT run_at, count(user_id) AS segmented_pairs, count(*) FILTER (is_open) AS offers,
        count(DISTINCT user_id) FILTER (is_open) AS offered_users, 3 * offers AS rows_appended
    FROM runs LEFT JOIN pairs USING (run_at) GROUP BY run_at
)
SELECT *, ((SELECT count(*) FROM sent_offers) + sum(rows_appended) OVER (ORDER BY run_at))::BIGINT AS stored_rows,
    'completed' AS status
FROM counted
"""


def conversion_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge confirmed conversions and return all offers, with the purchase event added for each new conversion."""
    return conversions.write_back_conversions(
        working_copy(spark, data_dir),
        open_shop(spark, data_dir).read(OFFER_CONVERSIONS),
    )


CONVERSION_WRITEBACK_SQL = """
WITH offers AS (
    SELECT *, (
        SELECT min(converted_at) FROM offer_conversions c
        WHERE c.offer_id = o.offer_id AND converted_at >= sent_at AND NOT converted
    ) AS confirmed_at
    FROM sent_offers o
)
SELECT offer_id, o.converted OR confirmed_at IS NOT NULL AS converted,
    coalesce(confirmed_at, o.conversion_timestamp) AS conversion_timestamp, confirmed_at IS NOT NULL AS newly_converted,
    if(p.product_id IS NULL, NULL, 'conv-' || offer_id) AS purchase_session_id,
    selling_price AS purchase_price, category AS purchase_category
FROM offers o LEFT JOIN products p ON p.product_id = if(confirmed_at IS NULL, NULL, o.product_id)
"""


def attribute_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark offers followed by a purchase within seven days as converted, and return all offers."""
    return conversions.attribute(working_copy(spark, data_dir))


ATTRIBUTE_CONVERSIONS_SQL = """
WITH firsts AS (
    SELECT offer_id, event_id, event_ts FROM sent_offers JOIN user_events USING (user_id, product_id)
    WHERE NOT converted AND event_type = 'purchase' AND sent_at < event_ts AND event_ts <= sent_at + INTERVAL 7 DAY
    QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY event_ts, event_id) = 1
)
SELECT offer_id, o.converted OR event_id IS NOT NULL AS converted,
    coalesce(event_ts, o.conversion_timestamp) AS conversion_timestamp, event_id AS purchase_event_id
FROM sent_offers o LEFT JOIN firsts USING (offer_id)
"""


def bi_export(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the four CSV reports, then read back the header and record count of each."""
    folder = resolve_report_folder(spark, report_dir)
    export_reports(open_shop(spark, data_dir), folder, settings)
    return summarize_reports(folder)


BI_EXPORT_SQL = f"""
SELECT 'funnel_summary' AS report, 'stage,users,dropoff_to_next_pct' AS header, 4::BIGINT AS data_rows
UNION ALL
SELECT 'segments', 'user_id,name,email,product_name,intent_tier,view_count,cart_count,checkout_count,purchase_count',
    count(*)
FROM ({KNOWN_PAIRS_SQL})
UNION ALL
SELECT 'offer_performance', 'discount_tier,messages_sent,conversions,conversion_rate',
    count(DISTINCT if(discount_applied IN (0, 5, 10, 15), discount_applied, -1))
FROM sent_offers
UNION ALL
SELECT 'kpi_summary', 'kpi,value', 11
"""


def full_cycle_run(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = NEXT_RUN_AT,
    report_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run setup, retention, write-back and export on a new store, and return its totals after each step."""
    campaign = Campaign(settings, reports=resolve_report_folder(spark, report_dir))
    return run_cycle(Store.scratch(spark), open_shop(spark, data_dir), run_at, campaign)


FULL_CYCLE_RUN_SQL = f"""
WITH confirmed AS (
    SELECT user_id, purchase_price
    FROM ({CONVERSION_WRITEBACK_SQL}) JOIN sent_offers USING (offer_id) WHERE newly_converted
), stored_events AS (
    SELECT 1 AS since, user_id, event_type, product_price FROM user_events
    UNION ALL
    SELECT 3, user_id, 'purchase', purchase_price FROM confirmed WHERE purchase_price IS NOT NULL
)
SELECT step_no, step_name, count(since) AS event_rows,
    (SELECT count(*) FROM sent_offers) + if(step_no >= 2, (SELECT 3 * count(*) FROM ({OPEN_OFFERS_SQL})), 0)
        AS offer_rows,
    (SELECT count(*) FROM sent_offers WHERE converted) + if(step_no >= 3, (SELECT count(*) FROM confirmed), 0)
        AS converted_offers,
    {REVENUE_SQL}, count(DISTINCT user_id) FILTER (event_type = 'purchase') AS purchasers
FROM (VALUES (1, 'setup'), (2, 'run'), (3, 'writeback'), (4, 'export')) steps(step_no, step_name)
LEFT JOIN stored_events ON since <= step_no
GROUP BY step_no, step_name
"""
