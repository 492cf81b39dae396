"""Queries for behaviour summaries, intent tiers and other customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.operators import customers, segments
from winback.operators.behaviour import (
    aggregate_pair_activity,
    aggregate_user_activity,
    with_details,
)
from winback.queries.common import (
    KNOWN_PAIRS_SQL,
    PAIR_TIER_SQL,
    STAGE_COUNTS_SQL,
    summarize_known_pairs,
    resolve_report_folder,
)
from winback.settings import DEFAULTS, Settings
from winback.sources.csv_reports import SEGMENTS
from winback.sources.store import open_shop


def user_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity for each known user-product pair, with contact and price details."""
    return summarize_known_pairs(open_shop(spark, data_dir))


USER_PRODUCT_SUMMARY_SQL = f"""
SELECT user_id, name, email, phone, product_id, product_name, cost_price, selling_price, category,
    view_count, cart_count, checkout_count, purchase_count
FROM ({KNOWN_PAIRS_SQL})
"""


def segments_export(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each known pair and its intent tier to the ``segments`` report, then read the report back."""
    folder = resolve_report_folder(spark, report_dir)
    folder.write(
        SEGMENTS,
        segments.segment_pairs(
            summarize_known_pairs(open_shop(spark, data_dir)), settings
        ),
    )
    return folder.read(SEGMENTS)


SEGMENTS_EXPORT_SQL = f"""
SELECT user_id, name, email, product_name, intent_tier, view_count, cart_count, checkout_count, purchase_count
FROM ({KNOWN_PAIRS_SQL})
"""


def user_intent_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's funnel stage counts across all products and the dashboard's user-level intent tier."""
    return segments.segment_users(
        aggregate_user_activity(open_shop(spark, data_dir).events), settings
    )


USER_INTENT_SEGMENTS_SQL = f"""
SELECT user_id, {STAGE_COUNTS_SQL},
    CASE WHEN purchase_count > 0 THEN 'Converted'
         WHEN view_count >= 10 AND cart_count > 0 AND checkout_count > 0 THEN 'Very High Intent'
         WHEN view_count >= 5 AND cart_count > 0 THEN 'High Intent'
         ELSE 'Low Intent' END AS intent_tier
FROM user_events GROUP BY user_id
"""


def intent_tier_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the size and share of the four intent tiers, for both users and known pairs."""
    shop = open_shop(spark, data_dir)
    pairs = with_details(
        aggregate_pair_activity(shop.events), shop.users, shop.products, "left"
    )
    return segments.compute_tier_distribution(pairs, settings)


INTENT_TIER_DISTRIBUTION_SQL = f"""
WITH everyone AS (
    SELECT 'user' AS grain, intent_tier FROM ({USER_INTENT_SEGMENTS_SQL})
    UNION ALL
    SELECT 'pair', intent_tier FROM ({KNOWN_PAIRS_SQL})
), cohorts AS (
    SELECT grain, unnest(['Very High Intent', 'High Intent', 'Low Intent', 'Converted']) AS intent_tier
    FROM (VALUES ('user'), ('pair')) grains(grain)
), counted AS (
    SELECT *, (SELECT count(*) FROM everyone e WHERE e.grain = c.grain AND e.intent_tier = c.intent_tier) AS members
    FROM cohorts c
)
SELECT *, floor(100 * members / greatest(sum(members) OVER (PARTITION BY grain), 1) + 0.5)::INT AS share_pct
FROM counted
"""


def intent_tier_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the times at which each pair entered and left each intent tier."""
    return segments.build_tier_history(open_shop(spark, data_dir).events, settings)


INTENT_TIER_HISTORY_SQL = f"""
WITH so_far AS (
    SELECT DISTINCT user_id, product_id, event_ts AS valid_from,
        count(*) FILTER (event_type = 'product_view') OVER past AS view_count,
        count(*) FILTER (event_type = 'add_to_cart') OVER past AS cart_count,
        count(*) FILTER (event_type = 'checkout_started') OVER past AS checkout_count,
        count(*) FILTER (event_type = 'purchase') OVER past AS purchase_count
    FROM user_events WINDOW past AS (PARTITION BY user_id, product_id ORDER BY event_ts)
), changes AS (
    SELECT user_id, product_id, valid_from, {PAIR_TIER_SQL} AS intent_tier FROM so_far
    QUALIFY intent_tier IS DISTINCT FROM lag(intent_tier) OVER (PARTITION BY user_id, product_id ORDER BY valid_from)
)
SELECT user_id, product_id, valid_from,
    lead(valid_from) OVER (PARTITION BY user_id, product_id ORDER BY valid_from) AS valid_to, intent_tier
FROM changes
"""


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(open_shop(spark, data_dir).events)


CUSTOMER_VALUE_SCORES_SQL = """
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT user_id, max(event_ts) AS last_purchase, count(DISTINCT session_id) AS order_count,
        sum(product_price)::DECIMAL(20, 2) AS spend
    FROM user_events WHERE event_type = 'purchase' GROUP BY user_id
)
"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by shared emails and phone numbers."""
    return customers.link_accounts(open_shop(spark, data_dir).users)


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE contacts AS (
    SELECT user_id, 'email ' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS contact
    FROM users WHERE contains(email, '@')
    UNION ALL
    SELECT user_id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g')
    FROM users WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM contacts a JOIN contacts b USING (contact)
), reachable(user_id, reached) AS (
    SELECT user_id, user_id FROM users
    UNION
    SELECT user_id, other FROM reachable JOIN links ON one = reached
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id
"""


def sign_in_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize session activity before sign-in, alongside the account the shopper then signed in to."""
    return customers.find_account_switches(open_shop(spark, data_dir).events)


ACCOUNT_SWITCHES_SQL = f"""
SELECT session_id, last_user AS user_id, account AS earlier_account, {STAGE_COUNTS_SQL}, max(event_ts) AS last_ts
FROM (
    SELECT session_id, user_id AS account, event_type, event_ts,
        first(user_id) OVER (PARTITION BY session_id ORDER BY event_ts DESC, event_id DESC) AS last_user
    FROM user_events
)
WHERE account <> last_user
GROUP BY ALL
"""
