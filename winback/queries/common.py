"""Helpers and SQL fragments shared by the queries and their reference SQL."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from winback.operators.behaviour import (
    aggregate_pair_activity,
    build_pair_summary,
    aggregate_user_activity,
)
from winback.operators.funnel import aggregate_shopper_totals
from winback.sources.csv_reports import ReportFolder
from winback.sources.files import generate_scratch_path
from winback.sources.store import Store, open_shop
from winback.sources.tables import Shop

# Default run timestamp for queries.
NEXT_RUN_AT = datetime(2025, 4, 1, 9)


def summarize_known_pairs(shop: Shop) -> DataFrame:
    """Summarize each user-product pair that has a match in both the users and products tables."""
    return build_pair_summary(
        aggregate_pair_activity(shop.events), shop.users, shop.products
    )


def get_shopper_totals(shop: Shop) -> DataFrame:
    """Return the shop's shopper totals as a single row."""
    return aggregate_shopper_totals(aggregate_user_activity(shop.events))


def working_copy(spark: SparkSession, data_dir: str) -> Store:
    """Create a private store initialized from the tables in ``data_dir``."""
    return Store.working_copy(open_shop(spark, data_dir))


def resolve_report_folder(spark: SparkSession, report_dir: str | None) -> ReportFolder:
    """Return the report folder at ``report_dir``, defaulting to a new one in the session's checkpoint folder."""
    return ReportFolder(spark, report_dir or generate_scratch_path(spark, "reports"))


def half_even_sql(numerator: str, denominator: str) -> str:
    """Build SQL for the ratio of two integers, rounded half-even to an integer; 0 if ``denominator`` is 0."""
    doubled = f"2 * abs(({numerator})::HUGEINT)"
    denominator = f"({denominator})::HUGEINT"
    rounded = f"({doubled} + {denominator}) // (2 * {denominator}) - (({doubled} + {denominator}) % (4 * {denominator}) = 2 * {denominator})::INT"
    return f"(CASE WHEN {denominator} > 0 THEN sign({numerator}) * ({rounded}) ELSE 0 END)::BIGINT"


STAGE_COUNTS_SQL = """
    count(*) FILTER (event_type = 'product_view') AS view_count,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_count,
    count(*) FILTER (event_type = 'checkout_started') AS checkout_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count"""

STAGE_USERS_SQL = """
    count(DISTINCT user_id) FILTER (event_type = 'product_view') AS viewers,
    count(DISTINCT user_id) FILTER (event_type = 'add_to_cart') AS carters,
    count(DISTINCT user_id) FILTER (event_type = 'checkout_started') AS checkout_users,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS purchasers"""

ABANDONERS_SQL = """
    count(DISTINCT user_id) FILTER (event_type IN ('add_to_cart', 'purchase'))
        - count(DISTINCT user_id) FILTER (event_type = 'purchase') AS abandoners"""

REVENUE_SQL = "coalesce(sum(product_price) FILTER (event_type = 'purchase'), 0)::DECIMAL(20, 2) AS revenue"

PAIR_TIER_SQL = """
    CASE WHEN purchase_count > 0 THEN 'Converted'
         WHEN view_count >= 10 AND cart_count > 0 AND checkout_count > 0 THEN 'Very High Intent'
         WHEN cart_count > 0 THEN 'High Intent'
         ELSE 'Low Intent' END"""

KNOWN_PAIRS_SQL = f"""
SELECT e.*, u.name, u.email, u.phone, p.name AS product_name, p.cost_price, p.selling_price, p.category,
    {PAIR_TIER_SQL} AS intent_tier,
    CASE intent_tier WHEN 'Very High Intent' THEN 15 WHEN 'High Intent' THEN 10 WHEN 'Low Intent' THEN 5
        ELSE 0 END::DOUBLE AS proposed,
    selling_price::DOUBLE * (1 - proposed / 100) AS net,
    CASE WHEN net > 0 THEN (net - cost_price::DOUBLE) / net * 100 ELSE 0 END AS net_margin
FROM (SELECT user_id, product_id, {STAGE_COUNTS_SQL}, max(event_ts) AS last_seen FROM user_events GROUP BY ALL) e
JOIN users u USING (user_id)
JOIN products p USING (product_id)
"""
