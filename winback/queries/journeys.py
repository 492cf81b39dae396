"""Queries over the marketing customer journey dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.jobs.loading import load_journeys
from winback.operators import journeys
from winback.queries.common import half_even_sql
from winback.sources.schemas import CUSTOMER_JOURNEYS, JOURNEY_LINES
from winback.sources.store import Store, open_shop


def load_journey_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the journey CSV into a typed table and return the load outcome of each line."""
    return load_journeys(
        Store.scratch(spark), open_shop(spark, data_dir).read(JOURNEY_LINES)
    )


def journey_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four-stage funnel and drop-off rates from customer journeys."""
    return journeys.compute_journey_funnel(
        open_shop(spark, data_dir).read(CUSTOMER_JOURNEYS)
    )


JOURNEY_FUNNEL_SQL = f"""
WITH counted AS (
    SELECT unnest([1, 2, 3, 4]) AS stage_no,
        unnest(['product_viewed', 'add_to_cart', 'checkout_started', 'purchase_completed']) AS stage,
        unnest([count(DISTINCT customer_id) FILTER (product_viewed = 1),
                count(DISTINCT customer_id) FILTER (add_to_cart = 1),
                count(DISTINCT customer_id) FILTER (checkout_started = 1),
                count(DISTINCT customer_id) FILTER (purchase_completed = 1)]) AS customers
    FROM customer_journeys
)
SELECT a.*,
    CASE WHEN a.stage_no < 4 THEN {half_even_sql("10000 * (a.customers - b.customers)", "a.customers")} / 100 END
        AS dropoff_to_next_pct
FROM counted a LEFT JOIN counted b ON b.stage_no = a.stage_no + 1
"""


def journey_campaign_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, bounces, conversion rate and revenue by segment, channel and campaign, with all subtotals."""
    return journeys.compute_campaign_breakdown(
        open_shop(spark, data_dir).read(CUSTOMER_JOURNEYS)
    )


JOURNEY_CAMPAIGN_BREAKDOWN_SQL = """
SELECT grouping(customer_segment, acquisition_channel, campaign_name)::INT AS subtotal_level,
    customer_segment, acquisition_channel, campaign_name, count(*) AS visits,
    count(*) FILTER (bounce_status = 'Bounced') AS bounces, count(*) FILTER (add_to_cart = 1) AS carts,
    count(*) FILTER (purchase_completed = 1) AS purchases,
    coalesce(sum(purchase_value) FILTER (purchase_completed = 1 AND isfinite(purchase_value)), 0) AS revenue,
    purchases / visits AS conversion_rate
FROM (SELECT DISTINCT * FROM customer_journeys)
GROUP BY CUBE (customer_segment, acquisition_channel, campaign_name)
HAVING count(*) > 0
"""


def journey_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations in customer journeys: duplicates, invalid values and inconsistent fields."""
    return journeys.audit_journeys(open_shop(spark, data_dir).read(CUSTOMER_JOURNEYS))


JOURNEY_DATA_QUALITY_SQL = """
UNPIVOT (
    SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_journeys)) AS row_repeated,
        count(*) - count(customer_id) AS no_customer,
        count(*) FILTER (product_viewed NOT IN (0, 1) OR add_to_cart NOT IN (0, 1)
            OR checkout_started NOT IN (0, 1) OR purchase_completed NOT IN (0, 1)) AS flag_not_0_or_1,
        count(*) FILTER (product_viewed = 0 AND add_to_cart = 1 OR add_to_cart = 0 AND checkout_started = 1
            OR checkout_started = 0 AND purchase_completed = 1) AS stage_skipped,
        count(*) FILTER (funnel_stage IS NOT NULL AND lower(funnel_stage) IS DISTINCT FROM CASE 1
            WHEN purchase_completed THEN 'purchase completed' WHEN checkout_started THEN 'checkout started'
            WHEN add_to_cart THEN 'add to cart' WHEN product_viewed THEN 'product viewed'
        END) AS stage_contradicts_flags,
        count(*) FILTER ((conversion_status ILIKE 'converted') <> (purchase_completed = 1)) AS status_contradicts_flags,
        count(*) FILTER (page_views < 0 OR purchase_value < 0 OR session_duration < 0) AS negative_value
    FROM customer_journeys
) ON COLUMNS(*) INTO NAME rule VALUE violations
"""
