"""Conversion funnel and trend queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.jobs.reports import write_funnel_summary
from winback.operators import behaviour, funnel, trends
from winback.plans.execution import materialize
from winback.queries.common import (
    ABANDONERS_SQL,
    REVENUE_SQL,
    STAGE_USERS_SQL,
    half_even_sql,
    resolve_report_folder,
    get_shopper_totals,
)
from winback.sources.store import open_shop


def funnel_analysis(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Write and return the ``funnel_summary`` report: distinct users, drop-off rates and labels for the four stages."""
    stages_df = materialize(
        funnel.compute_funnel_stages(get_shopper_totals(open_shop(spark, data_dir))),
        "funnel",
    )
    write_funnel_summary(resolve_report_folder(spark, report_dir), stages_df)
    return stages_df


FUNNEL_ANALYSIS_SQL = f"""
WITH stages(stage_no, stage, stage_label) AS (
    VALUES (1, 'product_view', '1. Views'), (2, 'add_to_cart', '2. Carts'),
           (3, 'checkout_started', '3. Checkouts'), (4, 'purchase', '4. Purchases')
), counted AS (
    SELECT *, (SELECT count(DISTINCT user_id) FROM user_events WHERE event_type = stage) AS users FROM stages
), dropped AS (
    SELECT a.*, CASE WHEN a.stage_no < 4 THEN {half_even_sql("10000 * (a.users - b.users)", "a.users")} / 100 END
        AS dropoff_to_next_pct
    FROM counted a LEFT JOIN counted b ON b.stage_no = a.stage_no + 1
)
SELECT *, CASE WHEN stage_no = 1 THEN 'Baseline'
               WHEN lag(dropoff_to_next_pct) OVER (ORDER BY stage_no) < 0 THEN 'Reactivation Conversion'
               ELSE 'Drop-off' END AS trend
FROM dropped
"""


def funnel_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user counts, drop-off rate and dashboard caption for each of the three stage transitions."""
    return funnel.compute_funnel_dropoffs(
        get_shopper_totals(open_shop(spark, data_dir))
    )


FUNNEL_DROPOFFS_SQL = f"""
WITH funnel AS ({FUNNEL_ANALYSIS_SQL})
SELECT a.stage AS from_stage, b.stage AS to_stage, a.users AS from_users, b.users AS to_users,
    a.dropoff_to_next_pct AS dropoff_pct,
    b.trend || if(dropoff_pct < 0, ': +', ': -') || abs(dropoff_pct) || '%' AS caption
FROM funnel a JOIN funnel b ON b.stage_no = a.stage_no + 1
"""


def cart_abandoners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with at least one add-to-cart event and no purchases."""
    return behaviour.find_cart_abandoners(open_shop(spark, data_dir).events)


CART_ABANDONERS_SQL = """
SELECT user_id FROM user_events WHERE event_type = 'add_to_cart'
EXCEPT
SELECT user_id FROM user_events WHERE event_type = 'purchase'
"""


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user-product pairs and users reaching each stage in order, with the mean time between stages."""
    return funnel.compute_ordered_funnel(open_shop(spark, data_dir).events)


ORDERED_FUNNEL_SQL = """
WITH RECURSIVE stages(stage_no, stage) AS (
    VALUES (1, 'product_view'), (2, 'add_to_cart'), (3, 'checkout_started'), (4, 'purchase')
), reached(stage_no, user_id, product_id, reached_at, before) AS (
    SELECT 1, user_id, product_id, min(event_ts), NULL::TIMESTAMP
    FROM user_events WHERE event_type = 'product_view' GROUP BY user_id, product_id
    UNION ALL
    SELECT s.stage_no, r.user_id, r.product_id, min(e.event_ts), r.reached_at
    FROM reached r
    JOIN stages s ON s.stage_no = r.stage_no + 1
    JOIN user_events e ON e.user_id = r.user_id AND e.product_id = r.product_id
        AND e.event_type = s.stage AND e.event_ts >= r.reached_at
    GROUP BY s.stage_no, r.user_id, r.product_id, r.reached_at
)
SELECT stage_no, stage, count(user_id) AS pairs, count(DISTINCT user_id) AS users,
    avg(epoch_us(reached_at) - epoch_us(before)) / 1e6 AS mean_seconds
FROM stages LEFT JOIN reached USING (stage_no)
GROUP BY ALL
"""


def category_funnel_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funnel users, abandoners and revenue by week and category, with exact subtotals and a grand total."""
    return funnel.compute_funnel_by_week_and_category(open_shop(spark, data_dir).events)


CATEGORY_FUNNEL_BY_WEEK_SQL = f"""
SELECT ['week_category', 'week', 'category', 'all'][1 + grouping(week_start, category)] AS scope,
    week_start, category, {STAGE_USERS_SQL}, {ABANDONERS_SQL}, {REVENUE_SQL}
FROM (SELECT *, date_trunc('week', event_ts)::DATE AS week_start, product_category AS category FROM user_events)
GROUP BY CUBE (week_start, category)
HAVING count(*) > 0
"""


def rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs for each day over a trailing seven-day window."""
    return trends.compute_rolling_kpis(open_shop(spark, data_dir).events)


ROLLING_KPIS_SQL = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(event_ts)::DATE, max(event_ts)::DATE, INTERVAL 1 DAY))::DATE AS kpi_date
    FROM user_events
), windows AS (
    SELECT kpi_date, count(DISTINCT user_id) AS total_users, {STAGE_USERS_SQL}, {ABANDONERS_SQL}, {REVENUE_SQL}
    FROM calendar LEFT JOIN user_events ON event_ts::DATE BETWEEN kpi_date - 6 AND kpi_date
    GROUP BY kpi_date
)
SELECT kpi_date, total_users, purchasers, carters, abandoners, revenue,
    if(total_users > 0, 100 * purchasers / total_users, 0) AS cvr,
    if(carters > 0, 100 * abandoners / carters, 0) AS abandonment_rate
FROM windows
"""


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and buyer counts for user cohorts defined by first-seen week."""
    return trends.compute_cohort_retention(open_shop(spark, data_dir).events)


WEEKLY_COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT user_id, date_trunc('week', min(event_ts))::DATE AS cohort_week FROM user_events GROUP BY user_id
), cohorts AS (
    SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY cohort_week
)
SELECT cohort_week, ((event_ts::DATE - cohort_week) // 7)::INT AS week_no, cohort_users,
    count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
    {REVENUE_SQL}, active_users / cohort_users AS retention
FROM user_events JOIN members USING (user_id) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_users
"""


def checkout_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's checkout completion rate with the prior 14-day baseline and flag unusually low rates."""
    return trends.detect_checkout_anomalies(open_shop(spark, data_dir).events)


CHECKOUT_ANOMALIES_SQL = """
WITH started AS (
    SELECT user_id, session_id, min(event_ts) AS started_at
    FROM user_events WHERE event_type = 'checkout_started' GROUP BY ALL
), days AS (
    SELECT started_at::DATE AS checkout_date, count(*) AS checkouts, count(*) FILTER (EXISTS (
        SELECT 1 FROM user_events e
        WHERE e.user_id = s.user_id AND e.session_id = s.session_id
            AND e.event_type = 'purchase' AND e.event_ts >= s.started_at
    )) AS paid
    FROM started s GROUP BY checkout_date
), compared AS (
    SELECT *, (
        SELECT sum(paid) / sum(checkouts) FROM days b
        WHERE b.checkout_date BETWEEN d.checkout_date - 14 AND d.checkout_date - 1
    ) AS usual_rate
    FROM days d
)
SELECT *,
    CASE WHEN usual_rate > 0 AND usual_rate < 1
        THEN (paid / checkouts - usual_rate) / sqrt(usual_rate * (1 - usual_rate) / checkouts) END AS z_score,
    coalesce(z_score < -3, false) AS alarm
FROM compared
"""
