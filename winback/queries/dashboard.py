"""KPIs, the dashboard and the executive briefing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from winback.jobs.reports import publish_dashboard, write_kpi_summary
from winback.operators import briefing, dashboard, kpis
from winback.operators.campaigns import aggregate_campaign_totals
from winback.plans.execution import materialize
from winback.plans.joins import union_by_name
from winback.queries.common import (
    ABANDONERS_SQL,
    NEXT_RUN_AT,
    REVENUE_SQL,
    STAGE_USERS_SQL,
    half_even_sql,
    resolve_report_folder,
    get_shopper_totals,
)
from winback.settings import DEFAULTS, Settings
from winback.sources.schemas import MODEL_REPLIES
from winback.sources.store import open_shop

# Metrics are scaled integers: amounts and percentages in hundredths, notification cost in thousandths.
KPI_METRICS_SQL = f"""
WITH shoppers AS (
    SELECT count(DISTINCT user_id) AS total_users, {STAGE_USERS_SQL}, {ABANDONERS_SQL}, {REVENUE_SQL},
        count(*) FILTER (event_type = 'add_to_cart') AS carts,
        coalesce(sum(product_price * 100) FILTER (event_type = 'add_to_cart'), 0)::HUGEINT AS cart_cents
    FROM user_events
), campaigns AS (
    SELECT count(*) AS total_offers_sent, count(*) FILTER (converted) AS total_conversions,
        count(*) FILTER (channel = 'email') AS emails_sent, count(*) FILTER (channel = 'sms') AS sms_sent,
        count(*) FILTER (channel = 'whatsapp') AS whatsapp_sent,
        emails_sent + 10 * sms_sent + 20 * whatsapp_sent AS cost
    FROM sent_offers
), rates AS (
    SELECT *, (revenue * 100)::BIGINT AS earned, earned - 5000000 AS gap,
        {half_even_sql("revenue * 100", "500")} AS achievement,
        {half_even_sql("abandoners * cart_cents", "carts")} AS at_risk,
        {half_even_sql("10000 * purchasers", "total_users")} AS converting,
        {half_even_sql("10000 * abandoners", "carters")} AS abandoning,
        {half_even_sql("revenue * 100000", "cost")} AS payback
    FROM shoppers POSITIONAL JOIN campaigns
)
SELECT *, {half_even_sql("3 * at_risk", "10")} AS low, {half_even_sql("at_risk", "2")} AS high FROM rates
"""


def dashboard_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 20 dashboard KPIs as a single row."""
    return _load_kpis(spark, data_dir, settings).select(*kpis.dashboard_kpis())


DASHBOARD_KPIS_SQL = f"""
SELECT earned / 100 AS revenue, 50000::DOUBLE AS revenue_target, achievement / 100 AS revenue_achievement,
    gap / 100 AS revenue_gap, at_risk / 100 AS revenue_at_risk, low / 100 AS recovery_low, high / 100 AS recovery_high,
    converting / 100 AS cvr, (10000 - abandoning) / 100 AS retention_rate, abandoning / 100 AS abandonment_rate,
    payback / 100 AS roas, total_users, purchasers, abandoners, total_conversions, total_offers_sent,
    cost / 1000 AS notification_cost, emails_sent, sms_sent, whatsapp_sent
FROM ({KPI_METRICS_SQL})
"""


def kpi_summary(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return the ``kpi_summary`` report: 11 headline KPIs with labels and formatted values."""
    summary_df = materialize(
        kpis.build_kpi_report(_load_kpis(spark, data_dir, settings)), "kpis"
    )
    write_kpi_summary(resolve_report_folder(spark, report_dir), summary_df)
    return summary_df


KPI_SUMMARY_SQL = f"""
SELECT unnest(range(1, 12))::INT AS kpi_no,
    unnest(['Revenue', 'CVR (%)', 'Abandonment Rate (%)', 'ROAS', 'Total Users', 'Purchasers', 'Cart Abandoners',
            'Notification Cost', 'Emails Sent', 'SMS Sent', 'WhatsApp Sent']) AS kpi,
    unnest([printf('%.2f', earned / 100), printf('%.2f', converting / 100), printf('%.2f', abandoning / 100),
            printf('%.2f', payback / 100), total_users::TEXT, purchasers::TEXT, abandoners::TEXT,
            printf('%.4f', cost / 1000), emails_sent::TEXT, sms_sent::TEXT, whatsapp_sent::TEXT]) AS value
FROM ({KPI_METRICS_SQL})
"""


def health_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the business health score and status from retention rate and revenue target achievement."""
    return kpis.compute_health_score(
        get_shopper_totals(open_shop(spark, data_dir)), settings
    )


HEALTH_SCORE_SQL = f"""
SELECT (10000 - abandoning) / 100 AS retention_rate, achievement / 100 AS revenue_achievement,
    floor((6 * (10000 - abandoning) + 4 * least(achievement, 10000) + 500) / 1000)::INT AS health_score,
    CASE WHEN health_score >= 90 THEN 'Excellent Health' WHEN health_score < 75 THEN 'Risk Detected'
        ELSE 'Good Health' END AS health_status
FROM ({KPI_METRICS_SQL})
"""


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase revenue, share of total revenue and rank for each category."""
    return kpis.compute_category_revenue(open_shop(spark, data_dir).events)


REVENUE_BY_CATEGORY_SQL = f"""
SELECT *, coalesce(revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE, 0) AS share,
    row_number() OVER (ORDER BY revenue DESC, category)::INT AS place
FROM (SELECT product_category AS category, {REVENUE_SQL} FROM user_events WHERE event_type = 'purchase' GROUP BY ALL)
"""


def executive_briefing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the four templated insight cards used as a fallback when no LLM response is available."""
    return briefing.build_template_briefing(_load_kpis(spark, data_dir, settings))


def _format_integer_sql(hundredths_expr: str) -> str:
    return f"format('{{:,}}', {half_even_sql(hundredths_expr, '100')})"


EXECUTIVE_BRIEFING_SQL = f"""
SELECT unnest([1, 2, 3, 4]) AS priority, unnest(['$', 'funnel', 'target', 'chart']) AS icon,
    unnest(['Revenue Performance', 'Funnel Bottleneck Analysis', 'Offer Conversion Effectiveness',
            'Recovery Opportunity']) AS title,
    unnest(['HIGH IMPACT', 'HIGH IMPACT', 'MEDIUM IMPACT', 'MEDIUM IMPACT']) AS impact,
    unnest(['90%', '85%', '80%', '75%']) AS confidence,
    unnest([
        'Revenue of $' || {_format_integer_sql("earned")} || ' is $' || {_format_integer_sql("abs(gap)")}
            || if(gap >= 0, ' above', ' below') || ' the $50,000 target (' || achievement / 100 || '% achievement).',
        'Cart abandonment rate is ' || abandoning / 100 || '%. ' || abandoners
            || ' users added items to cart but did not purchase, representing $' || {_format_integer_sql("at_risk")}
            || ' in at-risk revenue.',
        total_offers_sent || ' offers sent across 3 channels resulted in ' || total_conversions
            || ' conversions. ROAS stands at ' || {_format_integer_sql("payback")} || 'x, indicating strong notification ROI.',
        'Estimated recovery potential of $' || {_format_integer_sql("low")} || ' to $' || {_format_integer_sql("high")}
            || ' from at-risk revenue through targeted retention campaigns.'
    ]) AS description,
    unnest([{", ".join(f"$${card['action']}$$" for card in briefing.CARD_TEMPLATES)}]) AS action
FROM ({KPI_METRICS_SQL})
"""


def briefing_prompt(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the LLM prompts for the executive briefing from the KPIs and dashboard panels."""
    shop = open_shop(spark, data_dir)
    overview_df = dashboard.build_overview(
        shop.events, shop.products, shop.offers, settings
    )
    return briefing.with_briefing_prompts(overview_df).select(
        "system_prompt", "user_prompt"
    )


def briefing_reply_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse recorded LLM briefings into insight cards, flagging replies that need the template fallback."""
    return briefing.parse_recorded_cards(open_shop(spark, data_dir).read(MODEL_REPLIES))


def dashboard_document(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    generated_at: datetime = NEXT_RUN_AT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the dashboard JSON, read it back, and return each ``section`` with its ``content`` as JSON.

    The ``revenue_by_category`` section has one row per category, ranked by ``place``; other sections have one row each.
    """
    shop = open_shop(spark, data_dir)
    output_dir = resolve_report_folder(spark, report_dir)
    document_df, categories_df = publish_dashboard(
        shop, output_dir, generated_at, settings
    )
    section_cols = [
        to_json(name).alias(name) for name in document_df.drop("generated_at").columns
    ]
    content_col = to_json(struct("category", "revenue")).alias("content")
    revenue_section_df = categories_df.select(
        lit("revenue_by_category").alias("section"), "place", content_col
    )
    return union_by_name(
        [
            revenue_section_df,
            document_df.select(*section_cols).unpivot([], None, "section", "content"),
        ]
    )


def _load_kpis(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    shop = open_shop(spark, data_dir)
    return kpis.compute_all_kpis(
        get_shopper_totals(shop), aggregate_campaign_totals(shop.offers), settings
    )
