"""Headline shop KPIs. Arithmetic uses exact decimals with half-even rounding; division by zero returns 0."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    desc,
    floor,
    inline,
    least,
    lit,
    when,
)

from winback.domain import PURCHASE
from winback.functions.events import is_event, revenue
from winback.functions.numbers import (
    format_fixed_point,
    ratio,
    rounded_percent,
    rounded_ratio,
)
from winback.functions.records import make_struct
from winback.operators.campaigns import CHANNEL_TOTALS
from winback.plans.joins import cross_join_aggregates
from winback.plans.ranking import with_global_row_number
from winback.settings import DEFAULTS, Settings

# Fraction of the revenue at risk that campaigns are expected to recover.
RECOVERY_RATES = {"recovery_low": Decimal("0.3"), "recovery_high": Decimal("0.5")}

# Health score weights and status thresholds.
RETENTION_WEIGHT = Decimal("0.6")
ACHIEVEMENT_WEIGHT = Decimal("0.4")
EXCELLENT_THRESHOLD = 90
GOOD_THRESHOLD = 75

# Dashboard KPI columns, in display order.
DASHBOARD_AMOUNTS = [
    "revenue",
    "revenue_target",
    "revenue_achievement",
    "revenue_gap",
    "revenue_at_risk",
    "recovery_low",
    "recovery_high",
    "cvr",
    "retention_rate",
    "abandonment_rate",
    "roas",
]
DASHBOARD_COUNTS = [
    "total_users",
    "purchasers",
    "abandoners",
    "total_conversions",
    "total_offers_sent",
]

# KPI report lines in display order: (label, column name, decimal places).
REPORT_LINES = [
    ("Revenue", "revenue", 2),
    ("CVR (%)", "cvr", 2),
    ("Abandonment Rate (%)", "abandonment_rate", 2),
    ("ROAS", "roas", 2),
    ("Total Users", "total_users", 0),
    ("Purchasers", "purchasers", 0),
    ("Cart Abandoners", "abandoners", 0),
    ("Notification Cost", "notification_cost", 4),
    ("Emails Sent", "emails_sent", 0),
    ("SMS Sent", "sms_sent", 0),
    ("WhatsApp Sent", "whatsapp_sent", 0),
]


def with_shopper_kpis(
    shopper_totals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the KPIs that depend only on events to the shopper totals row."""
    total_revenue = col("revenue")
    abandoners = col("abandoners")
    target = lit(settings.revenue_target)
    kpi_columns = {
        "revenue_target": target,
        "revenue_achievement": rounded_percent(total_revenue, target),
        "revenue_gap": bround(total_revenue - target, 2),
        "revenue_at_risk": rounded_ratio(
            abandoners * col("cart_value"), col("cart_events")
        ),
        "cvr": rounded_percent(col("purchasers"), col("total_users")),
        "abandonment_rate": rounded_percent(abandoners, col("carters")),
    }
    recovery = {
        name: bround(col("revenue_at_risk") * rate, 2)
        for name, rate in RECOVERY_RATES.items()
    }
    retention = {"retention_rate": 100 - col("abandonment_rate")}
    return shopper_totals.withColumns(kpi_columns).withColumns(recovery | retention)


def compute_all_kpis(
    shopper_totals: DataFrame, campaign_totals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with shopper totals, campaign totals and every KPI, for the reports to select and format."""
    cost = sum(
        col(name) * settings.channel_costs[channel]
        for channel, name in CHANNEL_TOTALS.items()
    )
    totals = cross_join_aggregates(shopper_totals, campaign_totals).withColumn(
        "notification_cost", cost
    )
    roas = rounded_ratio(col("revenue"), col("notification_cost"))
    return with_shopper_kpis(totals, settings).withColumn("roas", roas)


def dashboard_kpis() -> list[Column]:
    """Return the twenty dashboard columns to select from the output of :func:`compute_all_kpis`."""
    return [
        *(col(name).cast("double").alias(name) for name in DASHBOARD_AMOUNTS),
        *map(col, DASHBOARD_COUNTS),
        bround("notification_cost", 4).cast("double").alias("notification_cost"),
        *map(col, CHANNEL_TOTALS.values()),
    ]


def build_kpi_report(kpis: DataFrame) -> DataFrame:
    """Return eleven numbered rows, each with a KPI label and its formatted value."""
    lines = [
        make_struct(
            kpi_no=number, kpi=label, value=format_fixed_point(col(name), decimals)
        )
        for number, (label, name, decimals) in enumerate(REPORT_LINES, start=1)
    ]
    return kpis.select(inline(array(*lines)))


def compute_health_score(
    shopper_totals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the weighted health score and its status from retention and revenue achievement (capped at 100%)."""
    retention = col("retention_rate")
    achievement = col("revenue_achievement")
    score = col("health_score")
    weighted_score = (
        retention * RETENTION_WEIGHT + least(achievement, lit(100)) * ACHIEVEMENT_WEIGHT
    )
    scored = with_shopper_kpis(shopper_totals, settings).select(
        retention.cast("double"),
        achievement.cast("double"),
        floor(weighted_score + Decimal("0.5")).cast("int").alias("health_score"),
    )
    status = when(score >= EXCELLENT_THRESHOLD, "Excellent Health").when(
        score >= GOOD_THRESHOLD, "Good Health"
    )
    return scored.withColumn("health_status", status.otherwise("Risk Detected"))


def compute_category_revenue(events: DataFrame) -> DataFrame:
    """Compute each category's revenue, ``share`` of the total and rank (``place``), breaking ties by name.

    Categories are free text with unbounded cardinality, so they are ranked in parallel.
    """
    purchases = events.filter(is_event(PURCHASE)).groupBy(
        col("product_category").alias("category")
    )
    categories = with_global_row_number(
        purchases.agg(revenue()), [desc("revenue"), "category"], "place"
    )
    share = ratio(col("revenue"), categories.agg(F.sum("revenue")).scalar())
    return categories.select(
        "category", "revenue", share.alias("share"), col("place").cast("int")
    )
