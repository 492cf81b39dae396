"""Time series metrics: rolling KPIs, cohort retention and checkout anomalies.

Unpartitioned windows in this module run over daily aggregates, so their size is bounded by the number of dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from winback.domain import CHECKOUT, PURCHASE
from winback.functions.events import is_event, when_event
from winback.functions.intent import has_bought
from winback.functions.numbers import money_sum, ratio
from winback.functions.times import date_of, week_start_of
from winback.operators.behaviour import aggregate_activity, merge_activity
from winback.operators.funnel import user_count_aggregates


def compute_rolling_kpis(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute exact headline KPIs over the trailing ``window_days`` for every date from the first event to the last."""
    day, kpi_date = col("day"), col("kpi_date")
    # Each user has at most one row per day. Repartition by user first to avoid shuffling the exploded rows.
    user_days = aggregate_activity(
        events, "user_id", date_of("event_ts").alias("day")
    ).repartition("user_id")
    exploded = user_days.withColumn(
        "kpi_date", explode(array(*(date_add(day, n) for n in range(window_days))))
    )
    totals = (
        merge_activity(exploded, "user_id", "kpi_date")
        .groupBy(kpi_date)
        .agg(*user_count_aggregates())
    )

    date_window = Window.orderBy(kpi_date)
    last_event_date = date_sub(
        F.max(kpi_date).over(Window.partitionBy()), window_days - 1
    )
    date_range = sequence(
        kpi_date, coalesce(date_sub(lead(kpi_date).over(date_window), 1), kpi_date)
    )
    spans = totals.withColumns({"span": date_range, "last_day": last_event_date})
    date_spine = spans.withColumn("day", explode("span")).filter(day <= col("last_day"))
    metrics = ["total_users", "purchasers", "carters", "abandoners", "revenue"]
    filled = date_spine.select(
        day.alias("kpi_date"),
        *(
            when(day == kpi_date, col(name)).otherwise(0).alias(name)
            for name in metrics
        ),
    )
    return filled.withColumns(
        {
            "cvr": ratio(100 * col("purchasers"), col("total_users")),
            "abandonment_rate": ratio(100 * col("abandoners"), col("carters")),
        }
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention, buyers and revenue for cohorts defined by each user's first active week."""
    user_weeks = aggregate_activity(
        events, "user_id", week_start_of("event_ts").alias("week")
    )
    cohort_activity = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(
            count("*").alias("active_users"),
            count_if(has_bought()).alias("buyers"),
            money_sum("revenue").alias("revenue"),
        )
    )
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    cohort_metrics = cohort_activity.select(
        "cohort_week",
        "week_no",
        cohort_users.alias("cohort_users"),
        "active_users",
        "buyers",
        "revenue",
    )
    return cohort_metrics.withColumn(
        "retention", col("active_users") / col("cohort_users")
    )


def detect_checkout_anomalies(
    events: DataFrame, baseline_days: int = 14, z_threshold: float = -3.0
) -> DataFrame:
    """Flag days whose checkout completion rate has a z-score below ``z_threshold`` against the preceding days."""
    started_at = F.min(when_event(CHECKOUT, "event_ts"))
    checkouts = col("checkouts")
    baseline = col("usual_rate")
    sessions = (
        events.filter(is_event(CHECKOUT, PURCHASE))
        .groupBy("user_id", "session_id")
        .agg(
            date_of(started_at).alias("checkout_date"),
            (F.max(when_event(PURCHASE, "event_ts")) >= started_at).alias("paid"),
        )
        .dropna(subset="checkout_date")
    )
    daily = sessions.groupBy("checkout_date").agg(
        count("*").alias("checkouts"), count_if("paid").alias("paid")
    )
    baseline_window = Window.orderBy(unix_date("checkout_date")).rangeBetween(
        -baseline_days, -1
    )
    return (
        daily.withColumn(
            "usual_rate",
            F.sum("paid").over(baseline_window)
            / F.sum(checkouts).over(baseline_window),
        )
        .withColumn(
            "z_score",
            try_divide(
                col("paid") / checkouts - baseline,
                sqrt(baseline * (1 - baseline) / checkouts),
            ),
        )
        .withColumn("alarm", coalesce(col("z_score") < z_threshold, lit(False)))
    )
