"""Purchase funnel metrics: users per stage and drop-off between stages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    inline,
    lit,
    try_divide,
    when,
)

from winback.domain import PAIR_KEY, STAGE_COUNTS, STAGE_LABELS, STAGE_USERS, STAGES
from winback.functions.intent import has_abandoned, user_intent_tier
from winback.functions.numbers import money_sum, format_plain_decimal, rounded_percent
from winback.functions.records import make_struct
from winback.functions.text import render_template, map_lookup
from winback.functions.times import seconds_between, week_start_of
from winback.operators.behaviour import COUNT_COLUMNS, aggregate_activity
from winback.operators.segments import count_by_tier
from winback.plans.timeline import match_event_sequence
from winback.settings import DEFAULTS, Settings

# Dashboard labels for a stage's trend relative to the previous stage.
BASELINE = "Baseline"
GAIN = "Reactivation Conversion"
LOSS = "Drop-off"


def user_count_aggregates() -> list[Column]:
    """Return aggregate expressions for total users, users per stage, abandoners and revenue.

    They expect one activity row per user, so all distinct counts come from a single shuffle.
    """
    return [
        count("*").alias("total_users"),
        *(
            count_if(col(STAGE_COUNTS[stage]) > 0).alias(name)
            for stage, name in STAGE_USERS.items()
        ),
        count_if(has_abandoned()).alias("abandoners"),
        money_sum("revenue").alias("revenue"),
    ]


def aggregate_shopper_totals(
    user_activity: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate per-user activity into the single row used for the funnel and all event KPIs."""
    return user_activity.agg(
        *user_count_aggregates(),
        money_sum("cart_value").alias("cart_value"),
        coalesce(F.sum("cart_count"), lit(0)).alias("cart_events"),
        count_by_tier(user_intent_tier(settings)).alias("segments"),
    )


def funnel_steps(count_column_by_stage: Mapping[str, str] = STAGE_USERS) -> Column:
    """Build an array with one struct per stage, holding the counts of that stage and the adjacent stages."""
    stage_names = [*count_column_by_stage, None]
    counts = [None, *map(col, count_column_by_stage.values()), None]
    steps = [
        make_struct(
            stage_no=stage_no,
            stage=stage,
            users=counts[stage_no],
            previous_users=counts[stage_no - 1],
            next_stage=stage_names[stage_no],
            next_users=counts[stage_no + 1],
        )
        for stage_no, stage in enumerate(count_column_by_stage, start=1)
    ]
    return array(*steps)


def dropoff_pct(users: Column, next_users: Column) -> Column:
    """Return the drop-off percentage: negative for a gain, 0 for an empty stage, null if there is no next stage."""
    return when(
        next_users.isNotNull(), rounded_percent(users - next_users, users)
    ).cast("double")


def compute_funnel_stages(totals: DataFrame) -> DataFrame:
    """Compute distinct users, drop-off and labels for the four stages. Stages are counted independently."""
    users = col("users")
    is_gain = dropoff_pct(col("previous_users"), users) < 0
    return totals.select(inline(funnel_steps())).select(
        "stage_no",
        "stage",
        map_lookup(col("stage"), STAGE_LABELS).alias("stage_label"),
        users,
        dropoff_pct(users, col("next_users")).alias("dropoff_to_next_pct"),
        when(col("stage_no") == 1, BASELINE)
        .when(is_gain, GAIN)
        .otherwise(LOSS)
        .alias("trend"),
    )


def compute_funnel_dropoffs(totals: DataFrame) -> DataFrame:
    """Compute the drop-off and dashboard caption for each of the three stage transitions."""
    transitions = totals.select(inline(funnel_steps())).filter(
        col("next_stage").isNotNull()
    )
    transitions = transitions.select(
        col("stage").alias("from_stage"),
        col("next_stage").alias("to_stage"),
        col("users").alias("from_users"),
        col("next_users").alias("to_users"),
        dropoff_pct(col("users"), col("next_users")).alias("dropoff_pct"),
    )
    template_args = {"pct": format_plain_decimal(F.abs("dropoff_pct"))}
    caption = when(
        col("dropoff_pct") < 0, render_template(GAIN + ": +{pct}%", template_args)
    ).otherwise(render_template(LOSS + ": -{pct}%", template_args))
    return transitions.withColumn("caption", caption)


def compute_ordered_funnel(events: DataFrame) -> DataFrame:
    """Count the user-product pairs and users that reach each stage in order, with the mean seconds per step."""
    durations = {
        stage: seconds_between(col(previous_stage), col(stage))
        for previous_stage, stage in zip(STAGES, STAGES[1:])
    }
    per_user = (
        match_event_sequence(events, PAIR_KEY, STAGES)
        .groupBy("user_id")
        .agg(
            *(count(stage).alias(stage) for stage in STAGES),
            *(
                F.sum(duration).alias(f"{stage}_wait")
                for stage, duration in durations.items()
            ),
        )
    )

    def build_stage_row(stage_no: int, stage: str) -> Column:
        total_seconds = F.sum(f"{stage}_wait") if stage in durations else lit(None)
        return make_struct(
            stage_no=stage_no,
            stage=stage,
            pairs=coalesce(F.sum(stage), lit(0)),
            users=count_if(col(stage) > 0),
            mean_seconds=try_divide(total_seconds.cast("double"), F.sum(stage)),
        )

    rows = array(
        *(
            build_stage_row(stage_no, stage)
            for stage_no, stage in enumerate(STAGES, start=1)
        )
    )
    return per_user.agg(rows.alias("stages")).select(inline("stages"))


def compute_funnel_by_week_and_category(events: DataFrame) -> DataFrame:
    """Compute exact funnel users, abandoners and revenue per week and category, per week, per category and overall.

    Events are pre-aggregated to one row per user, week and category before being expanded into four grouping sets.
    """
    week = week_start_of("event_ts").alias("week_start")
    category = col("product_category").alias("category")
    activity = aggregate_activity(events, "user_id", week, category)
    scopes = {
        "week_category": ["week_start", "category"],
        "week": ["week_start"],
        "category": ["category"],
        "all": [],
    }
    grouped = activity.groupingSets(
        [["user_id", *keys] for keys in scopes.values()],
        "user_id",
        "week_start",
        "category",
    )
    per_user = grouped.agg(
        map_lookup(grouping_id(), dict(enumerate(scopes))).alias("scope"),
        *(F.sum(name).alias(name) for name in [*COUNT_COLUMNS, "revenue"]),
    )
    return (
        per_user.groupBy("scope", "week_start", "category")
        .agg(*user_count_aggregates())
        .drop("total_users")
    )
