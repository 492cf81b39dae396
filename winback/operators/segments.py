"""Segment users and user-product pairs into intent tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lag,
    lead,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)

from winback.domain import PAIR_KEY, STAGE_COUNTS, STAGES, TIERS
from winback.functions.events import is_event
from winback.functions.intent import pair_intent_tier, user_intent_tier
from winback.functions.records import make_struct
from winback.operators.behaviour import COUNT_COLUMNS, is_known
from winback.plans.joins import top_per_key
from winback.plans.skew import HotKeys
from winback.settings import DEFAULTS, Settings


def segment_pairs(summary: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``intent_tier`` to every row of a pair summary, including converted pairs."""
    return summary.withColumn("intent_tier", pair_intent_tier(settings))


def segment_users(user_activity: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return stage counts and ``intent_tier`` from per-user activity."""
    return user_activity.select(
        "user_id", *COUNT_COLUMNS, user_intent_tier(settings).alias("intent_tier")
    )


def count_by_tier(tier: Column) -> Column:
    """Return an aggregate expression that maps each of the four tiers to its row count."""
    return map_from_arrays(
        lit(list(TIERS)), array(*(count_if(tier == name) for name in TIERS))
    )


def compute_tier_distribution(
    pairs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each tier's member count and share among all users and among known pairs.

    Takes all pairs with their details. The rollup from pairs to users also computes the pair counts per tier. The
    share is an integer percentage, rounded half-up.
    """
    tier_columns = {tier: f"pairs_{index}" for index, tier in enumerate(TIERS)}
    per_user = pairs.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        *(
            count_if(is_known() & (pair_intent_tier(settings) == tier)).alias(name)
            for tier, name in tier_columns.items()
        ),
    )
    counts_by_grain = {
        "user": {tier: count_if(user_intent_tier(settings) == tier) for tier in TIERS},
        "pair": {tier: zeroifnull(F.sum(name)) for tier, name in tier_columns.items()},
    }
    tier_structs = [
        make_struct(
            grain=grain,
            intent_tier=tier,
            members=counts[tier],
            total=sum(counts.values()),
        )
        for grain, counts in counts_by_grain.items()
        for tier in TIERS
    ]
    tiers = per_user.agg(array(*tier_structs).alias("cohorts")).select(
        inline("cohorts")
    )
    share = expr("(200 * members + total) div (2 * greatest(total, 1))").cast("int")
    return tiers.withColumn("share_pct", share).drop("total")


def build_tier_history(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build each pair's SCD Type 2 tier history, with ``valid_from`` and ``valid_to`` (null for the current tier).

    Only a pair's first few events of each type can change its tier. For hot keys, later events are dropped
    before the shuffle, which leaves a few dozen rows per pair to process.
    """
    tier_events = events.select(
        *PAIR_KEY,
        "event_ts",
        when(is_event(*STAGES), col("event_type")).alias("event_type"),
    )
    if hot_keys := HotKeys.among(PAIR_KEY, events):
        regular_events, hot_events = hot_keys.split(tier_events)
        earliest = top_per_key(
            hot_events,
            [*PAIR_KEY, "event_type"],
            ["event_ts"],
            settings.very_high_views,
        )
        tier_events = regular_events.unionByName(earliest.drop("place"))

    window = Window.partitionBy(*PAIR_KEY).orderBy("event_ts")
    running_counts = {
        name: count_if(is_event(stage)).over(window)
        for stage, name in STAGE_COUNTS.items()
    }
    changes = (
        segment_pairs(tier_events.withColumns(running_counts), settings)
        .withColumn("before", lag("intent_tier").over(window))
        .filter("intent_tier IS DISTINCT FROM before")
    )
    return changes.select(
        *PAIR_KEY,
        col("event_ts").alias("valid_from"),
        lead("event_ts").over(window).alias("valid_to"),
        "intent_tier",
    )
