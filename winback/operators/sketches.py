"""Approximate metrics from mergeable, bounded-size sketches, where exact results would need a large shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    xxhash64,
)

from winback.domain import CART, PAIR_KEY, PURCHASE, STAGES
from winback.functions.events import is_event
from winback.functions.records import make_struct
from winback.functions.times import date_of, seconds_between, week_start_of
from winback.plans.execution import materialize
from winback.plans.tiles import tiled_self_join
from winback.plans.timeline import match_event_sequence

# 2^14 registers or samples give distinct counts a standard error of about 0.8%.
SKETCH_SIZE_LOG2 = 14

_MERGE_SALT_BUCKETS = 512
_SKETCHES_PER_TILE_SIDE = 8

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Compute the exact event count and a HyperLogLog sketch of users per day and funnel stage."""
    # Hash the ids because the sketch ignores empty strings.
    user_sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_SIZE_LOG2)
    return merge_reach_sketches(
        events.filter(is_event(*STAGES))
        .groupBy(
            date_of("event_ts").alias("day"),
            col("event_type").alias("stage"),
            _merge_salt(),
        )
        .agg(count("*").alias("event_count"), user_sketch.alias("users"))
    )


def merge_reach_sketches(sketches: DataFrame) -> DataFrame:
    """Merge partial sketches into one per day and stage."""
    grouped = sketches.groupBy("day", "stage")
    return grouped.agg(
        F.sum("event_count").alias("event_count"), hll_union_agg("users").alias("users")
    )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into event counts and approximate distinct users per stage by day, week and month."""
    periods = {
        "day": col("day"),
        "week": week_start_of("day"),
        "month": trunc("day", "month"),
    }
    period_structs = array(
        *(
            make_struct(period_kind=kind, period_start=start)
            for kind, start in periods.items()
        )
    )
    approx_users = hll_sketch_estimate(hll_union_agg("users"))
    return (
        daily_sketches.select("*", inline(period_structs))
        .groupBy("period_kind", "period_start", "stage")
        .agg(
            F.sum("event_count").alias("event_count"),
            approx_users.alias("approx_users"),
        )
    )


def estimate_time_to_purchase(events: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate per-category percentiles of the seconds from a pair's first cart event to its next purchase."""
    conversions = (
        match_event_sequence(events, PAIR_KEY, [CART, PURCHASE])
        .dropna(subset=PURCHASE)
        .join(products, "product_id")
    )
    seconds_to_purchase = seconds_between(col(CART), col(PURCHASE)).cast("double")
    quantiles = percentile_approx(
        seconds_to_purchase, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return conversions.groupBy("category").agg(
        count("*").alias("pairs"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find users and products with at least ``min_share`` of all events, in one pass without a shuffle by key.

    The frequent-items sketch is sized for an error within a tenth of ``min_share``, so every qualifying key is
    reported and none below 0.8 times ``min_share``.
    """
    tolerance = min_share / 10
    threshold = min_share - tolerance
    k = math.ceil(1 / (threshold - tolerance))
    max_items_tracked = math.ceil(4 / tolerance)

    def build_sketch(kind: str) -> Column:
        return expr(f"approx_top_k_accumulate({kind}_id, {max_items_tracked})").alias(
            f"{kind}s"
        )

    def estimate_top_k(kind: str) -> Column:
        top_k = expr(
            f"approx_top_k_estimate(approx_top_k_combine({kind}s, {max_items_tracked}), {k})"
        )
        return make_struct(key_kind=kind, top=top_k)

    key_kinds = ("user", "product")
    partial_sketches = events.groupBy(_merge_salt()).agg(
        count("*").alias("events"), *map(build_sketch, key_kinds)
    )
    # Spark cannot combine zero sketches; grouping by a constant makes empty input return no rows.
    merged = partial_sketches.groupBy(lit("all")).agg(
        array(*map(estimate_top_k, key_kinds)).alias("kinds"),
        F.sum("events").alias("total_events"),
    )
    key_counts = merged.select(inline("kinds"), "total_events").select(
        "key_kind", inline("top").alias("key_id", "approx_events"), "total_events"
    )
    return key_counts.filter(col("approx_events") >= col("total_events") * threshold)


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of users with cart events for each pair of categories.

    Users are first aggregated into one theta sketch per category. Only sketches are joined, one pair per result row.
    """
    carts = events.filter(is_event(CART)).groupBy(
        col("product_category").alias("category"), _merge_salt()
    )
    partial_sketches = carts.agg(
        theta_sketch_agg(xxhash64("user_id"), SKETCH_SIZE_LOG2).alias("users")
    )
    merged = partial_sketches.groupBy("category").agg(
        theta_union_agg("users", SKETCH_SIZE_LOG2).alias("users")
    )
    audiences = materialize(merged, "audiences")
    union_size = theta_sketch_estimate(
        theta_union("a.users", "b.users", SKETCH_SIZE_LOG2)
    )
    intersection_size = theta_sketch_estimate(theta_intersection("a.users", "b.users"))
    return tiled_self_join(
        audiences, [], lit(audiences.count()), "category", _SKETCHES_PER_TILE_SIDE
    ).select(
        col("a.category").alias("category_a"),
        col("b.category").alias("category_b"),
        union_size.alias("approx_either"),
        least(intersection_size, union_size).alias("approx_both"),
    )


def _merge_salt() -> Column:
    """Return a salt column to group by in the first stage of a two-stage sketch merge.

    Every input partition yields a sketch of up to a few hundred kilobytes, which is too much for one task to merge
    when there are a million partitions.
    """
    return (spark_partition_id() % _MERGE_SALT_BUCKETS).alias("lane")
