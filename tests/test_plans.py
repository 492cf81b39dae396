"""Tests for reusable query plan helpers, checked against brute-force results and under data skew."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, lit, md5, when

from tests.support import (
    LARGE_JOIN_CONF,
    NOON,
    make_event,
    get_executed_plan,
    product,
    collect_sorted,
    session_settings,
    treating_small_keys_as_hot,
    user,
)
from winback.domain import CART
from winback.operators.behaviour import with_details
from winback.operators.carts import find_co_abandoned_products
from winback.plans.execution import materialize, run_concurrently
from winback.plans.graphs import connected_components
from winback.plans.joins import skew_safe_join, top_per_key
from winback.plans.pruning import compute_covering_ranges, in_ranges
from winback.plans.ranking import find_rank_cutoff, with_global_row_number, with_new_ids
from winback.plans.services import Service, waves, with_service_responses
from winback.plans.skew import SLICE_COLUMN, HotKeys
from winback.plans.tiles import tiled_self_join
from winback.plans.timeline import as_of_join, match_event_sequence, with_next


@pytest.fixture
def crowded_events():
    """Events with low-cardinality keys, types and timestamps, so sequences span slices and ties are common."""
    random = Random(4)
    return [
        make_event(
            random.choice("abcd"),
            NOON + timedelta(minutes=10 * random.randrange(24)),
            f"u{int(random.random() ** 3 * 60)}",
        )
        for _ in range(900)
    ]


@pytest.fixture(params=["no hot keys", "hot keys"])
def hot_route(request, spark):
    """Run a test twice: with default settings, and with its more frequent keys treated as hot keys."""
    with (
        treating_small_keys_as_hot(spark)
        if request.param == "hot keys"
        else nullcontext()
    ):
        yield


@pytest.mark.parametrize("looking_ahead", [False, True])
def test_as_of_join_matches_brute_force_counts(
    hot_route, make_shop, crowded_events, looking_ahead
):
    events = make_shop(user_events=crowded_events).events
    left_df = events.select("event_id", "user_id", col("event_ts").alias("asked_at"))
    hot_keys = HotKeys.among(["user_id"], events)
    joined = as_of_join(
        left_df,
        events,
        ["user_id"],
        "asked_at",
        {"others": (F.sum, lit(1))},
        hot_keys,
        looking_ahead,
    )

    def expected_count(event):
        times = [
            row["event_ts"]
            for row in crowded_events
            if row["user_id"] == event["user_id"]
        ]
        return (
            sum(
                time > event["event_ts"] if looking_ahead else time < event["event_ts"]
                for time in times
            )
            or None
        )

    assert collect_sorted(joined, "event_id", "others") == [
        (row["event_id"], expected_count(row)) for row in crowded_events
    ]


def test_with_next_orders_by_timestamp_and_id_across_slices(
    hot_route, make_shop, crowded_events
):
    ordered = sorted(
        crowded_events,
        key=lambda row: (row["user_id"], row["event_ts"], row["event_id"]),
    )
    expected = {
        row["event_id"]: (
            next_row["event_id"]
            if next_row and next_row["user_id"] == row["user_id"]
            else None
        )
        for row, next_row in zip(ordered, [*ordered[1:], None])
    }
    events = make_shop(user_events=crowded_events).events
    result = with_next(
        events, ["user_id"], col("event_id"), HotKeys.among(["user_id"], events)
    )
    assert collect_sorted(result) == sorted(expected.items())


def test_match_event_sequence_picks_earliest_matching_event(
    hot_route, make_shop, crowded_events
):
    expected = []
    for user_id in sorted({row["user_id"] for row in crowded_events}):
        user_events, times = [
            row for row in crowded_events if row["user_id"] == user_id
        ], [datetime.min]
        for event_type in "abcd":
            candidate_times = [
                row["event_ts"]
                for row in user_events
                if row["event_type"] == event_type
                and times[-1]
                and row["event_ts"] >= times[-1]
            ]
            times.append(min(candidate_times, default=None))
        if times[1]:
            expected.append((user_id, *times[1:]))
    assert (
        collect_sorted(
            match_event_sequence(
                make_shop(user_events=crowded_events).events, ["user_id"], list("abcd")
            )
        )
        == expected
    )


def test_with_totals_adds_per_key_totals_including_null_keys(spark, hot_route):
    df = spark.range(100).withColumn("key", when(col("id") >= 40, floor(col("id") / 2)))
    result = HotKeys.among(["key"], df).with_totals(df, {"size": count("*")})
    assert collect_sorted(result, "id", "size") == [
        (row_id, 40 if row_id < 40 else 2) for row_id in range(100)
    ]


def test_hot_key_is_detected_and_split_evenly(spark):
    df = spark.range(300_000).select(
        "id", when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000).alias("key")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        non_hot_df, hot_df = HotKeys.among(["key"], df).parts(df, ["key", "id"])
    assert non_hot_df.count() == 200_000
    slice_sizes = [size for _, size in hot_df.groupBy(SLICE_COLUMN).count().collect()]
    assert sum(slice_sizes) == 100_000 and max(slice_sizes) < 25_000
    assert not HotKeys.among(["key"], non_hot_df)


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        numbered = with_global_row_number(spark.range(1000), [desc("id")], "rank")
    assert collect_sorted(numbered) == [(value, 1000 - value) for value in range(1000)]


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark):
    df = spark.range(60_000, numPartitions=8).select(
        "id", when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    )
    key_counts = df.groupBy("key").count()
    with session_settings(spark, LARGE_JOIN_CONF):
        joined = (
            skew_safe_join(df, key_counts, ["key"])
            .groupBy("key")
            .agg(F.max("id"), F.max("count"))
        )
        assert "skew=true" in get_executed_plan(joined)


def test_with_details_uses_skew_joins_for_hot_user_and_product(spark, make_shop):
    shop = make_shop(
        users=[user(str(n)) for n in range(100)],
        products=[product(str(n)) for n in range(100)],
    )
    row_id = col("id")
    df = spark.range(60_000, numPartitions=8).select(
        when(row_id % 3 == 0, 0)
        .otherwise(row_id % 100)
        .cast("string")
        .alias("user_id"),
        when(row_id % 3 == 1, 0)
        .otherwise(row_id % 97)
        .cast("string")
        .alias("product_id"),
        md5(row_id.cast("string")).alias("message_text"),
    )
    with session_settings(spark, LARGE_JOIN_CONF):
        assert (
            get_executed_plan(
                with_details(df, shop.users, shop.products, "left")
            ).count("skew=true")
            == 2
        )


def test_skew_safe_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_safe_join(
            spark.range(3), spark.range(3).select(col("id").cast("int")), ["id"]
        )


def test_top_per_key_limits_rows_before_shuffle(spark):
    top = top_per_key(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 2
    )
    assert collect_sorted(top, "id") == [(0,), (1,), (2,), (3,)]
    assert "Partial" in get_executed_plan(top).partition("Exchange")[2]


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(100_000).toDF("name")
    ids = dict(with_new_ids(df, ["name"], 76, "id", block=3).collect())
    assert (
        len(
            {
                block_start + offset
                for block_start in ids.values()
                for offset in range(3)
            }
        )
        == 300_000
    )
    assert min(ids.values()) > 76
    assert (
        dict(with_new_ids(df.repartition(5), ["name"], 76, "id", block=3).collect())
        == ids
    )


@pytest.mark.parametrize("wanted", [1, 2, 500, 1002])
def test_rank_cutoff_is_exact_for_dense_and_extreme_values(spark, wanted):
    values = [-(2**63), *range(1000), 2**63 - 1]
    cutoff = find_rank_cutoff(
        materialize(spark.createDataFrame(values, "bigint"), "test"),
        col("value"),
        lambda _: wanted,
    )
    assert sum(value <= cutoff for value in values) == wanted


def test_tiled_self_join_returns_each_pair_once(spark):
    members = spark.range(60).withColumn("group", col("id") < 50)
    pairs = tiled_self_join(
        members, ["group"], when(col("group"), 50).otherwise(10), "id", tile_side=7
    )
    assert collect_sorted(pairs, "a.id", "b.id") == [
        *combinations(range(50), 2),
        *combinations(range(50, 60), 2),
    ]


def test_large_basket_is_not_exploded_into_pairs(make_shop):
    def make_cart_events(user_id, product_numbers):
        return [
            make_event(CART, user_id=user_id, product_id=f"p{number:06d}")
            for number in product_numbers
        ]

    events = (
        make_cart_events("robot", range(100_000))
        + make_cart_events("crawler", range(99_997, 150_000))
        + make_cart_events("person", [1, 2, 120_000])
    )
    co_abandoned_pairs = collect_sorted(
        find_co_abandoned_products(make_shop(user_events=events).events),
        "product_a",
        "product_b",
        "baskets",
    )
    assert co_abandoned_pairs == [
        (f"p{a:06d}", f"p{b:06d}", 2)
        for a, b in [(1, 2), *combinations(range(99_997, 100_000), 2)]
    ]


def test_connected_components_handles_long_chains_and_large_star(spark):
    shuffled = Random(2).sample(range(2000), 2000)
    chains = [
        *zip(shuffled, shuffled[1:]),
        *((node, node + 1) for node in range(3000, 3300)),
    ]
    star = [(node, 9999) for node in range(5000, 9999)]
    edges = spark.createDataFrame(
        [*chains, *star, (4000, 4000), (3001, 3000)], "node int, other int"
    )
    components = [range(2000), range(3000, 3301), range(5000, 10_000)]
    assert collect_sorted(connected_components(edges)) == [
        (node, nodes[0]) for nodes in components for node in nodes[1:]
    ]


def test_covering_ranges_include_all_values_and_skip_large_gaps(make_shop):
    times = [NOON + timedelta(days=day) for day in (-900, *range(40))]
    events = make_shop(user_events=[make_event(CART, time) for time in times]).events
    ranges = compute_covering_ranges(events, "event_ts")
    assert len(ranges) <= 16 and ranges[0] == (times[0], times[0])
    filtered = events.filter(in_ranges("event_ts", ranges))
    assert filtered.count() == len(times)
    assert "PushedFilters: [Or(" in get_executed_plan(filtered)


def test_service_errors_are_captured_per_row(spark):
    def fail_to_connect():
        raise ConnectionError

    df = spark.range(3)
    division_service = Service(lambda: lambda id: str(6 // id), tasks=2)
    responses = with_service_responses(df, division_service, ["id"]).select(
        "id", "answer", col("error").isNotNull()
    )
    assert collect_sorted(responses) == [
        (0, None, True),
        (1, "6", False),
        (2, "3", False),
    ]
    assert (
        collect_sorted(
            with_service_responses(df, Service(fail_to_connect, tasks=2), ["id"]),
            "error",
        )
        == [("ConnectionError",)] * 3
    )


def test_failed_connection_is_retried(spark, tmp_path):
    def connect():
        if not (tmp_path / "tried").exists():
            (tmp_path / "tried").touch()
            raise ConnectionError
        return lambda id: "sent"

    assert (
        collect_sorted(
            with_service_responses(spark.range(2), Service(connect, tasks=1), ["id"]),
            "answer",
        )
        == [("sent",)] * 2
    )


def test_waves_limits_batch_size_and_preserves_all_rows(spark):
    batches = [
        collect_sorted(batch)
        for batch in waves(
            spark.range(1000), Service(print, tasks=2, rows_per_task=100), ["id"]
        )
    ]
    assert len(batches) == 5 and max(map(len, batches)) < 250
    assert sorted(sum(batches, [])) == collect_sorted(spark.range(1000))


def test_run_concurrently_raises_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(5).count())
        )
    assert completed == [5]
