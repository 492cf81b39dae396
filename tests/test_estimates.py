"""Compare sketch and sampling results with exact values, on inputs large enough to force approximation."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from tests.support import NOON, offer, collect_sorted, sql_rows
from winback.domain import CART
from winback.functions.times import DAY, timestamp_lit
from winback.jobs.summaries import update_daily_reach
from winback.operators import sketches
from winback.operators.campaigns import sample_pending_offers
from winback.queries import estimates, offers
from winback.queries.carts import CART_WAITS_SQL
from winback.sources.store import Store
from winback.sources.tables import TableFolder

SHOPS = ["sample", "large", "awkward", "empty"]


def is_within_tolerance(estimate, exact, scale):
    return abs(estimate - exact) <= max(3, 0.05 * scale)


@pytest.mark.parametrize("shop", SHOPS)
def test_approx_reach_is_within_tolerance(spark, folders, shop):
    exact = sql_rows(
        folders[shop],
        """SELECT kind, date_trunc(kind, event_ts)::DATE, event_type, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS kind FROM user_events)
        WHERE event_type IN ('product_view', 'add_to_cart', 'checkout_started', 'purchase')
        GROUP BY ALL ORDER BY ALL""",
    )
    estimated = collect_sorted(estimates.approx_funnel_reach(spark, folders[shop]))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert all(
        is_within_tolerance(actual[4], expected[4], expected[4])
        for actual, expected in zip(estimated, exact)
    )


def test_reach_merges_high_cardinality_sketches_across_batches(spark, tmp_path):
    row_id = col("id")
    events = spark.range(600_000).select(
        row_id.alias("event_id"),
        (row_id % 250_000).cast("string").alias("user_id"),
        lit(CART).alias("event_type"),
        (timestamp_lit(NOON) + lit(DAY) * floor(row_id / 200_000)).alias("event_ts"),
    )
    daily_reach = update_daily_reach(Store(spark, tmp_path), events, batches=2)
    assert max(len(row.users) for row in daily_reach.collect()) < 20_000
    for row in sketches.estimate_reach_by_period(daily_reach).collect():
        event_count, user_count = (
            (200_000, 200_000) if row.period_kind == "day" else (600_000, 250_000)
        )
        assert row.event_count == event_count and is_within_tolerance(
            row.approx_users, user_count, user_count
        )


@pytest.mark.parametrize("shop", SHOPS)
def test_time_to_purchase_quantiles_are_within_rank_error(spark, folders, shop):
    durations = dict(
        sql_rows(
            folders[shop],
            f"""SELECT category, list((epoch_us(bought_at) - epoch_us(carted_at)) / 1e6)
            FROM ({CART_WAITS_SQL}) JOIN products USING (product_id) WHERE bought_at IS NOT NULL GROUP BY ALL""",
        )
    )
    rows = estimates.approx_time_to_purchase(spark, folders[shop]).collect()
    assert {row.category: row.pairs for row in rows} == {
        category: len(values) for category, values in durations.items()
    }
    for row in rows:
        for name, quantile in sketches.QUANTILES.items():
            values = durations[row.category]
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values)
                <= (quantile + 0.005) * row.pairs
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (quantile - 0.005) * row.pairs
            )


def check_heavy_hitters(rows, exact_counts):
    total = sum(exact_counts.values()) // 2
    rows_by_key = {(row.key_kind, row.key_id): row for row in rows}
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= set(rows_by_key)
    for key, row in rows_by_key.items():
        assert (
            exact_counts[key] >= 0.004 * total
            and abs(row.approx_events - exact_counts[key]) <= 0.001 * total
        )
        assert row.total_events == total


@pytest.mark.parametrize("shop", SHOPS)
def test_heavy_hitters(spark, folders, shop):
    keys = sql_rows(
        folders[shop],
        "SELECT unnest(['user', 'product']), unnest([user_id, product_id]) FROM user_events",
    )
    check_heavy_hitters(
        estimates.approx_heavy_hitters(spark, folders[shop]).collect(), Counter(keys)
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    user_id = (
        when(bucket < 3333, "guest")
        .when(bucket < 3383, "just in")
        .when(bucket < 3422, "just out")
        .otherwise(F.hex("id"))
    )
    events = spark.range(300_000).select(
        user_id.alias("user_id"), F.hex(col("id") % 200).alias("product_id")
    )
    exact_counts = Counter(
        key for row in events.collect() for key in zip(["user", "product"], row)
    )
    check_heavy_hitters(sketches.find_heavy_hitters(events).collect(), exact_counts)


def check_overlaps(rows, audiences):
    assert [row[:2] for row in rows] == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for a, b, approx_union, approx_intersection in rows:
        exact_union = len(audiences[a] | audiences[b])
        assert (
            0 <= approx_intersection <= approx_union
            and is_within_tolerance(approx_union, exact_union, exact_union)
            and is_within_tolerance(
                approx_intersection, len(audiences[a] & audiences[b]), exact_union
            )
        )


@pytest.mark.parametrize("shop", SHOPS)
def test_audience_overlap(spark, folders, shop):
    sql = "SELECT product_category, list(user_id) FROM user_events WHERE event_type = 'add_to_cart' GROUP BY ALL"
    audiences = {
        category: set(users) for category, users in sql_rows(folders[shop], sql)
    }
    check_overlaps(
        collect_sorted(estimates.approx_audience_overlap(spark, folders[shop])),
        audiences,
    )


def test_overlap_of_large_audiences(spark):
    id_ranges = {"a": (0, 200_000), "b": (150_000, 300_000), "c": (299_990, 300_020)}
    ranges_df = spark.createDataFrame(
        [(name, *bounds) for name, bounds in id_ranges.items()],
        "product_category string, first int, end int",
    )
    events = ranges_df.selectExpr(
        "product_category",
        f"'{CART}' AS event_type",
        "explode(sequence(first, end - 1)) AS user_id",
    )
    check_overlaps(
        collect_sorted(sketches.estimate_audience_overlap(events)),
        {name: set(range(*bounds)) for name, bounds in id_ranges.items()},
    )


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark, sample_data):
    folder = sample_data / "sf0.01"
    pending = set(
        sql_rows(
            folder,
            "SELECT offer_id, user_id, product_id, channel FROM sent_offers WHERE NOT converted",
        )
    )
    sample = collect_sorted(offers.pending_offer_sample(spark, str(folder)))
    assert (
        len(set(sample)) == len(sample) == 3 * len(pending) // 10
        and set(sample) <= pending
    )

    sample_counts = Counter(channel for *_, channel in sample)
    for channel, size in Counter(channel for *_, channel in pending).items():
        assert abs(sample_counts[channel] / size - 0.3) <= 2.5 / math.sqrt(size)

    repartitioned = TableFolder(spark, folder).offers.repartition(7)
    assert collect_sorted(sample_pending_offers(repartitioned)) == sample
    assert collect_sorted(sample_pending_offers(repartitioned, seed=1)) != sample


@pytest.mark.parametrize(("pending", "drawn"), [(0, 0), (1, 1), (6, 1), (10, 3)])
def test_sample_size_for_small_inputs(make_shop, pending, drawn):
    shop = make_shop(
        sent_offers=[offer(-1, converted=True), *map(offer, range(pending))]
    )
    assert sample_pending_offers(shop.offers, Fraction(3, 10)).count() == drawn
