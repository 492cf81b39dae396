"""Test the ML models for holdout accuracy, data leakage, determinism, and edge-case or empty input."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, floor, lit, pmod, when, xxhash64

from tests.support import (
    LARGE_JOIN_CONF,
    make_event,
    executed_plans,
    product,
    collect_sorted,
    session_settings,
    sql_rows,
)
from winback.domain import PURCHASE, VIEW
from winback.functions.times import timestamp_lit
from winback.models import (
    churn,
    clusters,
    forecast,
    propensity,
    recommendations,
    response,
)
from winback.operators.behaviour import aggregate_user_activity
from winback.queries import predictions
from winback.sources.schemas import CUSTOMER_JOURNEYS
from winback.sources.tables import TableFolder


@pytest.fixture(scope="module")
def large(spark, folders):
    return TableFolder(spark, folders["large"])


def check_scores(rows, min_auc):
    """Check AUC and overall calibration for rows ending in (score, label), ignoring null labels."""
    scores, labels = (
        np.array(column)
        for column in list(zip(*(row for row in rows if row[-1] is not None)))[-2:]
    )
    positives = labels.sum()
    auc = (pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )
    assert auc >= min_auc
    assert 0.5 <= scores.mean() / labels.mean() <= 2


def test_purchase_propensity(spark, large):
    rows = collect_sorted(predictions.purchase_propensity_model(spark, large.path))
    check_scores(rows, 0.72)
    assert [(*row[:2], row[3]) for row in rows] == sql_rows(
        large.path,
        """SELECT user_id, product_id, bool_or(event_type = 'purchase' AND event_ts < '2025-04-01') FROM user_events
        GROUP BY ALL HAVING min(event_ts) < '2025-03-25'
            AND NOT bool_or(event_type = 'purchase' AND event_ts < '2025-03-25')
        ORDER BY ALL""",
    )
    cutoff = datetime(2025, 3, 25)
    history = large.events.where(col("event_ts") < timestamp_lit(cutoff)).repartition(5)
    assert [
        row[:3]
        for row in collect_sorted(
            propensity.predict_purchase_propensity(history, large.products, cutoff)
        )
    ] == [row[:3] for row in rows]


def test_offer_response(spark, large):
    rows = collect_sorted(predictions.offer_response_model(spark, large.path))
    check_scores(rows, 0.63)
    assert [row[::2] for row in rows] == sql_rows(
        large.path,
        "SELECT offer_id, converted FROM sent_offers WHERE sent_at >= '2025-03-01' ORDER BY ALL",
    )
    cutoff = datetime(2025, 3, 1)
    as_of = timestamp_lit(datetime(2025, 3, 10, 9, 15))
    masked_label = col("converted") & (col("sent_at") < timestamp_lit(cutoff))
    offers = large.offers.where(col("sent_at") <= as_of).withColumn(
        "converted", masked_label
    )
    as_of_scores = response.predict_response(
        offers, large.products, large.events.where(col("event_ts") < as_of), cutoff
    )
    assert set(collect_sorted(as_of_scores, "offer_id", "score")) < {
        row[:2] for row in rows
    }


def test_churn(spark, large):
    rows = collect_sorted(predictions.journey_churn_model(spark, large.path))
    check_scores(rows, 0.72)
    count_sql = "SELECT count(*) FROM (SELECT DISTINCT * FROM customer_journeys WHERE website_visit_date >= '2025-03-01')"
    assert [(len(rows),)] == sql_rows(large.path, count_sql)

    cutoff = date(2025, 3, 1)
    label_col = "customer_retention_status"
    masked = large.read(CUSTOMER_JOURNEYS).withColumn(
        label_col, when(col("website_visit_date") < cutoff, col(label_col))
    )
    assert {
        row[:3]
        for row in collect_sorted(churn.predict_churn(masked.repartition(3), cutoff))
    } == {row[:3] for row in rows}


def test_clusters(spark, large):
    rows = collect_sorted(predictions.behaviour_clusters(spark, large.path))
    points = np.log1p([row[1:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (
        collect_sorted(
            clusters.cluster_users_by_behaviour(
                aggregate_user_activity(large.events).repartition(5)
            )
        )
        == rows
    )


def test_recommendations_match_or_beat_popularity_baseline(spark, large):
    rows = collect_sorted(predictions.product_recommendations(spark, large.path))
    history = sql_rows(
        large.path,
        "SELECT user_id, product_id FROM user_events WHERE event_ts < '2025-03-18'",
    )
    holdout = set(
        sql_rows(
            large.path,
            "SELECT user_id, product_id FROM user_events WHERE event_ts >= '2025-03-18'",
        )
    )
    seen = set(history)
    popularity = Counter(product_id for _, product_id in history)
    catalogue = [
        product_id
        for (product_id,) in sql_rows(
            large.path, "SELECT product_id FROM products ORDER BY ALL"
        )
    ]
    users = sorted({user_id for user_id, _ in seen})

    assert [row[:2] for row in rows] == [
        (user_id, rank) for user_id in users for rank in range(1, 6)
    ]
    assert all(
        row[3] >= next_row[3] > 0
        for row, next_row in zip(rows, rows[1:])
        if row[0] == next_row[0]
    )
    recommended = {row[::2] for row in rows}
    assert (
        len(recommended) == len(rows)
        and not recommended & seen
        and {row[2] for row in rows} <= set(catalogue)
    )

    ranked_products = sorted(catalogue, key=lambda product_id: -popularity[product_id])
    baseline = set()
    for user_id in users:
        baseline.update(
            islice(
                (
                    (user_id, item)
                    for item in ranked_products
                    if (user_id, item) not in seen
                ),
                5,
            )
        )
    assert len(recommended & holdout) >= len(baseline & holdout)


def test_top_k_recommendations_match_exhaustive_scoring(spark, folders):
    shop = TableFolder(spark, folders["sample"])
    full_ranking = recommendations.recommend_products(
        shop.events, shop.products, count=shop.products.count()
    )
    assert collect_sorted(
        recommendations.recommend_products(shop.events, shop.products)
    ) == collect_sorted(full_ranking.where("place <= 5"))


def test_recommends_fewer_than_k_only_when_candidates_run_out(make_shop):
    seen = {"all": range(8), "most": range(6), "unlisted": [99]}
    events = [
        make_event(VIEW, user_id=user_id, product_id=f"p{n}")
        for user_id, indices in seen.items()
        for n in indices
    ]
    shop = make_shop(products=[product(f"p{n}") for n in range(8)], user_events=events)
    counts = Counter(
        row.user_id
        for row in recommendations.recommend_products(
            shop.events, shop.products
        ).collect()
    )
    assert counts == {"most": 2, "unlisted": 5}


def test_neighbours_of_high_degree_product_are_not_pruned(make_shop):
    events = [
        make_event(VIEW, user_id=f"u{n}", product_id=name)
        for n in range(100)
        for name in ("hub", f"p{n:02d}")
    ]
    events += [
        make_event(VIEW, user_id="newcomer", product_id="hub"),
        make_event(VIEW, user_id="loner", product_id="apart"),
    ]
    shop = make_shop(
        products=[product(name) for name in {row["product_id"] for row in events}],
        user_events=events,
    )
    recommended = recommendations.recommend_products(shop.events, shop.products).where(
        "user_id = 'newcomer'"
    )
    expected_score = pytest.approx(1.5 / 203 + 0.2 / 105)
    assert collect_sorted(recommended, "product_id", "score") == [
        (f"p{n:02d}", expected_score) for n in range(5)
    ]


def test_candidate_search_stops_early_when_top_k_is_final(spark, make_shop):
    # User "browser" has already viewed all of the many neighbours of "hub", and every bestseller outscores them.
    def make_views(user_id, session_id, *product_ids):
        return [
            make_event(VIEW, user_id=user_id, product_id=name, session_id=session_id)
            for name in product_ids
        ]

    events = [
        row
        for n in range(60)
        for row in make_views("browser", f"s{n}", "hub", f"p{n:02d}")
    ]
    events += [
        row for n in range(100) for row in make_views(f"u{n}", "s", f"best{n % 5}")
    ]
    shop = make_shop(
        products=[product(name) for name in {row["product_id"] for row in events}],
        user_events=events,
    )
    with session_settings(spark, LARGE_JOIN_CONF), executed_plans(spark) as plans:
        recommended = recommendations.recommend_products(
            shop.events, shop.products
        ).where("user_id = 'browser'")
    assert collect_sorted(recommended, "place", "product_id") == [
        (n + 1, f"best{n}") for n in range(5)
    ]
    assert len(set(re.findall(r"/unfinished-\w+", "".join(plans)))) == 1


def test_recommends_lower_ranked_products_when_top_candidates_are_already_seen(
    make_shop,
):
    events = [
        make_event(VIEW, product_id=f"p{n:02d}", session_id=f"s{n}") for n in range(70)
    ]
    events += [make_event(VIEW, user_id="other", product_id="a")]
    shop = make_shop(
        products=[product("a"), *(product(f"p{n:02d}") for n in range(80))],
        user_events=events,
    )
    recommended = recommendations.recommend_products(shop.events, shop.products).where(
        "user_id = 'u1'"
    )
    assert collect_sorted(recommended, "place", "product_id") == list(
        enumerate(["a", "p70", "p71", "p72", "p73"], start=1)
    )


def test_churn_learns_from_rare_categorical_value(make_shop):
    def make_journeys(segment, count, churned, day=date(2025, 2, 1)):
        base = {"customer_segment": segment, "website_visit_date": day}
        statuses = ["Churned"] * churned + ["Retained"] * (count - churned)
        return [
            dict(base, customer_id=f"{segment}{n}", customer_retention_status=s)
            for n, s in enumerate(statuses)
        ]

    journeys = [
        row for n in range(20) for row in make_journeys(f"common{n}", 50, 10)
    ] + make_journeys("rare", 40, 36)
    journeys += [
        row
        for segment in ("rare", "unseen")
        for row in make_journeys(segment, 1, 0, date(2025, 3, 1))
    ]
    scored = churn.predict_churn(
        make_shop(customer_journeys=journeys).read(CUSTOMER_JOURNEYS), date(2025, 3, 1)
    )
    scores = dict(collect_sorted(scored, "customer_id", "score"))
    assert scores["rare0"] > 0.8 and scores["unseen0"] < 0.3


def test_forecast_includes_category_without_recent_sales(make_shop):
    sales = {"old": datetime(2024, 12, 23), "new": datetime(2025, 3, 17)}
    shop = make_shop(
        user_events=[
            make_event(PURCHASE, ts, product_category=name)
            for name, ts in sales.items()
        ]
    )
    forecasts = dict(
        collect_sorted(
            forecast.forecast_revenue(shop.events, date(2025, 3, 18), days=1),
            "category",
            "forecast",
        )
    )
    assert 0 < forecasts["old"] == pytest.approx(forecasts["new"] / 8)


def test_forecast(spark, large):
    start_date = date(2025, 3, 18)
    daily_revenue = defaultdict(dict)
    revenue_sql = """SELECT product_category, event_ts::DATE, sum(product_price)
        FROM user_events WHERE event_type = 'purchase' GROUP BY ALL"""
    for category, day, revenue in sql_rows(large.path, revenue_sql):
        daily_revenue[category][(day - start_date).days] = revenue

    rows = collect_sorted(predictions.revenue_forecast(spark, large.path))
    assert [
        (category, (day - start_date).days, actual) for category, day, _, actual in rows
    ] == [
        (category, day, daily_revenue[category].get(day, 0))
        for category in sorted(daily_revenue)
        if min(daily_revenue[category]) < 0
        for day in range(14)
    ]
    recent_mean = {
        category: sum(days.get(day, 0) for day in range(-28, 0)) / 28
        for category, days in daily_revenue.items()
    }
    naive_error = sum(
        abs(float(recent_mean[category]) - float(actual))
        for category, _, _, actual in rows
    )
    assert (
        sum(abs(predicted - float(actual)) for _, _, predicted, actual in rows)
        <= 1.2 * naive_error
    )

    history = large.events.where(col("event_ts") < timestamp_lit(datetime(2025, 3, 18)))
    assert [
        row[:3]
        for row in collect_sorted(forecast.forecast_revenue(history, start_date))
    ] == [row[:3] for row in rows]


def test_policy_discounts_only_with_uplift_and_sufficient_margin(spark, make_shop):
    # Synthetic experiment: the top discount triples conversion for users with a cart; other users have no uplift.
    row_id = col("id")
    event_ts = timestamp_lit(datetime(2025, 3, 1))
    has_cart = row_id % 2 == 0
    discount = (floor(row_id / 2) % 4 * 5).cast("double")
    shoppers = spark.range(40_000).withColumns(
        {
            "user_id": row_id.cast("string"),
            "product_id": when(row_id < 30_000, "roomy").otherwise("tight"),
        }
    )
    random_draw = pmod(xxhash64(row_id), lit(1000)) / 1000
    converted = random_draw < 0.1 + when(has_cart, discount / 75).otherwise(0)
    offers = shoppers.withColumns(
        {
            "discount_applied": discount,
            "sent_at": timestamp_lit(datetime(2025, 3, 2)),
            "converted": converted,
        }
    )
    event_type = when(has_cart, "add_to_cart").otherwise(VIEW)
    events = shoppers.withColumns(
        {
            "event_id": row_id,
            "event_type": event_type,
            "event_ts": event_ts,
            "product_price": lit(100),
        }
    )
    products = make_shop(
        products=[product("roomy", cost="30"), product("tight", cost="75")]
    ).products

    policy = response.choose_discounts_by_uplift(
        offers, products, events, datetime(2025, 4, 1)
    )
    decisions = policy.select(
        col("user_id").cast("int") % 2 == 0,
        "product_id",
        "discount_pct",
        col("uplift_15") > 0.1,
    )
    assert collect_sorted(decisions.distinct()) == [
        (False, "roomy", 0.0, False),
        (False, "tight", 0.0, False),
        (True, "roomy", 15.0, True),
        (True, "tight", 5.0, True),
    ]


@pytest.mark.parametrize("shop", ["awkward", "empty"])
@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (predictions.purchase_propensity_model, "score", 1),
        (predictions.offer_response_model, "score", 1),
        (predictions.journey_churn_model, "score", 1),
        (predictions.discount_uplift_policy, "purchase_probability", 1),
        (predictions.behaviour_clusters, "cluster_no", 3),
        (predictions.product_recommendations, "score", 2),
        (predictions.revenue_forecast, "forecast", math.inf),
    ],
)
def test_predictions_are_finite_and_in_range_for_edge_case_or_empty_input(
    spark, folders, shop, query, column, highest
):
    values = [row[column] for row in query(spark, folders[shop]).collect()]
    assert bool(values) == (shop != "empty")
    assert all(math.isfinite(value) and 0 <= value <= highest for value in values)
