"""Check the physical plan properties that the core queries need to scale on a large cluster."""

from __future__ import annotations

import re

import pytest

from tests.support import (
    LARGE_JOIN_CONF,
    make_event,
    executed_plans,
    get_executed_plan,
    product,
    session_settings,
    user,
)
from winback.domain import VIEW
from winback.queries import (
    carts,
    dashboard,
    funnels,
    loading,
    messaging,
    offers,
    predictions,
    segments,
)


def find_event_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "user_events" in line
    ]


@pytest.mark.parametrize(
    ("query", "columns_read", "most_shuffles"),
    [
        (funnels.cart_abandoners, {"user_id", "event_type"}, 1),
        (funnels.funnel_dropoffs, {"user_id", "event_type"}, 1),
        (dashboard.dashboard_kpis, {"user_id", "event_type", "product_price"}, 1),
        (
            funnels.rolling_kpis,
            {"user_id", "event_type", "event_ts", "product_price"},
            3,
        ),
        (
            segments.intent_tier_history,
            {"user_id", "product_id", "event_type", "event_ts"},
            1,
        ),
        (offers.offer_decisions, {"user_id", "product_id", "event_type"}, 5),
        (
            messaging.model_messages_with_fallback,
            {"user_id", "product_id", "event_type"},
            7,
        ),
        (
            offers.offer_state_at_send,
            {
                "event_id",
                "user_id",
                "product_id",
                "event_type",
                "event_ts",
                "product_price",
            },
            1,
        ),
        (
            offers.channel_revenue_attribution,
            {"user_id", "product_id", "event_type", "event_ts", "product_price"},
            2,
        ),
        (segments.intent_tier_distribution, {"user_id", "product_id", "event_type"}, 6),
        (
            carts.product_price_history,
            {"event_id", "product_id", "event_type", "event_ts", "product_price"},
            4,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_scans_events_once_with_column_pruning_and_no_broadcast(
    spark, folders, query, columns_read, most_shuffles
):
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        plan = get_executed_plan(query(spark, folders["sample"]))
    (scan,) = find_event_scans(plan)
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])) == columns_read
    assert plan.count("Exchange hashpartitioning") <= most_shuffles
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plan)


@pytest.mark.parametrize(
    "query",
    [funnels.cart_abandoners, carts.top_abandoned_products, funnels.checkout_anomalies],
)
def test_event_type_filter_is_pushed_down(spark, folders, query):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        (scan,) = find_event_scans(get_executed_plan(query(spark, folders["sample"])))
    assert "PushedFilters: [In(event_type" in scan


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (carts.visit_sessions, 1),
        (predictions.purchase_propensity_model, 1),
        (loading.constraint_violations, 3),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_event_scan_count_across_all_executed_plans(spark, folders, query, scans):
    with executed_plans(spark) as plans:
        query(spark, folders["awkward"]).collect()
    assert len(find_event_scans("\n".join(plans))) == scans


@pytest.mark.parametrize(
    "query",
    [offers.capped_offer_selection, offers.margin_floor_scenarios, offers.run_summary],
)
def test_aqe_skew_join_applies_despite_downstream_aggregation_by_user(
    spark, make_shop, query
):
    ids = [f"{i:x}" * 8 for i in range(20_000)]
    pairs = [*(("guest", product_id) for product_id in ids), *zip(ids[:50], ids)]
    shop = make_shop(
        users=[user("guest"), *map(user, ids[:50])],
        products=list(map(product, ids)),
        user_events=[
            make_event(VIEW, user_id=user_id, product_id=product_id)
            for user_id, product_id in pairs
        ],
    )
    # The guest's similar rows compress very well, and AQE can only split a partition written by multiple map tasks.
    low_thresholds = dict.fromkeys(
        [key for key in LARGE_JOIN_CONF if key.endswith("InBytes")], 1000
    )
    with session_settings(
        spark,
        LARGE_JOIN_CONF
        | low_thresholds
        | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        assert re.search(
            r"Join\(skew=true\) \[[^\]]*user_id",
            get_executed_plan(query(spark, shop.path)),
        )
