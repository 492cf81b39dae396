"""Boundary tests for the business rules, with hand-calculated expected results."""

from __future__ import annotations

from datetime import time, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    NOON,
    TICK,
    assert_same_rows,
    make_event,
    make_funnel_events,
    offer,
    product,
    collect_sorted,
    user,
)
from winback.domain import CART, PURCHASE, VIEW
from winback.functions.intent import user_intent_tier
from winback.functions.pricing import proposed_discount, purchase_probability_pct
from winback.operators import kpis
from winback.operators.campaigns import aggregate_campaign_totals
from winback.operators.offers import with_offer_decisions
from winback.queries import carts, dashboard, funnels, journeys, offers, segments
from winback.queries.common import get_shopper_totals
from winback.settings import Settings

SUMMARY_SCHEMA = "view_count long, cart_count long, checkout_count long, purchase_count long, cost_price int, selling_price int"


def collect_decisions(spark, rows, *columns, settings=Settings()):
    return list(
        map(
            tuple,
            with_offer_decisions(spark.createDataFrame(rows, SUMMARY_SCHEMA), settings)
            .select(*columns)
            .collect(),
        )
    )


def test_tiers_and_probabilities(spark):
    cases = {
        (0, 0, 0, 0): ("Low Intent", "Low Intent", 0.65, 5.0),
        (12, 0, 1, 0): ("Low Intent", "Low Intent", 0.65, 5.0),
        (13, 0, 0, 0): ("Low Intent", "Low Intent", 0.60, 5.0),
        (4, 1, 0, 0): ("High Intent", "Low Intent", 0.35, 10.0),
        (5, 1, 0, 0): ("High Intent", "High Intent", 0.35, 10.0),
        (9, 2, 1, 0): ("High Intent", "High Intent", 0.30, 10.0),
        (13, 2, 0, 0): ("High Intent", "High Intent", 0.25, 10.0),
        (10, 1, 1, 0): ("Very High Intent", "Very High Intent", 0.15, 15.0),
        (13, 2, 1, 0): ("Very High Intent", "Very High Intent", 0.05, 15.0),
        (13, 2, 1, 1): ("Converted", "Converted", 1.0, 0.0),
        (None, None, None, None): ("Low Intent", "Low Intent", 0.65, 5.0),
    }
    columns = [
        "intent_tier",
        user_intent_tier(),
        "purchase_probability",
        "raw_discount_pct",
    ]
    assert collect_decisions(
        spark, [(*counts, 50, 100) for counts in cases], *columns
    ) == list(cases.values())


def test_discount_thresholds(spark):
    cases = {19: 15.0, 20: 10.0, 49: 10.0, 50: 5.0, 80: 5.0, 81: 0.0}
    assert list(
        spark.range(1)
        .select(*(proposed_discount(lit(probability)) for probability in cases))
        .first()
    ) == list(cases.values())


def test_unknown_tier_defaults_to_low_intent(spark):
    summary = spark.createDataFrame([(0, 0, 0, 0, 1, 2)], SUMMARY_SCHEMA)
    assert summary.select(purchase_probability_pct(lit("Lukewarm"))).first()[0] == 65


def test_margin_guard(spark):
    cases = {
        (50, 100): ("discount", 10.0, 50.0, 44.44),
        (72, 100): ("discount", 10.0, 28.0, 20.0),
        (73, 100): ("nudge", 0.0, 27.0, 27.0),
        (150, 100): ("nudge", 0.0, -50.0, -50.0),
        (5, 0): ("nudge", 0.0, 0.0, 0.0),
        (5, -10): ("nudge", 0.0, 0.0, 0.0),
        (None, None): ("nudge", 0.0, 0.0, 0.0),
    }
    columns = [
        "message_type",
        "final_discount_pct",
        "original_margin",
        "post_discount_margin",
    ]
    assert collect_decisions(
        spark, [(1, 1, 0, 0, *prices) for prices in cases], *columns
    ) == list(cases.values())
    assert collect_decisions(spark, [(1, 1, 0, 1, 50, 100)], *columns) == [
        ("skip", 0.0, None, None)
    ]


def test_thresholds_are_configurable(spark):
    rows = [(3, 1, 1, 0, 50, 100), (3, 1, 1, 0, 60, 100)]
    decisions = collect_decisions(
        spark,
        rows,
        "intent_tier",
        "final_discount_pct",
        settings=Settings(very_high_views=3, margin_floor=40),
    )
    assert decisions == [("Very High Intent", 15.0), ("Very High Intent", 0.0)]


def test_settings_load_from_environment():
    environ = {
        "WINBACK_COST_SMS": "0.05",
        "WINBACK_DAILY_RUN_TIME": "07:30",
        "WINBACK_MARGIN_FLOOR": "25",
    }
    settings = Settings.from_environment(environ)
    assert (
        settings.channel_costs["sms"],
        settings.daily_run_time,
        settings.margin_floor,
    ) == (
        Decimal("0.05"),
        time(7, 30),
        25,
    )
    assert Settings.from_environment({}) == Settings()


@pytest.mark.parametrize(
    "wrong",
    [
        {"channel_costs": {"email": Decimal(1)}},
        {"revenue_target": Decimal(-1)},
        {"revenue_target": 0.5},
        {"high_views": 0},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_funnel_handles_empty_stage_and_user_increase(spark, make_shop):
    shop = make_shop(
        user_events=make_funnel_events("a", views=2, checkouts=1, purchases=1)
        + make_funnel_events("b", purchases=1)
    )
    assert collect_sorted(funnels.funnel_analysis(spark, shop.path)) == [
        (1, "product_view", "1. Views", 1, 100.0, "Baseline"),
        (2, "add_to_cart", "2. Carts", 0, 0.0, "Drop-off"),
        (3, "checkout_started", "3. Checkouts", 1, -100.0, "Drop-off"),
        (4, "purchase", "4. Purchases", 2, None, "Reactivation Conversion"),
    ]
    captions = {
        "Drop-off: -100.0%",
        "Drop-off: -0.0%",
        "Reactivation Conversion: +100.0%",
    }
    assert {
        row.caption for row in funnels.funnel_dropoffs(spark, shop.path).collect()
    } == captions


def test_kpis_match_hand_calculated_values(spark, make_shop):
    events = (
        make_funnel_events(
            "buyer", views=1, carts=1, purchases=3, product_price=Decimal("10000.50")
        )
        + make_funnel_events("leaver", carts=2, product_price=Decimal("0.25"))
        + make_funnel_events("looker", views=1)
    )
    shop = make_shop(
        user_events=events,
        sent_offers=[
            offer(1),
            offer(2, channel="sms", converted=True),
            offer(3, channel="fax"),
        ],
    )
    assert dashboard.dashboard_kpis(spark, shop.path).first().asDict() == {
        "revenue": 30001.5,
        "revenue_target": 50000.0,
        "revenue_achievement": 60.0,
        "revenue_gap": -19998.5,
        "revenue_at_risk": 3333.67,
        "recovery_low": 1000.1,
        "recovery_high": 1666.84,
        "cvr": 33.33,
        "retention_rate": 50.0,
        "abandonment_rate": 50.0,
        "roas": 2727409.09,
        "total_users": 3,
        "purchasers": 1,
        "abandoners": 1,
        "total_conversions": 1,
        "total_offers_sent": 3,
        "notification_cost": 0.011,
        "emails_sent": 1,
        "sms_sent": 1,
        "whatsapp_sent": 0,
    }
    assert collect_sorted(dashboard.health_score(spark, shop.path)) == [
        (50.0, 60.0, 54, "Risk Detected")
    ]

    custom_settings = Settings(
        channel_costs=dict.fromkeys(["email", "sms", "whatsapp"], Decimal("0.000125"))
    )
    kpi_df = kpis.compute_all_kpis(
        get_shopper_totals(shop),
        aggregate_campaign_totals(shop.offers),
        custom_settings,
    )
    report = dict(kpis.build_kpi_report(kpi_df).select("kpi", "value").collect())
    assert (report["Notification Cost"], report["ROAS"]) == ("0.0002", "120006000.00")


@pytest.mark.parametrize(
    ("revenue", "score", "status"),
    [
        (18120, 74, "Risk Detected"),
        (18125, 75, "Good Health"),
        (36875, 90, "Excellent Health"),
        (999999, 100, "Excellent Health"),
    ],
)
def test_health_status_changes_at_rounding_boundaries(
    spark, make_shop, revenue, score, status
):
    shop = make_shop(
        user_events=make_funnel_events("a", purchases=1, product_price=Decimal(revenue))
    )
    assert collect_sorted(
        dashboard.health_score(spark, shop.path), "health_score", "health_status"
    ) == [(score, status)]


def test_unknown_users_count_in_reports_but_get_no_offer(spark, make_shop):
    events = make_funnel_events("stranger", carts=1) + make_funnel_events(
        "stranger", carts=1, product_id="p2"
    )
    shop = make_shop(
        users=[user()],
        products=[product("p1", name="Twin"), product("p2", name="Twin")],
        user_events=events,
    )
    assert collect_sorted(segments.user_product_summary(spark, shop.path)) == []
    assert collect_sorted(carts.top_abandoned_products(spark, shop.path)) == [
        (1, "Twin", 1)
    ]


def test_dashboard_lists_all_categories_by_descending_revenue(spark, make_shop):
    purchases = [
        make_event(PURCHASE, product_category=f"c{price}", product_price=Decimal(price))
        for price in range(1, 1501)
    ]
    sections = dashboard.dashboard_document(
        spark, make_shop(user_events=purchases).path
    )
    category_revenue = sections.filter("section = 'revenue_by_category'")
    assert collect_sorted(category_revenue, "place", "content") == [
        (1501 - price, f'{{"category":"c{price}","revenue":{price}.00}}')
        for price in range(1500, 0, -1)
    ]


def test_session_resolves_to_last_event_user_when_timestamps_tie(spark, make_shop):
    shop = make_shop(
        user_events=[make_event(VIEW, user_id="guest"), make_event(CART, user_id="ann")]
    )
    assert collect_sorted(segments.sign_in_handovers(spark, shop.path)) == [
        ("s1", "ann", "guest", 1, 0, 0, 0, NOON)
    ]


def test_audit_reports_stage_mismatch_when_no_flags_are_set(spark, make_shop):
    flags = dict.fromkeys(
        ["product_viewed", "add_to_cart", "checkout_started", "purchase_completed"], 0
    )
    viewed_row = {**flags, "funnel_stage": "Product Viewed"}
    shop = make_shop(
        customer_journeys=[viewed_row, {**viewed_row, "product_viewed": 1}, flags]
    )
    assert (
        dict(journeys.journey_sheet_audit(spark, shop.path).collect())[
            "stage_contradicts_flags"
        ]
        == 1
    )


def test_duplicate_sends_require_same_message_type_and_discount(spark, make_shop):
    shop = make_shop(
        sent_offers=[
            offer(1),
            offer(2),
            offer(3, discount_applied=5.0),
            offer(4, message_type="nudge"),
        ]
    )
    assert collect_sorted(offers.repeated_sends(spark, shop.path)) == [
        (NOON.date(), 4, 1, 0.001)
    ]


def test_price_periods_span_hours_and_reverted_price_starts_new_period(
    spark, make_shop
):
    observations = [(0, 5), (0, 9), (70, 9), (80, 7), (85, 9), (90, 9), (300, 9)]
    times = {minutes: NOON + timedelta(minutes=minutes) for minutes, _ in observations}
    events = [
        make_event(
            PURCHASE if minutes == 90 else VIEW,
            times[minutes],
            product_price=Decimal(price),
        )
        for minutes, price in observations
    ]
    assert collect_sorted(
        carts.product_price_history(spark, make_shop(user_events=events).path)
    ) == [
        ("p1", NOON, times[80], 9, None, 3, 0),
        ("p1", times[80], times[85], 7, 9, 1, 0),
        ("p1", times[85], None, 9, 7, 3, 1),
    ]


def test_trial_arm_is_compared_with_holdout_group_in_same_tier(spark, make_shop):
    assignments = [
        ("u1", True, 0.0, bought) for bought in (True, False, False, False, None)
    ]
    assignments += [
        ("u1", False, 10.0, True),
        ("u1", False, 10.0, False),
        ("u2", False, 10.0, True),
    ]
    columns = ["user_id", "held_out", "discount_applied", "bought"]
    trial_rows = [
        {
            "trial_id": trial_id,
            "product_id": "p1",
            "assigned_at": NOON,
            **dict(zip(columns, assignment)),
        }
        for trial_id, assignment in enumerate(assignments)
    ]
    events = [make_event(CART), make_event(CART, NOON - TICK, "u2")]
    shop = make_shop(
        discount_trial=trial_rows, products=[product()], user_events=events
    )
    margin_of_error = 1.96 * (0.25 / 2 + 0.1875 / 4) ** 0.5
    assert_same_rows(
        offers.discount_trial_readout(spark, shop.path).collect(),
        [
            ("Low Intent", True, 0.0, 4, 1, 0.25, 12.5, None, None, None, None),
            (
                "Low Intent",
                False,
                10.0,
                2,
                1,
                0.5,
                20.0,
                0.25,
                0.25 - margin_of_error,
                0.25 + margin_of_error,
                7.5,
            ),
            ("High Intent", False, 10.0, 1, 1, 1.0, 40.0, None, None, None, None),
        ],
    )
