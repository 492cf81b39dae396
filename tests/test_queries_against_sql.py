"""Compare every query expressible in SQL with its reference SQL on three shop datasets."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from winback.queries import (
    carts,
    dashboard,
    funnels,
    journeys,
    loading,
    messaging,
    offers,
    runs,
    segments,
    streams,
)

REFERENCE_SQL = {
    runs.retention_run: runs.APPENDED_OFFERS_SQL,
    runs.daily_retention_runs: runs.DAILY_RETENTION_RUNS_SQL,
    runs.conversion_writeback: runs.CONVERSION_WRITEBACK_SQL,
    runs.attribute_conversions: runs.ATTRIBUTE_CONVERSIONS_SQL,
    runs.bi_export: runs.BI_EXPORT_SQL,
    runs.full_cycle_run: runs.FULL_CYCLE_RUN_SQL,
    loading.store_setup_load: loading.INITIAL_LOAD_SQL,
    loading.user_upsert: loading.USER_UPSERT_SQL,
    loading.product_upsert: loading.PRODUCT_UPSERT_SQL,
    loading.event_feed_append: loading.APPENDED_EVENTS_SQL,
    loading.daily_store_refresh: loading.REFRESHED_PAIRS_SQL,
    loading.idle_account_erasure: loading.ERASED_ROWS_SQL,
    loading.incremental_pair_counts: loading.INCREMENTAL_PAIR_COUNTS_SQL,
    loading.event_table_by_day: loading.EVENT_TABLE_BY_DAY_SQL,
    loading.constraint_violations: loading.CONSTRAINT_VIOLATIONS_SQL,
    funnels.funnel_analysis: funnels.FUNNEL_ANALYSIS_SQL,
    funnels.funnel_dropoffs: funnels.FUNNEL_DROPOFFS_SQL,
    funnels.cart_abandoners: funnels.CART_ABANDONERS_SQL,
    funnels.ordered_funnel: funnels.ORDERED_FUNNEL_SQL,
    funnels.category_funnel_by_week: funnels.CATEGORY_FUNNEL_BY_WEEK_SQL,
    funnels.rolling_kpis: funnels.ROLLING_KPIS_SQL,
    funnels.weekly_cohort_retention: funnels.WEEKLY_COHORT_RETENTION_SQL,
    funnels.checkout_anomalies: funnels.CHECKOUT_ANOMALIES_SQL,
    segments.user_product_summary: segments.USER_PRODUCT_SUMMARY_SQL,
    segments.segments_export: segments.SEGMENTS_EXPORT_SQL,
    segments.user_intent_segments: segments.USER_INTENT_SEGMENTS_SQL,
    segments.intent_tier_distribution: segments.INTENT_TIER_DISTRIBUTION_SQL,
    segments.intent_tier_history: segments.INTENT_TIER_HISTORY_SQL,
    segments.customer_value_scores: segments.CUSTOMER_VALUE_SCORES_SQL,
    segments.linked_accounts: segments.LINKED_ACCOUNTS_SQL,
    segments.sign_in_handovers: segments.ACCOUNT_SWITCHES_SQL,
    offers.offer_decisions: offers.OFFER_DECISIONS_SQL,
    offers.run_summary: offers.RUN_SUMMARY_SQL,
    offers.capped_offer_selection: offers.CAPPED_OFFER_SELECTION_SQL,
    offers.margin_floor_scenarios: offers.MARGIN_FLOOR_SCENARIOS_SQL,
    offers.probability_backtest: offers.PROBABILITY_BACKTEST_SQL,
    offers.offer_performance: offers.OFFER_PERFORMANCE_SQL,
    offers.channel_costs: offers.CHANNEL_COSTS_SQL,
    offers.offer_profit: offers.OFFER_PROFIT_SQL,
    offers.offer_fatigue: offers.OFFER_FATIGUE_SQL,
    offers.repeated_sends: offers.DUPLICATE_SENDS_SQL,
    offers.offer_state_at_send: offers.OFFER_STATE_AT_SEND_SQL,
    offers.channel_revenue_attribution: offers.CHANNEL_REVENUE_ATTRIBUTION_SQL,
    offers.discount_trial_readout: offers.TRIAL_READOUT_SQL,
    messaging.message_rule_audit: messaging.MESSAGE_RULE_AUDIT_SQL,
    messaging.offer_messages: messaging.OFFER_MESSAGES_SQL,
    messaging.offer_prompts: messaging.OFFER_PROMPTS_SQL,
    messaging.model_messages_with_fallback: messaging.MODEL_MESSAGES_WITH_FALLBACK_SQL,
    messaging.notification_dispatch: messaging.NOTIFICATION_DISPATCH_SQL,
    messaging.notification_status: messaging.NOTIFICATION_STATUS_SQL,
    messaging.delivery_retry_queue: messaging.DELIVERY_RETRY_QUEUE_SQL,
    messaging.redelivery_run: messaging.REDELIVERY_OUTCOMES_SQL,
    messaging.dead_addresses: messaging.UNDELIVERABLE_ADDRESSES_SQL,
    messaging.delivery_reconciliation: messaging.DELIVERY_RECONCILIATION_SQL,
    dashboard.dashboard_kpis: dashboard.DASHBOARD_KPIS_SQL,
    dashboard.kpi_summary: dashboard.KPI_SUMMARY_SQL,
    dashboard.health_score: dashboard.HEALTH_SCORE_SQL,
    dashboard.revenue_by_category: dashboard.REVENUE_BY_CATEGORY_SQL,
    dashboard.executive_briefing: dashboard.EXECUTIVE_BRIEFING_SQL,
    carts.top_abandoned_products: carts.TOP_ABANDONED_PRODUCTS_SQL,
    carts.open_carts: carts.OPEN_CARTS_SQL,
    carts.cart_recovery_curve: carts.CART_RECOVERY_CURVE_SQL,
    carts.substitute_purchases: carts.SUBSTITUTE_PURCHASES_SQL,
    carts.products_abandoned_together: carts.PRODUCTS_ABANDONED_TOGETHER_SQL,
    carts.visit_sessions: carts.VISIT_SESSIONS_SQL,
    carts.markov_purchase_probability: carts.MARKOV_PURCHASE_PROBABILITY_SQL,
    carts.product_browse_rank: carts.PRODUCT_BROWSE_RANK_SQL,
    carts.product_price_history: carts.PRICE_HISTORY_SQL,
    journeys.journey_funnel: journeys.JOURNEY_FUNNEL_SQL,
    journeys.journey_campaign_breakdown: journeys.JOURNEY_CAMPAIGN_BREAKDOWN_SQL,
    journeys.journey_sheet_audit: journeys.JOURNEY_DATA_QUALITY_SQL,
    streams.stream_event_ingest: streams.INGESTED_EVENTS_SQL,
    streams.stream_hourly_funnel: streams.HOURLY_FUNNEL_SQL,
    streams.stream_abandoned_cart_alerts: streams.CART_ALERTS_SQL,
    streams.stream_live_offers: streams.LIVE_OFFERS_SQL,
    streams.stream_offer_conversions: streams.OFFER_MATCHES_SQL,
    streams.stream_delivery_health: streams.DELIVERY_HEALTH_SQL,
}

# Columns omitted from the reference SQL because their values are implementation-defined.
NONDETERMINISTIC_COLUMNS = {
    runs.retention_run: ["offer_id"],
    loading.event_feed_append: ["event_id"],
    messaging.redelivery_run: ["attempted_at"],
}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple, Future]]:
    """Run the selected queries in a thread pool, since a single query leaves most cores idle."""

    def run_query(query, shop):
        df = query(spark, folders[shop]).drop(*NONDETERMINISTIC_COLUMNS.get(query, []))
        return df.columns, df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["shop"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, folders, query, shop):
    expected_columns, expected_rows = run_sql(folders[shop], REFERENCE_SQL[query])
    columns, rows = results[query, shop].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows or shop == "empty"
