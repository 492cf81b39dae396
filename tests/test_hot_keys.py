"""Check that queries return the same rows when hot keys go through the skew-handling path."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_matches_sql,
    make_event,
    collect_sorted,
    treating_small_keys_as_hot,
)
from tests.test_queries_against_sql import REFERENCE_SQL
from winback.domain import PAIR_KEY, SESSION_KEY, VIEW
from winback.plans.skew import HotKeys
from winback.queries import carts, funnels, loading, offers, predictions, runs, segments
from winback.sources.tables import TableFolder


@pytest.mark.parametrize(
    "keys", [PAIR_KEY, SESSION_KEY, ["user_id"], ["product_id"]], ids="+".join
)
def test_edge_case_dataset_has_hot_and_cold_keys(spark, folders, keys):
    events = TableFolder(spark, folders["awkward"]).events
    with treating_small_keys_as_hot(spark):
        assert not any(
            subset.isEmpty() for subset in HotKeys.among(keys, events).split(events)
        )


@pytest.mark.parametrize(
    "query",
    [
        runs.attribute_conversions,
        funnels.ordered_funnel,
        segments.intent_tier_history,
        segments.customer_value_scores,
        segments.linked_accounts,
        segments.sign_in_handovers,
        offers.offer_state_at_send,
        offers.channel_revenue_attribution,
        carts.cart_recovery_curve,
        carts.substitute_purchases,
        carts.products_abandoned_together,
        carts.visit_sessions,
        carts.markov_purchase_probability,
        carts.product_browse_rank,
    ],
    ids=lambda query: query.__name__,
)
def test_hot_key_path_matches_reference_sql(spark, folders, query):
    with treating_small_keys_as_hot(spark):
        assert_matches_sql(
            query(spark, folders["awkward"]), folders["awkward"], REFERENCE_SQL[query]
        )


def test_hot_key_path_returns_same_recommendations(spark, folders):
    expected = collect_sorted(
        predictions.product_recommendations(spark, folders["awkward"])
    )
    with treating_small_keys_as_hot(spark):
        assert (
            collect_sorted(
                predictions.product_recommendations(spark, folders["awkward"])
            )
            == expected
        )


def test_audit_counts_duplicates_on_hot_key(spark, make_shop):
    events = [make_event(VIEW) for _ in range(50)] + [
        make_event(VIEW, user_id=f"u{i // 2}") for i in range(100)
    ]
    folder = make_shop(user_events=events).path
    with treating_small_keys_as_hot(spark):
        assert_matches_sql(
            loading.constraint_violations(spark, folder),
            folder,
            loading.CONSTRAINT_VIOLATIONS_SQL,
        )
