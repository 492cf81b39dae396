"""Tests that store imports and updates avoid unnecessary shuffles and rewrites."""

from __future__ import annotations

import re
from datetime import timedelta
from unittest.mock import patch

from tests.support import (
    LARGE_JOIN_CONF,
    NOON,
    make_event,
    executed_plans,
    offer,
    collect_sorted,
    session_settings,
)
from winback.domain import VIEW
from winback.jobs.loading import import_tables
from winback.jobs.summaries import update_pair_activity
from winback.operators.behaviour import aggregate_pair_activity
from winback.sources.schemas import SENT_OFFERS
from winback.sources.store import Store


def imported_store(shop):
    store = Store.scratch(shop.spark)
    import_tables(store, shop)
    return store


def mark_converted(store, condition):
    changes = store.offers.filter(condition).selectExpr(
        "offer_id", "sent_at", "true AS converted"
    )
    store.publish(replace=[store.stage_update(SENT_OFFERS, changes)])


def test_time_ordered_events_are_imported_without_shuffle(spark, make_shop):
    shop = make_shop(
        user_events=[make_event(VIEW, NOON + timedelta(days=i // 4)) for i in range(12)]
    )
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with executed_plans(spark) as plans:
        store = imported_store(shop)
    (write_plan,) = [
        plan for plan in plans if "WriteFiles" in plan and "user_events" in plan
    ]
    assert "Exchange" not in write_plan
    assert (
        collect_sorted(store.events) == collect_sorted(shop.events)
        and len(store.events.inputFiles()) == 3
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split_size


def test_unordered_events_are_compacted_on_import(make_shop):
    events = make_shop(
        user_events=[make_event(VIEW, NOON + timedelta(days=i % 3)) for i in range(240)]
    ).events
    shop = make_shop()
    events.repartition(8).write.parquet(
        f"{shop.path}/user_events.parquet", mode="append"
    )
    with session_settings(shop.spark, {"spark.sql.files.minPartitionNum": 16}):
        store = imported_store(shop)
    assert (
        collect_sorted(store.events) == collect_sorted(events)
        and len(store.events.inputFiles()) == 3
    )


def test_update_does_not_shuffle_stored_offers(spark, make_shop):
    store = imported_store(make_shop(sent_offers=[offer(i) for i in range(3)]))
    with session_settings(spark, LARGE_JOIN_CONF), executed_plans(spark) as plans:
        mark_converted(store, "offer_id = 1")
    assert "WriteFiles" in plans[-1] and "Exchange hashpartitioning" not in plans[-1]
    assert collect_sorted(store.offers, "offer_id", "converted") == [
        (0, False),
        (1, True),
        (2, False),
    ]


def test_large_update_is_batched_and_shuffles_dates_over_broadcast_limit(
    spark, make_shop
):
    store = imported_store(
        make_shop(
            sent_offers=[offer(i, NOON + timedelta(days=i // 4)) for i in range(20)]
        )
    )
    partitions_before = set(store.folders(SENT_OFFERS))
    converted_ids = (0, 4, 8, 9, 12, 13, 14)
    with (
        patch("winback.sources.store.MOST_BROADCAST_CHANGES", 2),
        session_settings(spark, LARGE_JOIN_CONF),
        executed_plans(spark) as plans,
    ):
        mark_converted(store, f"offer_id IN {converted_ids}")
    assert ["BroadcastHashJoin" in plan for plan in plans if "WriteFiles" in plan] == [
        False,
        True,
        True,
    ]
    assert collect_sorted(store.offers, "offer_id", "converted") == [
        (i, i in converted_ids) for i in range(20)
    ]
    assert len(partitions_before & set(store.folders(SENT_OFFERS))) == 1


def test_incremental_activity_update_does_not_shuffle_stored_pairs(spark, make_shop):
    events = make_shop(
        user_events=[
            make_event(VIEW, user_id=f"u{i % 30}", event_id=i) for i in range(40)
        ]
    ).events
    store = Store.scratch(spark)
    update_pair_activity(store, events.filter("event_id < 25"))
    with session_settings(spark, LARGE_JOIN_CONF), executed_plans(spark) as plans:
        activity = update_pair_activity(store, events)
    assert re.findall(r"(\w+Join) ", plans[-1]) == ["BroadcastHashJoin"] * 2
    assert collect_sorted(activity) == collect_sorted(aggregate_pair_activity(events))
