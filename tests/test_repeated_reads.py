"""Check that jobs avoid redundant table scans and that reused results are correct for edge-case rows."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest

from tests.support import (
    NOON,
    read_csv_records,
    make_event,
    executed_plans,
    offer,
    product,
    collect_sorted,
    session_settings,
    treating_small_keys_as_hot,
    user,
)
from winback.domain import CART, PURCHASE, VIEW
from winback.jobs.conversions import convert_purchased_offers
from winback.jobs.cycle import STEPS, run_cycle
from winback.jobs.dispatch import DISPATCH_LOG
from winback.jobs.loading import import_tables
from winback.jobs.reports import export_reports
from winback.jobs.retention import Campaign, run_daily, run_retention
from winback.jobs.summaries import (
    PAIR_ACTIVITY,
    get_applied_batches,
    update_pair_activity,
)
from winback.operators.attribution import attribute_purchases_to_offers
from winback.operators.behaviour import aggregate_pair_activity
from winback.sources.csv_reports import REPORTS, ReportFolder
from winback.sources.schemas import SENT_OFFERS, USER_EVENTS
from winback.sources.store import StagedWrite, Store

DAY = timedelta(days=1)
RUN_AT = NOON + 3 * DAY
THREE_DAYS = date(2025, 3, 20), date(2025, 3, 22)


@pytest.fixture
def odd_shop(make_shop):
    """Synthetic data with null keys and values, duplicate IDs, and unknown users and products."""
    return make_shop(
        users=[
            user("ann"),
            user("ann"),
            user("bob"),
            user("cy") | {"name": None},
            user("di"),
        ],
        products=[product(), product(), product("p2")],
        user_events=[
            *[make_event(CART, NOON, "ann")] * 2,
            *[make_event(PURCHASE, NOON + DAY, "bob")] * 2,
            make_event(VIEW, NOON, "bob"),
            make_event(VIEW, NOON, "cy"),
            make_event(VIEW, NOON + DAY, "di", "p2") | {"event_type": None},
            make_event(VIEW, NOON, "di") | {"event_id": None},
            make_event(VIEW, NOON, "ann", "p2") | {"event_ts": None},
            make_event(PURCHASE, NOON, "stranger") | {"product_price": None},
            make_event(PURCHASE) | {"user_id": None},
            make_event(PURCHASE, NOON, "bob") | {"product_id": None},
        ],
        sent_offers=[
            *[offer(1, user_id="ann")] * 2,
            offer(2, user_id="bob"),
            offer(3, NOON - DAY, "cy")
            | {"converted": None, "channel": None, "discount_applied": None},
            offer(4) | {"user_id": None},
            offer(5) | {"sent_at": None},
        ],
        offer_conversions=[
            {"offer_id": offer_id, "converted_at": RUN_AT}
            for offer_id in (1, 1, 2, 3, 4, 5, None)
        ],
    )


def count_scans(plans, folder):
    """Count the executed plans that scan Parquet files in the given folder."""
    return sum(
        bool(re.search(rf"FileScan parquet .*/{folder}/", plan)) for plan in plans
    )


def recompute_totals(store):
    events = store.events.collect()
    offers = store.offers.collect()
    purchases = [row for row in events if row.event_type == PURCHASE]
    revenue = sum(row.product_price or 0 for row in purchases)
    buyers = {row.user_id for row in purchases} - {None}
    return (
        len(events),
        len(offers),
        sum(bool(row.converted) for row in offers),
        revenue,
        len(buyers),
    )


def test_row_count_and_highest_id_need_no_scan_after_write(spark, odd_shop, make_shop):
    store = Store.scratch(spark)
    with executed_plans(spark) as plans:
        import_tables(store, odd_shop)
        for rows in (
            [offer(9), offer(9), offer(8) | {"offer_id": None}],
            [],
            [offer(-3)],
        ):
            store.publish(
                append=[store.stage(SENT_OFFERS, make_shop(sent_offers=rows).offers)]
            )
        store = Store(spark, store.path)
        assert (store.row_count(SENT_OFFERS), store.highest_id(SENT_OFFERS)) == (10, 9)
        assert store.row_count(USER_EVENTS) == 12
    assert count_scans(plans, "sent_offers") == count_scans(plans, "user_events") == 0


def test_replacing_table_updates_row_count_and_preserves_highest_id(
    spark, odd_shop, make_shop
):
    store = Store.scratch(spark)
    import_tables(store, odd_shop)
    store.publish(
        replace=[store.stage(SENT_OFFERS, store.offers.filter("offer_id = 1"))]
    )
    assert (store.row_count(SENT_OFFERS), store.highest_id(SENT_OFFERS)) == (2, 5)
    store.publish(
        append=[
            StagedWrite(
                SENT_OFFERS, make_shop(sent_offers=[offer(7)]).locations(SENT_OFFERS)
            )
        ]
    )
    assert (store.row_count(SENT_OFFERS), store.highest_id(SENT_OFFERS)) == (3, 7)


def test_run_writes_offers_to_date_partition_without_extra_sort(spark, odd_shop):
    store = Store.working_copy(odd_shop)
    with executed_plans(spark) as plans:
        appended = run_retention(store, RUN_AT)
    (write_plan,) = [
        plan for plan in plans if "WriteFiles" in plan and "posexplode" in plan
    ]
    assert "Sort [" not in write_plan.partition("posexplode")[0]
    assert (
        collect_sorted(store.read_parts(SENT_OFFERS, ["2025-03-23"]))
        == collect_sorted(appended)
        != []
    )


def test_cycle_scans_imported_events_and_appended_purchases_once_each(
    spark, odd_shop, tmp_path
):
    with executed_plans(spark) as plans:
        run_cycle(
            Store.scratch(spark),
            odd_shop,
            RUN_AT,
            Campaign(reports=ReportFolder(spark, tmp_path)),
        ).collect()
    assert count_scans(plans, "user_events") == 2


@pytest.mark.parametrize("steps", [STEPS, ("setup", "writeback"), ("run", "export")])
def test_cycle_totals_and_exports_match_stored_data(spark, odd_shop, tmp_path, steps):
    store = Store.scratch(spark)
    totals = run_cycle(
        store,
        odd_shop,
        RUN_AT,
        Campaign(reports=ReportFolder(spark, tmp_path / "cycle")),
        steps,
    )
    snapshots = {
        step: Store(
            spark, store.path, store.marks[f"cycle/{RUN_AT.isoformat()}/{step}"]
        )
        for step in steps
    }
    assert totals.collect() == [
        (STEPS.index(step) + 1, step, *recompute_totals(snapshots[step]))
        for step in steps
    ]
    if "export" in steps:
        export_reports(store, ReportFolder(spark, tmp_path / "afresh"))
        for report in REPORTS:
            actual, expected = (
                sorted(read_csv_records(tmp_path / folder / report.name))
                for folder in ("cycle", "afresh")
            )
            assert actual == expected


def test_initial_pair_activity_load_uses_one_full_event_scan(spark, odd_shop):
    store = Store.scratch(spark)
    events_with_ids = odd_shop.events.dropna(subset="event_id")
    with executed_plans(spark) as plans:
        activity = update_pair_activity(store, odd_shop.events)
    (full_scan_plan,) = [
        plan
        for plan in plans
        if "user_events.parquet" in plan and "CollectLimit" not in plan
    ]
    assert "session_id" not in full_scan_plan
    ids = [event_id for (event_id,) in collect_sorted(events_with_ids, "event_id")]
    assert get_applied_batches(Store(spark, store.path), PAIR_ACTIVITY) == [
        (min(ids), max(ids))
    ]
    replayed_activity = update_pair_activity(store, odd_shop.events)
    assert (
        collect_sorted(activity)
        == collect_sorted(replayed_activity)
        == collect_sorted(aggregate_pair_activity(events_with_ids))
    )


@pytest.mark.parametrize("events", [[], [make_event(VIEW, event_id=None)]])
def test_pair_activity_is_not_initialized_without_event_ids(spark, make_shop, events):
    store = Store.scratch(spark)
    assert update_pair_activity(store, make_shop(user_events=events).events).isEmpty()
    assert (store.version, get_applied_batches(store, PAIR_ACTIVITY)) == (0, [])


def test_attribution_reuses_cached_purchases(spark, odd_shop):
    store = Store.working_copy(odd_shop)
    with treating_small_keys_as_hot(spark), executed_plans(spark) as plans:
        converted = convert_purchased_offers(store)
    purchase_plans = [plan for plan in plans if "user_events.parquet" in plan]
    assert len(purchase_plans) > 1 and all(
        "InMemoryTableScan" in plan for plan in purchase_plans
    )
    assert collect_sorted(converted) == collect_sorted(
        attribute_purchases_to_offers(odd_shop.offers, odd_shop.events)
    )
    assert collect_sorted(converted, "offer_id", "conversion_timestamp") == [
        (2, NOON + DAY)
    ]


@pytest.mark.parametrize("coalescing", [True, False])
def test_daily_runs_share_one_id_shuffle_and_one_count(spark, odd_shop, coalescing):
    settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": coalescing}
    with session_settings(spark, settings), executed_plans(spark) as plans:
        run_daily(Store.working_copy(odd_shop), *THREE_DAYS)
    row_number_plans = [
        plan.partition("InMemoryTableScan")[0] for plan in plans if "row_number" in plan
    ]
    assert len(row_number_plans) == 3 and not any(
        "Exchange" in plan for plan in row_number_plans
    )
    assert sum("InMemoryTableScan" in plan for plan in plans) == 4
    assert sum("sent_offers.parquet" in plan for plan in plans) == 1


def test_batched_daily_runs_match_sequential_runs(odd_shop):
    def run_and_collect(runs_per_pass):
        store = Store.working_copy(odd_shop)
        log = run_daily(store, *THREE_DAYS, runs_per_pass=runs_per_pass)
        return (
            collect_sorted(log),
            collect_sorted(store.offers),
            collect_sorted(store.read(DISPATCH_LOG)),
        )

    batched = run_and_collect(3)
    assert batched == run_and_collect(1)
    assert [run[1:6] for run in batched[0]] == [
        (0, 0, 0, 0, 6),
        (8, 8, 3, 24, 30),
        (9, 7, 2, 21, 51),
    ]
