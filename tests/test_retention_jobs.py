"""Tests for the retention run and related jobs: side effects, hooks, and recovery from every failure point."""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOON,
    TICK,
    read_csv_records,
    make_event,
    executed_plans,
    make_funnel_events,
    offer,
    product,
    collect_sorted,
    stopping_at_publish,
    user,
)
from winback.domain import PURCHASE, VIEW
from winback.jobs import conversions
from winback.jobs.cycle import run_cycle
from winback.jobs.dispatch import DISPATCH_LOG
from winback.jobs.reports import publish_dashboard
from winback.jobs.retention import Campaign, run_daily, run_retention
from winback.plans.services import Service
from winback.queries.messaging import generate_model_messages
from winback.settings import Settings
from winback.sources.csv_reports import ReportFolder
from winback.sources.run_log import RunLog
from winback.sources.schemas import (
    NOTIFICATION_LOG,
    OFFER_CONVERSIONS,
    SENT_OFFERS,
    USER_EVENTS,
)
from winback.sources.store import Store

RUN_AT = datetime(2025, 3, 21, 9)


@pytest.fixture
def shop(make_shop):
    """A shop where Ann abandoned a cart, Bob only viewed a product and Cy purchased. Ann has the only prior offer."""
    return make_shop(
        users=[user("ann", name='Ann "A", Esq.'), user("bob", name="Bob"), user("cy")],
        products=[product()],
        user_events=make_funnel_events("ann", views=1, carts=1)
        + make_funnel_events("bob", views=1)
        + make_funnel_events("cy", views=1, carts=1, purchases=1),
        sent_offers=[offer(41, user_id="ann", discount_applied=7.5)],
        offer_conversions=[
            {"offer_id": offer_id, "converted_at": converted_at}
            for offer_id, converted_at in [
                (41, NOON - TICK),
                (41, NOON),
                (41, RUN_AT),
                (40, NOON),
                (41, None),
            ]
        ],
    )


def snapshot_tables(store):
    return [
        collect_sorted(store.read(table))
        for table in (USER_EVENTS, SENT_OFFERS, DISPATCH_LOG)
    ]


def test_run_writes_offers_logs_and_reports(spark, shop, tmp_path):
    store = Store.working_copy(shop)
    appended = run_retention(
        store, RUN_AT, Campaign(reports=ReportFolder(spark, tmp_path))
    )

    new_ids = {offer_id for (offer_id,) in collect_sorted(appended, "offer_id")}
    assert len(new_ids) == 6 and min(new_ids) > 41
    assert collect_sorted(store.offers) == collect_sorted(shop.offers.union(appended))
    assert collect_sorted(
        store.read(NOTIFICATION_LOG), "logged_at", "channel_tag", "recipient"
    ) == [
        (RUN_AT, "EMAIL", "ann@shop.test"),
        (RUN_AT, "EMAIL", "bob@shop.test"),
        *[(RUN_AT, "SMS", "n/a")] * 2,
        *[(RUN_AT, "WHATSAPP", "n/a")] * 2,
    ]
    started, completed = RunLog(store).read().orderBy("logged_at").collect()
    assert (started.status, completed.status, completed.run_at) == (
        "started",
        "completed",
        RUN_AT,
    )
    assert completed.counts == {
        "segmented_pairs": 3,
        "offers": 2,
        "offered_users": 2,
        "rows_appended": 6,
        "stored_rows": 7,
    }

    assert read_csv_records(tmp_path / "funnel_summary") == [
        ["stage", "users", "dropoff_to_next_pct"],
        ["product_view", "3", "33.33"],
        ["add_to_cart", "2", "100.0"],
        ["checkout_started", "0", "0.0"],
        ["purchase", "1", ""],
    ]
    assert read_csv_records(tmp_path / "offer_performance")[1:] == [
        ["10% Discount", "3", "0", "0.00"],
        ["5% Discount", "3", "0", "0.00"],
        ["Other", "1", "0", "0.00"],
    ]
    assert [
        "ann",
        'Ann "A", Esq.',
        "ann@shop.test",
        "Item p1",
        "High Intent",
        "1",
        "1",
        "0",
        "0",
    ] in read_csv_records(tmp_path / "segments")
    values = [value for _, value in read_csv_records(tmp_path / "kpi_summary")]
    assert values == [
        "value",
        "100.00",
        "33.33",
        "50.00",
        "1587.30",
        "3",
        "1",
        "1",
        "0.0630",
        "3",
        "2",
        "2",
    ]


def test_restarted_run_matches_uninterrupted_run(spark, shop):
    baseline_store = Store.working_copy(shop)
    run_retention(baseline_store, RUN_AT)
    for failure_point in range(1, baseline_store.version):
        store = Store.working_copy(shop)
        with stopping_at_publish(failure_point):
            run_retention(store, RUN_AT)
        store = Store(spark, store.path)
        run_retention(store, RUN_AT)
        assert snapshot_tables(store) == snapshot_tables(baseline_store)


def test_incremental_runs_match_full_runs(shop):
    def run_two_days(incremental):
        store = Store.working_copy(shop)
        run_retention(store, RUN_AT, incremental=incremental)
        conversions.write_back_conversions(store, shop.read(OFFER_CONVERSIONS))
        return collect_sorted(
            run_retention(store, RUN_AT + timedelta(days=1), incremental=incremental)
        )

    second_day_offers = run_two_days(incremental=True)
    assert second_day_offers == run_two_days(incremental=False) and {
        row[1] for row in second_day_offers
    } == {"bob"}


def test_failed_run_is_logged(shop):
    store = Store.working_copy(shop)
    with stopping_at_publish():
        run_retention(store, RUN_AT)
    assert collect_sorted(RunLog(store).read(), "status", "error") == [
        ("failed", "killed"),
        ("started", None),
    ]


@pytest.mark.parametrize("runs_per_pass", [1, 7])
def test_daily_runs_catch_up_after_failure(spark, make_store, tmp_path, runs_per_pass):
    events = [make_event(VIEW, NOON - TICK), make_event(PURCHASE, NOON)]
    store = make_store(users=[user()], products=[product()], user_events=events)
    campaign = Campaign(
        Settings(daily_run_time=time(12)), reports=ReportFolder(spark, tmp_path)
    )
    date_range = date(2025, 3, 19), date(2025, 3, 21)
    with stopping_at_publish(5):
        run_daily(store, *date_range, campaign, runs_per_pass)

    store = Store(spark, store.path)
    assert collect_sorted(run_daily(store, *date_range, campaign, runs_per_pass)) == [
        (NOON - timedelta(days=1), 0, 0, 0, 0, 0, "completed"),
        (NOON, 1, 1, 1, 3, 3, "completed"),
        (NOON + timedelta(days=1), 1, 0, 0, 0, 3, "completed"),
    ]
    assert store.offers.count() == store.read(DISPATCH_LOG).count() == 3
    assert collect_sorted(RunLog(store).read().groupBy("status").count()) == [
        ("completed", 3),
        ("failed", 1),
        ("started", 4),
    ]
    assert read_csv_records(tmp_path / "kpi_summary")[1] == ["Revenue", "100.00"]


def test_model_generates_messages_with_template_fallback(spark, shop):
    def generate_message(system_prompt, user_prompt):
        if "Bob" in user_prompt:
            raise TimeoutError("too slow")
        return f"\n {user_prompt.splitlines()[2]} "

    model = Service(lambda: generate_message, tasks=2)
    ann, bob = collect_sorted(
        generate_model_messages(spark, shop.path, model),
        "user_id",
        "origin",
        "error",
        "message",
    )
    assert ann == ("ann", "model", None, "Discount: 10.0% off")
    assert bob[:3] == ("bob", "template", "too slow") and bob[3].startswith(
        "Hi Bob! 🎉"
    )

    appended = run_retention(Store.working_copy(shop), RUN_AT, Campaign(model=model))
    assert collect_sorted(appended, "message_text") == [(ann[3],)] * 3 + [(bob[3],)] * 3


def test_restarted_run_does_not_repeat_model_calls(spark, make_store, tmp_path):
    def generate_message(system_prompt, user_prompt):
        Path(tmp_path, f"asked {user_prompt.splitlines()[0]}").touch(exist_ok=False)
        return "Written"

    user_ids = [f"u{number}" for number in range(12)]
    store = make_store(
        users=map(user, user_ids),
        products=[product()],
        user_events=[make_event(VIEW, NOON, uid) for uid in user_ids],
    )
    campaign = Campaign(
        model=Service(lambda: generate_message, tasks=2, rows_per_task=2)
    )
    with stopping_at_publish(after=True):
        run_retention(store, RUN_AT, campaign)
    assert 0 < len(list(tmp_path.glob("asked *"))) < 12
    assert (
        collect_sorted(
            run_retention(Store(spark, store.path), RUN_AT, campaign), "message_text"
        )
        == [("Written",)] * 36
    )


def test_write_back_keeps_offers_and_events_consistent(spark, shop):
    store = Store.working_copy(shop)
    confirmations = shop.read(OFFER_CONVERSIONS)
    before = snapshot_tables(store)
    with stopping_at_publish():
        conversions.write_back_conversions(store, confirmations)
    assert snapshot_tables(Store(spark, store.path)) == before

    assert collect_sorted(conversions.write_back_conversions(store, confirmations)) == [
        (41, True, NOON, True, "conv-41", Decimal(100), "Tools")
    ]
    assert collect_sorted(conversions.write_back_conversions(store, confirmations)) == [
        (41, True, NOON, False, None, None, None)
    ]
    ((event_id, *purchase),) = collect_sorted(store.events.exceptAll(shop.events))
    assert purchase == ["ann", "conv-41", "p1", PURCHASE, NOON, Decimal(100), "Tools"]
    assert (event_id,) not in collect_sorted(shop.events, "event_id")
    assert collect_sorted(store.read(conversions.REJECTED_CONFIRMATIONS), "reason") == [
        ("before_sending",),
        ("missing",),
        ("unknown_offer",),
    ]


def test_attribution_is_idempotent_and_adds_no_events(make_store):
    purchase = make_event(PURCHASE, NOON + timedelta(days=7))
    offers = [offer(1, NOON - TICK), offer(2), offer(3, purchase["event_ts"])]
    store = make_store(user_events=[purchase], sent_offers=offers)
    assert collect_sorted(conversions.attribute(store)) == [
        (1, False, None, None),
        (2, True, purchase["event_ts"], purchase["event_id"]),
        (3, False, None, None),
    ]
    folders = store.folders(SENT_OFFERS)
    conversions.attribute(store)
    assert (store.folders(SENT_OFFERS), store.events.count()) == (folders, 1)


def test_cycle_stops_on_failed_step_and_resumes_on_restart(spark, shop, tmp_path):
    campaign = Campaign(reports=ReportFolder(spark, tmp_path / "reports"))
    with stopping_at_publish(4):
        run_cycle(Store(spark, tmp_path / "store"), shop, RUN_AT, campaign)
    assert not (tmp_path / "reports").exists()

    assert collect_sorted(
        run_cycle(Store(spark, tmp_path / "store"), shop, RUN_AT, campaign)
    ) == [
        (1, "setup", 6, 1, 0, Decimal(100), 1),
        (2, "run", 6, 7, 0, Decimal(100), 1),
        (3, "writeback", 7, 7, 1, Decimal(200), 2),
        (4, "export", 7, 7, 1, Decimal(200), 2),
    ]
    assert read_csv_records(tmp_path / "reports" / "kpi_summary")[1] == [
        "Revenue",
        "200.00",
    ]


def test_cycle_prunes_unused_aggregates_and_writes_zstd_files(spark, shop):
    store = Store.scratch(spark)
    with executed_plans(spark) as plans:
        run_cycle(store, shop, RUN_AT, Campaign(), ["setup", "run"])
    assert "cart_count" in "".join(plans) and "cart_value" not in "".join(plans)
    file_metadata = [pq.read_metadata(file) for file in store.offers.inputFiles()]
    assert sum(metadata.num_rows for metadata in file_metadata) == 7
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}


def test_export_rerun_includes_revenue_from_later_write_back(spark, shop, tmp_path):
    store = Store(spark, tmp_path / "store")
    campaign = Campaign(reports=ReportFolder(spark, tmp_path / "reports"))
    run_cycle(store, shop, RUN_AT, campaign, ["setup", "run", "export"])
    rerun_totals = run_cycle(store, shop, RUN_AT, campaign, ["writeback", "export"])
    assert collect_sorted(rerun_totals, "step_no", "revenue") == [(3, 200), (4, 200)]
    assert read_csv_records(tmp_path / "reports" / "kpi_summary")[1] == [
        "Revenue",
        "200.00",
    ]


def test_selected_steps_run_in_pipeline_order(spark, shop, tmp_path):
    store = Store(spark, tmp_path / "store")
    totals = run_cycle(store, shop, RUN_AT, Campaign(), ["writeback", "setup"])
    assert collect_sorted(totals, "step_no", "converted_offers") == [(1, 0), (3, 1)]
    totals = run_cycle(store, shop, RUN_AT, Campaign(), ["writeback", "run"])
    assert collect_sorted(totals, "step_no", "offer_rows") == [(2, 4), (3, 4)]
    with pytest.raises(ValueError):
        run_cycle(store, shop, RUN_AT, Campaign(), ["lunch"])


@pytest.mark.parametrize(
    ("reply", "first_title"),
    [
        ('```json\n[{"title": "From the model"}]\n```', "From the model"),
        ("Sorry!", "Revenue Performance"),
    ],
)
def test_publish_dashboard_writes_expected_json(
    spark, shop, tmp_path, reply, first_title
):
    # The stub model returns a canned reply only if the prompt contains the expected metrics.
    def generate_briefing(system_prompt, user_prompt):
        assert (
            "$100, or 0.2% of the $50,000 target" in user_prompt
            and '{"stage":"add_to_cart","users":2}' in user_prompt
        )
        return reply

    model = Service(lambda: generate_briefing, tasks=1)
    reloaded, categories = publish_dashboard(
        shop, ReportFolder(spark, tmp_path), RUN_AT, model=model
    )
    assert collect_sorted(categories) == [("Tools", 100, 1)]
    (document,) = [
        json.loads(file.read_text()) for file in (tmp_path / "dashboard").glob("*.json")
    ]
    assert datetime.fromisoformat(document.pop("generated_at")) == RUN_AT
    assert document.pop("executive_briefing")[0]["title"] == first_title
    assert (
        document.pop("kpis") == reloaded.first().kpis.asDict()
        and len(reloaded.first().kpis) == 20
    )
    assert document.pop("dropoffs")[0] == {
        "from": VIEW,
        "to": "add_to_cart",
        "from_users": 3,
        "to_users": 2,
        "dropoff_pct": 33.33,
    }
    assert [stage["users"] for stage in document.pop("funnel")] == [3, 2, 0, 1]
    assert document == {
        "offer_performance": [
            {"tier": "Other", "sent": 1, "conversions": 0, "conversion_rate": 0.0}
        ],
        "segments": {
            "Very High Intent": 0,
            "High Intent": 0,
            "Low Intent": 2,
            "Converted": 1,
        },
        "top_abandoned_products": [{"product": "Item p1", "count": 1}],
    }
