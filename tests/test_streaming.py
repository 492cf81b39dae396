"""Streams fed out of order, in several batches, with stops in between, must end with the batch result."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    NOON,
    TICK,
    add_parquet_file,
    assert_matches_sql,
    make_feed_row,
    make_event,
    make_log_entry,
    product,
    collect_sorted,
    stopping_at_publish,
    user,
)
from winback.domain import CART, PURCHASE, VIEW
from winback.functions.times import DAY, HOUR
from winback.jobs.loading import import_tables
from winback.queries import streams
from winback.sources.feeds import REJECTED_ROWS
from winback.sources.schemas import (
    EVENT_FEED,
    NOTIFICATION_LOG,
    SENT_OFFERS,
    USER_EVENTS,
)
from winback.sources.store import Store
from winback.sources.tables import TableFolder
from winback.streaming import (
    cart_alerts,
    delivery_health,
    event_ingest,
    hourly_funnel,
    live_offers,
    offer_conversions,
)

JOBS = {
    event_ingest: ([EVENT_FEED], streams.INGESTED_EVENTS_SQL),
    hourly_funnel: ([USER_EVENTS], streams.HOURLY_FUNNEL_SQL),
    cart_alerts: ([USER_EVENTS], streams.CART_ALERTS_SQL),
    live_offers: ([USER_EVENTS], streams.LIVE_OFFERS_SQL),
    offer_conversions: ([SENT_OFFERS, USER_EVENTS], streams.OFFER_MATCHES_SQL),
    delivery_health: ([NOTIFICATION_LOG], streams.DELIVERY_HEALTH_SQL),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__.rpartition(".")[2])
def test_order_batches_and_stops_do_not_matter(spark, make_shop, tmp_path, job):
    streamed, statement = JOBS[job]
    # The jobs that rewrite parts of a table get many batches, so that each part is rewritten again and again.
    batches = 17 if job in (cart_alerts, live_offers, delivery_health) else 3
    tables = generate_edge_case_tables(seed=2)
    shop = make_shop(users=tables["users"], products=tables["products"])
    shuffled = {
        table: Random(3).sample(tables[table.name], len(tables[table.name]))
        for table in streamed
    }

    def deliver(third):
        for table, rows in shuffled.items():
            for batch in range(third, batches, 3):
                add_parquet_file(shop.path, table, rows[batch::batches])

    def catch_up():
        lookups = [shop] if job in (event_ingest, live_offers) else []
        inputs = [shop.stream(table, files_per_batch=1) for table in streamed]
        running = job.start(*inputs, *lookups, Store(spark, tmp_path / "store"))
        running.awaitTermination()
        assert not any(
            progress["stateOperators"] for progress in running.recentProgress
        )

    deliver(0)
    with stopping_at_publish(after=True):
        catch_up()
    deliver(1)
    with stopping_at_publish():
        catch_up()
    deliver(2)
    catch_up()

    store = Store(spark, tmp_path / "store")
    assert (
        store.version
        == len(list(Path(shop.path, f"{streamed[0].name}.parquet").iterdir()))
        > batches
    )
    assert_matches_sql(job.read(store), shop.path, statement)


def test_an_alert_falls_due_and_a_late_purchase_withdraws_it(
    spark, make_shop, tmp_path
):
    shop = make_shop()
    store = Store(spark, tmp_path / "store")

    def alerts_after(*events):
        add_parquet_file(shop.path, USER_EVENTS, events)
        cart_alerts.start(shop.stream(USER_EVENTS), store).awaitTermination()
        return cart_alerts.read(store).count()

    assert (
        alerts_after(make_event(CART), make_event(VIEW, NOON + HOUR - TICK, "u2")) == 0
    )
    assert alerts_after(make_event(VIEW, NOON + timedelta(days=5), "u2")) == 1
    assert alerts_after(make_event(PURCHASE, NOON + HOUR)) == 0


def test_a_bad_row_is_quarantined_once_however_often_it_comes(
    spark, make_shop, tmp_path
):
    bad = make_feed_row(1, make_event(VIEW), product_price="tbd")
    shop = make_shop(event_feed=[bad, bad])
    store = Store(spark, tmp_path / "store")
    add_parquet_file(shop.path, EVENT_FEED, [bad])
    event_ingest.start(
        shop.stream(EVENT_FEED, files_per_batch=1), shop, store
    ).awaitTermination()
    assert collect_sorted(store.read(REJECTED_ROWS), "row_id", "reason") == [
        (1, "malformed")
    ]
    assert event_ingest.read(store).isEmpty()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (cart_alerts, cart_alerts.CART_TIMERS),
        (live_offers, live_offers.LIVE_PAIRS),
        (delivery_health, delivery_health.DELIVERY_HEALTH),
    ],
    ids=["cart_alerts", "live_offers", "delivery_health"],
)
def test_a_late_row_rewrites_only_its_own_part(spark, make_shop, tmp_path, job, table):
    shop = make_shop(users=[user()], products=[product()])
    store = Store(spark, tmp_path / "store")
    (streamed,), _ = JOBS[job]

    def folders_after(*times):
        rows = [
            {**make_event(CART, time, f"u{time.day}"), **make_log_entry("SMS", time)}
            for time in times
        ]
        add_parquet_file(shop.path, streamed, rows)
        job.start(
            shop.stream(streamed), *[shop] * (job is live_offers), store
        ).awaitTermination()
        return set(store.folders(table))

    before = folders_after(*(NOON + DAY * number for number in range(6)))
    after = folders_after(NOON + TICK)
    assert len(before) > 2 and len(before - after) == len(after - before) == 1


def test_a_store_can_be_streamed(spark, folders, tmp_path):
    import_tables(Store(spark, tmp_path), TableFolder(spark, folders["awkward"]))
    assert_matches_sql(
        streams.stream_hourly_funnel(spark, tmp_path),
        folders["awkward"],
        streams.HOURLY_FUNNEL_SQL,
    )
    assert streams.stream_delivery_health(spark, tmp_path).isEmpty()
