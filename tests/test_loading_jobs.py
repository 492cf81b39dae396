"""Test the stored output, atomicity and idempotency of the load and merge jobs."""

from __future__ import annotations

import csv
import io
import json
import re
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.awkward_shop import NAMES, CSV_EDGE_CASES
from tests.support import (
    LARGE_JOIN_CONF,
    NOON,
    assert_matches_sql,
    make_feed_row,
    make_event,
    executed_plans,
    make_log_entry,
    offer,
    product,
    collect_sorted,
    session_settings,
    sql_rows,
    stopping_at_publish,
    treating_small_keys_as_hot,
    user,
)
from winback.domain import CART, PURCHASE, VIEW
from winback.jobs import loading, merging, summaries
from winback.jobs.audit import CONSTRAINT_VIOLATIONS, audit
from winback.jobs.erasure import erase_idle_accounts
from winback.jobs.refresh import refresh
from winback.queries.journeys import load_journey_csv
from winback.queries.loading import INCREMENTAL_PAIR_COUNTS_SQL
from winback.sources.feeds import REJECTED_ROWS
from winback.sources.journey_csv import read_lines
from winback.sources.schemas import (
    CUSTOMER_JOURNEYS,
    EVENT_FEED,
    PRODUCT_FEED,
    SHOP_TABLES,
    USER_EVENTS,
    USER_FEED,
)
from winback.sources.store import Store
from winback.sources.tables import TableFolder

JOURNEY = (
    "c1,Made Up,Club,23-31,Coast,Banner,Spring,2025-01-31,3,1,1,0,0,12.5,60,"
    "Engaged,4,Retained,Add to Cart,Not Converted"
)


def snapshot_tables(store):
    return [
        collect_sorted(store.read(table)) for table in (*SHOP_TABLES, REJECTED_ROWS)
    ]


def test_full_load_overwrites_all_tables_atomically(spark, make_shop, make_store):
    store = make_store(users=[user("old")], sent_offers=[offer(1)])
    source = make_shop(
        user_feed=[
            make_feed_row(1, user(), name=None),
            make_feed_row(2, user(name="First")),
            make_feed_row(3, user(name="Second")),
        ],
        product_feed=[make_feed_row(1, product())] * 2,
        event_feed=[
            make_feed_row(7, make_event(VIEW)),
            make_feed_row(8, make_event(VIEW)),
            make_feed_row(9, make_event(VIEW, user_id="old")),
        ],
    )
    feeds = list(map(source.read, (USER_FEED, PRODUCT_FEED, EVENT_FEED)))
    before = snapshot_tables(store)
    with stopping_at_publish():
        loading.load_raw_feeds(store, *feeds)
    assert snapshot_tables(Store(spark, store.path)) == before

    loading.load_raw_feeds(store, *feeds)
    assert collect_sorted(store.users, "name") == [("First",)]
    assert collect_sorted(store.events, "event_id", "event_ts", "product_price") == [
        (7, NOON, Decimal(100)),
        (8, NOON, Decimal(100)),
    ]
    assert collect_sorted(store.offers) == []
    rejected = collect_sorted(store.read(REJECTED_ROWS))
    assert [row[:3] for row in rejected] == [
        ("event_feed", 9, "orphan"),
        ("user_feed", 1, "missing"),
        ("user_feed", 3, "duplicate_key"),
    ]
    assert json.loads(rejected[1][3]) == user(name=None)

    loaded = snapshot_tables(store)
    loading.load_raw_feeds(store, *feeds)
    assert snapshot_tables(store) == loaded


@pytest.mark.parametrize(
    ("merge", "feed"),
    [
        (merging.upsert_users, USER_FEED),
        (merging.upsert_products, PRODUCT_FEED),
        (merging.append_events, EVENT_FEED),
    ],
)
def test_merge_is_idempotent(spark, folders, merge, feed):
    source = TableFolder(spark, folders["awkward"])
    store = Store.working_copy(source)
    before = snapshot_tables(store)
    with stopping_at_publish(after=True):
        merge(store, source.read(feed))

    store = Store(spark, store.path)
    merged = snapshot_tables(store)
    assert merged[:4] != before[:4] and merged[4]
    merge(store, source.read(feed))
    assert snapshot_tables(store) == merged


def test_append_deduplicates_and_assigns_new_ids_including_late_events(
    make_shop, make_store
):
    existing = make_event(VIEW)
    old_ts = NOON - timedelta(days=400)
    store = make_store(
        users=[user()],
        products=[product()],
        user_events=[existing, make_event(CART, old_ts)],
    )
    feed = [
        make_feed_row(1, existing, product_price="1"),
        make_feed_row(2, make_event(CART, old_ts)),
        make_feed_row(3, make_event(VIEW, old_ts)),
        make_feed_row(4, make_event(CART)),
        make_feed_row(5, make_event(CART), event_ts="2025-03-20T12:00:00.000"),
    ]
    appended = merging.append_events(store, make_shop(event_feed=feed).read(EVENT_FEED))
    assert collect_sorted(appended, "row_id", "event_id") == [
        (3, existing["event_id"] + 2),
        (4, existing["event_id"] + 3),
    ]
    assert (
        len(set(collect_sorted(store.events, "event_id"))) == store.events.count() == 4
    )


def test_pair_activity_applies_each_batch_exactly_once(spark, folders, tmp_path):
    events = TableFolder(spark, folders["awkward"]).events
    with stopping_at_publish(2, after=True):
        summaries.update_pair_activity(Store(spark, tmp_path), events, batches=4)

    store = Store(spark, tmp_path)
    for _ in range(2):
        activity = summaries.update_pair_activity(store, events)
    assert_matches_sql(
        activity.drop("cart_value"), folders["awkward"], INCREMENTAL_PAIR_COUNTS_SQL
    )
    assert len(summaries.get_applied_batches(store, summaries.PAIR_ACTIVITY)) == 3


def test_pair_activity_accepts_out_of_order_batches_and_broadcasts_small_ones(
    spark, folders, tmp_path
):
    events = TableFolder(spark, folders["awkward"]).events
    store = Store(spark, tmp_path)
    for batch_filter in (
        "event_id > 2000",
        "event_id BETWEEN -9 AND 1000",
        "event_id BETWEEN 1001 AND 2000",
    ):
        summaries.update_pair_activity(store, events.filter(batch_filter))
    folders_before = set(store.folders(summaries.PAIR_ACTIVITY))
    with executed_plans(spark) as plans:
        activity = summaries.update_pair_activity(store, events)
    assert_matches_sql(
        activity.drop("cart_value"), folders["awkward"], INCREMENTAL_PAIR_COUNTS_SQL
    )
    assert (
        len(folders_before)
        > 1
        == len(folders_before - set(store.folders(summaries.PAIR_ACTIVITY)))
    )
    assert re.findall(r"(\w+Join) .*(LeftAnti|LeftSemi)", plans[-1]) == [
        ("BroadcastHashJoin", "LeftAnti"),
        ("BroadcastHashJoin", "LeftSemi"),
    ]


def test_refresh_is_atomic_and_rewrites_only_affected_partitions(
    spark, make_shop, tmp_path
):
    next_day = NOON + timedelta(days=1)
    old_ts = NOON - timedelta(days=30)
    incoming_events = [
        make_event(PURCHASE, next_day, "ann"),
        make_event(VIEW, next_day, "new"),
        make_event(VIEW, next_day, "nobody"),
    ]
    shop = make_shop(
        users=[user("ann"), user("bob")],
        products=[product(), product("p2")],
        user_events=[
            make_event(CART, user_id="ann"),
            make_event(VIEW, user_id="bob"),
            make_event(VIEW, NOON, "bob", "p2"),
        ],
        sent_offers=[offer(1, old_ts, "ann"), offer(2, user_id="ann")],
        user_feed=[make_feed_row(1, user("new"))],
        product_feed=[make_feed_row(1, product("p2", cost="99"))],
        event_feed=[
            make_feed_row(row_id, row) for row_id, row in enumerate(incoming_events)
        ],
    )
    store = Store(spark, tmp_path / "store")
    loading.import_tables(store, shop)
    before = snapshot_tables(store)
    files_before = {*store.events.inputFiles(), *store.offers.inputFiles()}
    with stopping_at_publish(6):
        refresh(store, shop)
    assert snapshot_tables(store) == snapshot_tables(Store(spark, store.path)) == before

    assert collect_sorted(refresh(store, shop)) == [
        ("ann", "p1", "ann@shop.test", 1, 1, 10.0, None, "withdrawn"),
        ("bob", "p2", "bob@shop.test", 0, 0, 5.0, 0.0, "changed"),
        ("new", "p1", "new@shop.test", 1, 0, None, 5.0, "opened"),
    ]
    (rewritten,) = files_before - {
        *store.events.inputFiles(),
        *store.offers.inputFiles(),
    }
    assert re.search("sent_offers.*2025-03-20", rewritten) and store.version == 2
    assert collect_sorted(store.offers, "offer_id", "conversion_timestamp") == [
        (1, None),
        (2, next_day),
    ]
    refreshed = snapshot_tables(store)
    assert (
        refresh(store, shop).isEmpty()
        and snapshot_tables(store) == refreshed
        and refreshed[-1][0][2] == "orphan"
    )


def test_erased_account_is_absent_from_all_output_files(spark, make_shop, tmp_path):
    run_at = NOON + timedelta(days=30)
    last_event = make_event(VIEW, NOON - timedelta(seconds=1), "idle", event_id=10**6)
    shop = make_shop(
        users=[user("idle"), user("active"), user("silent")],
        user_events=[
            last_event,
            make_event(VIEW, NOON, "active"),
            make_event(VIEW, NOON - timedelta(days=9), "unknown"),
        ],
        sent_offers=[offer(1, user_id="idle"), offer(2, user_id="active")],
        offer_conversions=[{"offer_id": offer_id} for offer_id in (1, 1, 2, None)],
        model_replies=[{"reply_id": 1, "user_id": "idle"}, {"reply_id": 2}],
        notification_log=[
            make_log_entry("SMS", to=recipient)
            for recipient in ("idle@shop.test", "n/a", "")
        ],
    )
    with stopping_at_publish():
        erase_idle_accounts(shop, Store(spark, tmp_path / "new"), run_at)
    for _ in range(2):
        store = Store(spark, tmp_path / "new")
        assert collect_sorted(erase_idle_accounts(shop, store, run_at)) == [
            ("model_replies", 2, 1, 1),
            ("notification_log", 3, 1, 2),
            ("offer_conversions", 4, 2, 2),
            ("sent_offers", 2, 1, 1),
            ("user_events", 3, 1, 2),
            ("users", 3, 1, 2),
        ]
    for file in (tmp_path / "new").rglob("*.parquet"):
        assert "idle" not in str(pq.read_table(file).to_pylist())

    second_store = Store.scratch(spark)
    assert (
        collect_sorted(erase_idle_accounts(store, second_store, run_at), "rows_removed")
        == [(0,)] * 6
    )
    with pytest.raises(ValueError, match="new store"):
        erase_idle_accounts(shop, Store.working_copy(shop), run_at)
    erase_idle_accounts(
        Store.working_copy(shop), third_store := Store.scratch(spark), run_at
    )
    assert third_store.highest_id(USER_EVENTS) == last_event["event_id"]


def test_erasure_uses_broadcast_join_for_hot_keys(spark, make_shop):
    old_ts = NOON - timedelta(days=40)
    user_ids = ["guest", "robot", "active", "idle"]
    visits = (
        [("guest", NOON)] * 100
        + [("robot", old_ts)] * 50
        + [("active", NOON), ("idle", old_ts)]
    )
    shop = make_shop(
        users=list(map(user, user_ids)),
        user_events=[make_event(VIEW, ts, user_id) for user_id, ts in visits],
    )
    store = Store.scratch(spark)
    with treating_small_keys_as_hot(spark), session_settings(
        spark, LARGE_JOIN_CONF
    ), executed_plans(spark) as plans:
        erase_idle_accounts(shop, store, NOON)
    assert collect_sorted(store.events.groupBy("user_id").count()) == [
        ("active", 1),
        ("guest", 100),
    ]
    (write_plan,) = [plan for plan in plans if f"{store.path}/user_events/" in plan]
    assert re.findall(r"(SortMergeJoin|BroadcastHashJoin).*LeftAnti", write_plan) == [
        "SortMergeJoin",
        "BroadcastHashJoin",
    ]


def test_audit_reports_second_of_three_occurrences_as_first_duplicate(make_store):
    ids_by_user = {"a": [1, 4, 9], "b": [2, 6], "c": [3]}
    store = make_store(
        user_events=[
            make_event(VIEW, user_id=user_id, event_id=event_id)
            for user_id in ids_by_user
            for event_id in ids_by_user[user_id]
        ]
    )
    assert ("event_repeated", 3, 4) in collect_sorted(audit(store))


def test_audit_reports_constraint_violations(make_store, caplog):
    store = make_store(
        users=[user(), user(), user("u2", email=None)],
        sent_offers=[offer(1, message_text=None)],
    )
    assert audit(store).count() == 9
    assert collect_sorted(
        store.read(CONSTRAINT_VIOLATIONS).filter("violations > 0")
    ) == [
        ("users", "not_null_email", 1),
        ("users", "primary_key", 1),
    ]
    assert "users breaks primary_key in 1 rows" in caplog.text


def parse_journey_line(line):
    """Parse a line with Python's CSV reader and return its load status and field values."""
    parsers = {
        "string": ("(?s).*", str),
        "int": ("-?[0-9]{1,9}", int),
        "double": ("-?[0-9]+([.][0-9]+)?", float),
        "date": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", date.fromisoformat),
    }

    def parse_cell(cell, field):
        pattern, convert = parsers[field.type]
        return convert(re.fullmatch(pattern, cell)[0]) if cell else None

    (cells,) = csv.reader([line])
    if len(cells) != 20:
        return "bad_shape", *[None] * 20
    try:
        return "loaded", *map(parse_cell, cells, CUSTOMER_JOURNEYS.fields)
    except (TypeError, ValueError):
        return "bad_value", *[None] * 20


def test_journey_parsing_matches_python_csv_reader(spark, make_shop, sample_data):
    def replace_cell(position, cell):
        cells, buffer = JOURNEY.split(","), io.StringIO()
        cells[position] = cell
        csv.writer(buffer).writerow(cells)
        return buffer.getvalue().removesuffix("\r\n")

    # Try deliberately malformed values in string, date, int and double columns, and in the first and last column.
    cells = [
        *NAMES,
        '"',
        '""',
        "#",
        "\\",
        'a\\"',
        " 3",
        "3.0",
        "-0",
        "2025-02-30",
        "1,204.50",
        'x"' * 50_000,
    ]
    lines = [
        replace_cell(position, cell)
        for position in (0, 1, 7, 8, 13, 19)
        for cell in cells
    ]
    lines += [
        replace_cell(position, cell) for position in (0, 19) for cell in CSV_EDGE_CASES
    ]
    lines += [
        JOURNEY + ",",
        JOURNEY.rpartition(",")[0],
        "," * 19,
        "," * 50_000,
        " ",
        JOURNEY.replace("Made Up", '""'),
    ]
    lines += [
        text
        for (text,) in sql_rows(
            sample_data / "sf0.01", "SELECT line_text FROM journey_lines"
        )
    ]
    shop = make_shop(
        journey_lines=[
            {"line_id": line_id, "file_name": "a.csv", "line_text": text}
            for line_id, text in enumerate(lines)
        ]
    )
    assert collect_sorted(load_journey_csv(spark, shop.path)) == [
        (line_id, *parse_journey_line(text))
        for line_id, text in enumerate(lines)
        if text and not text.startswith("Customer ID,")
    ]


def test_journey_load_overwrites_previous_load_and_survives_table_import(
    spark, make_shop, tmp_path
):
    malformed = JOURNEY.replace("Made Up", '"Made Up')
    (tmp_path / "sheet.csv").write_text(
        f"Customer ID,Customer Name\r\n{JOURNEY}\r\n\r\n{malformed}\r\n"
    )
    store = Store(spark, tmp_path / "store")
    for _ in range(2):
        loading.load_journeys(store, read_lines(spark, tmp_path / "sheet.csv"))
    loading.import_tables(store, make_shop())
    assert collect_sorted(store.read(CUSTOMER_JOURNEYS)) == [
        parse_journey_line(JOURNEY)[1:]
    ]
    assert collect_sorted(store.read(loading.BAD_JOURNEY_LINES).drop("line_id")) == [
        ("sheet.csv", malformed, "bad_shape")
    ]
