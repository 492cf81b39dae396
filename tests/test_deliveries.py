"""Test message dispatch, retries and notification log queries against hand-computed results."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from tests.support import (
    NOON,
    TICK,
    make_event,
    make_log_entry,
    offer,
    product,
    collect_sorted,
    session_settings,
    stopping_at_publish,
    user,
)
from winback.domain import PURCHASE
from winback.functions.times import DAY, HOUR
from winback.jobs.dispatch import DISPATCH_LOG, dispatch, to_delivery_receipts
from winback.jobs.loading import UNPARSED_LOG_TEXT, import_notification_log
from winback.jobs.redelivery import retry_failed_messages
from winback.operators.deliveries import build_retry_queue
from winback.plans.services import Service
from winback.queries import messaging
from winback.sources.schemas import NOTIFICATION_LOG
from winback.sources.store import Store
from winback.sources.text_log import ENTRY_TERMINATOR

FLAGS = ("email_ok", "sms_ok", "whatsapp_ok")


def test_failed_send_is_logged_with_own_timestamp_and_does_not_block_others(
    spark, make_store
):
    def send(offer_id, channel, address, subject, body):
        if channel == "whatsapp":
            raise ValueError(f"no such number: {address}")

    store = make_store(
        users=[user()],
        sent_offers=[offer(1), offer(2, channel="whatsapp"), offer(3, channel="push")],
    )
    started_at = datetime.now()
    log_df = dispatch(store, store.offers, NOON, Service(lambda: send, tasks=2))
    assert collect_sorted(
        to_delivery_receipts(log_df),
        "offer_id",
        "channel_tag",
        "subject",
        "body",
        "delivered",
    ) == [
        (1, "EMAIL", "🛒 Name u1, your product is waiting!", "Message 1", True),
        (2, "WHATSAPP-FAILED", None, "Message 2", False),
    ]
    timestamps = dict(collect_sorted(log_df, "offer_id", "logged_at"))
    assert timestamps[1] != timestamps[2] and all(
        started_at < ts < datetime.now() for ts in timestamps.values()
    )
    assert collect_sorted(messaging.notification_status(spark, store.path), *FLAGS) == [
        (True, None, False)
    ]
    assert collect_sorted(build_retry_queue(store.read(NOTIFICATION_LOG))) == [
        (
            "WHATSAPP",
            "n/a",
            "Message 2",
            1,
            timestamps[2],
            "no such number: whatsapp:n/a",
        )
    ]


def test_restarted_dispatch_sends_no_duplicates(spark, make_store, tmp_path):
    def send(offer_id, **message):
        Path(tmp_path, f"sent-{offer_id}").touch(exist_ok=False)

    store = make_store(sent_offers=map(offer, range(30)))
    sender = Service(lambda: send, tasks=2, rows_per_task=5)
    with stopping_at_publish(after=True):
        dispatch(store, store.offers, NOON, sender)
    assert 0 < len(list(tmp_path.glob("sent-*"))) < 30

    store = Store(spark, store.path)
    dispatch(store, store.offers, NOON, sender)
    assert len(list(tmp_path.glob("sent-*"))) == 30
    assert collect_sorted(store.read(DISPATCH_LOG), "offer_id", "channel_tag") == [
        (i, "EMAIL") for i in range(30)
    ]
    assert messaging.notification_dispatch(spark, store.path, sender).isEmpty()


def test_notification_status_reflects_log_entries(spark, make_shop):
    offers = [offer(i, product_id=f"p{i}") for i in range(1, 6)]
    entries = [
        make_log_entry("EMAIL", text="Message 1"),
        make_log_entry("EMAIL", text="Message 2", error="refused"),
        make_log_entry("EMAIL", NOON - DAY, text="Message 2"),
        make_log_entry("EMAIL", text="Message 3", error="refused"),
        make_log_entry("EMAIL", NOON + DAY, text="Message 3"),
        make_log_entry("EMAIL", NOON + DAY, text="Message 4"),
        make_log_entry("EMAIL", to="other@shop.test", text="Message 5"),
    ]
    shop = make_shop(users=[user()], sent_offers=offers, notification_log=entries)
    status_df = messaging.notification_status(spark, shop.path)
    assert collect_sorted(status_df, "product_id", *FLAGS) == [
        (f"p{i}", email_ok, None, None)
        for i, email_ok in enumerate([True, False, True, None, None], 1)
    ]


def test_recipient_is_unreachable_after_rejections_on_two_days_since_last_delivery(
    spark, make_shop
):
    def make_failures(recipient, error="recipient unknown"):
        return [
            make_log_entry("SMS", ts, recipient, error=error)
            for ts in (NOON, NOON + DAY)
        ]

    entries = [make_log_entry("SMS", NOON - HOUR, "dead"), *make_failures("dead")]
    entries += [
        make_log_entry("SMS", NOON + HOUR, "revived"),
        *make_failures("revived"),
    ]
    entries += [
        *make_failures(""),
        *make_failures("busy", "too many requests (429)"),
        *make_failures("slow", "gateway timed out"),
    ]
    assert collect_sorted(
        messaging.dead_addresses(spark, make_shop(notification_log=entries).path)
    ) == [("SMS", "dead", NOON.date(), 2, (NOON + DAY).date())]


def test_retry_sends_only_eligible_messages_and_keeps_failures_queued(make_shop):
    def fail_to_connect():
        raise ConnectionError("no connection")

    def send(**message):
        subject = "🛒 Name u1, your Item p1 is waiting!"
        assert list(message.values()) == [
            6,
            "email",
            "u1@shop.test",
            subject,
            "Message 1",
        ]

    offers = [
        offer(1),
        offer(6, message_text="Message 1"),
        offer(7, NOON - TICK, message_text="Message 1"),
    ]
    offers += [
        offer(2, converted=True),
        offer(3, product_id="p2"),
        offer(4, channel="sms"),
    ]
    entries = [
        make_log_entry("EMAIL", text=f"Message {i}", error="refused")
        for i in range(1, 5)
    ]
    shop = make_shop(
        users=[user()],
        products=[product()],
        sent_offers=offers,
        user_events=[make_event(PURCHASE, product_id="p2")],
        notification_log=[
            *entries,
            make_log_entry("SMS", to="", text="Message 5", error="refused"),
        ],
    )
    store = Store.working_copy(shop, NOTIFICATION_LOG)
    expected = [
        (6, "resent"),
        (2, "bought"),
        (3, "bought"),
        (None, "no_offer"),
        (None, "no_address"),
    ]
    for sender in (
        Service(fail_to_connect, tasks=1, reconnect_after=()),
        Service(lambda: send, tasks=1),
    ):
        rows = collect_sorted(
            retry_failed_messages(store, sender),
            "body",
            "offer_id",
            "outcome",
            "attempted_at",
        )
        assert [row[1:3] for row in rows] == expected and [
            bool(row[3]) for row in rows
        ] == [True, *[False] * 4]
    assert [
        row[1:]
        for row in collect_sorted(
            retry_failed_messages(store), "body", "offer_id", "outcome"
        )
    ] == expected[1:]
    assert (store.read(NOTIFICATION_LOG).count(), store.offers.count()) == (7, 6)


def test_text_log_import_round_trips_and_replaces_previous_import(
    spark, make_store, tmp_path
):
    def format_log(entries):
        template = "[{}] [{}] To: {}\n{}\n" + ENTRY_TERMINATOR + "\n"
        return "".join(
            template.format(ts.isoformat(), *fields) for ts, *fields in entries
        )

    bodies = [
        "",
        " padded\r\n\n",
        "🙂\nERROR: x",
        f"[{NOON.isoformat()}] [SMS] To: x",
        "─" * 61,
        "─" * 59,
        "\u2028\r",
    ]
    entries = [
        (NOON + TICK * i, "SMS", ["", " a] b\r"][i % 2], bodies[i % 7])
        for i in range(300)
    ]
    # Intentionally malformed input: a truncated terminator, an invalid date, and a message that terminates an entry.
    truncated = format_log(entries[2:3])[:-9]
    invalid_date = format_log(entries[:1]).replace("03-20", "02-30")
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a 1+.log").write_bytes(
        (format_log(entries[:200]) + truncated).encode()
    )
    (tmp_path / "logs" / "b.log").write_bytes(
        (f"{invalid_date}{ENTRY_TERMINATOR}\n{format_log(entries[200:])}").encode()
    )

    store = make_store(sent_offers=[offer(1)])
    dispatch(store, store.offers, NOON)
    for max_partition_bytes in (10**8, 1999):
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
        ):
            assert (
                collect_sorted(import_notification_log(store, tmp_path / "logs"))
                == entries
            )
    assert store.read(NOTIFICATION_LOG).count() == 301
    assert collect_sorted(store.read(UNPARSED_LOG_TEXT)) == [
        ("a 1+.log", truncated),
        ("b.log", "[2025-02-30T12:00:00] [SMS] To: \n"),
    ]


def test_message_rule_audit_ignores_symbols_in_product_name(spark, make_shop):
    expected_by_text = {
        "Ann, 10% off 100% Wool*. Yes, 10.0%!": (True, True, True, 2, False, True),
        "ann: 5% off Wool... A. B? C! `D`.": (False, False, False, 5, True, False),
        "Ann, no DISCOUNT on 100% Wool*\n# Sorry": (True, True, False, 0, True, False),
    }
    message_types = ["discount", "discount", "nudge"]
    offers = [
        offer(i, message_text=text, message_type=message_types[i])
        for i, text in enumerate(expected_by_text)
    ]
    offers += [
        offer(3, NOON, "stranger", "unlisted", message_text="10%"),
        offer(4, message_text=None),
    ]
    shop = make_shop(
        users=[user(name="\tAnn Lee")],
        products=[product(name="100% Wool*")],
        sent_offers=offers,
    )
    assert [
        row[1:]
        for row in collect_sorted(messaging.message_rule_audit(spark, shop.path))
    ] == [
        *expected_by_text.values(),
        (None, None, True, 0, False, True),
    ]


def test_system_prompts_include_message_rules(spark, make_shop):
    shop = make_shop(sent_offers=[offer(1), offer(2, message_type="nudge")])
    (_, discount_prompt), (_, nudge_prompt) = collect_sorted(
        messaging.offer_prompts(spark, shop.path), "offer_id", "system_prompt"
    )
    for rule in (
        "first name",
        "name the product",
        "at most four sentences",
        "without markdown",
    ):
        assert rule in discount_prompt and rule in nudge_prompt
    assert (
        "exact discount percentage" in discount_prompt
        and "Do not mention any discount" in nudge_prompt
    )
