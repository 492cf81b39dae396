"""Generate a small synthetic shop dataset with frequent edge cases.

Timestamps lie on a coarse grid with one microsecond of jitter, so ties and exact boundaries (half an hour, an hour,
seven days, midnight, a cutoff) occur often. Some fall into New York's daylight-saving gap. The data is skewed, with
one user accounting for a third of the rows. Malformed strings are intentional.
"""

from __future__ import annotations

import itertools
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import TICK, make_feed_row, make_event, offer, product, user
from winback.domain import CART, CHANNELS, CHECKOUT, PURCHASE, REMOVE, VIEW

NAMES = [
    "",
    " padded ",
    'Quote "me", please',
    "two\nlines",
    "back\\slash\r\n",
    "{name} 100% %s",
    "Émile 🙂",
    "ｚ",
    "twin",
    "twin",
]
CSV_EDGE_CASES = list(
    map("".join, itertools.product('a ,"\\#\r\n\t\0\N{BYTE ORDER MARK}', repeat=3))
)
CATEGORIES = ["Tools", "Tools", "tools", "Tools ", "", "Café", "🙂", "ｚ"]
PRICES = [
    ("50", "100"),
    ("72", "100"),
    ("76", "100"),
    ("68", "100"),
    ("80", "100"),
    ("5", "0"),
    ("9", "3"),
    ("3", "32"),
]
DAYS = [
    (2, 20),
    (2, 27),
    (3, 2),
    (3, 9),
    (3, 10),
    (3, 11),
    (3, 16),
    (3, 18),
    (3, 24),
    (3, 25),
    (3, 30),
    (3, 31),
    (4, 1),
]
MINUTES = [0, 20, 30, 60, 90, 120, 150, 180, 210, 9 * 60, 23 * 60 + 30]
BAD_PRICES = ["tbd", "", " 12", "12.", "1.234", "1e3", "123456789", "12\n", "+5", "١٢"]
BAD_TIMES = [
    "2025-02-30T10:00:00",
    "2025-04-01",
    "2025-04-01 10:00:00",
    "2025-04-01T24:00:00",
    "2025-04-01T10:00:60",
    "2025-04-01T10:00:00.1234567",
    "2025-04-01T10:00:00Z",
    "0000-01-01T00:00:00",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    users = _generate_users(rng)
    products = _generate_products(rng)
    events = _generate_events(rng)
    offers = _generate_offers(rng)
    return {
        "users": users,
        "products": products,
        "user_events": events,
        "sent_offers": offers,
        "user_feed": _generate_feed(
            rng,
            rng.choices(users, k=30) + _generate_users(rng) + [user("newcomer")],
            {},
        ),
        "product_feed": _generate_feed(
            rng,
            rng.choices(products, k=20)
            + _generate_products(rng)
            + [product("novelty", "-1.5", "12")],
            {"cost_price": BAD_PRICES, "selling_price": BAD_PRICES},
        ),
        "event_feed": _generate_feed(
            rng,
            rng.choices(events[:30] + _generate_events(rng)[:120], k=300),
            {"product_price": BAD_PRICES, "event_ts": BAD_TIMES},
        ),
        "offer_conversions": _generate_confirmations(rng, offers),
        "notification_log": _generate_notification_log(rng, users),
        "model_replies": _generate_replies(rng),
        "customer_journeys": _generate_journeys(rng),
        "discount_trial": _generate_trial_assignments(rng),
    }


def _random_timestamp(rng: Random, days: list[tuple[int, int]] = DAYS) -> datetime:
    return (
        datetime(2025, *rng.choice(days))
        + timedelta(minutes=rng.choice(MINUTES))
        + TICK * rng.choice([0, 0, 0, 1, -1])
    )


def _random_pair(rng: Random) -> tuple[str, str]:
    user_id = (
        "u0"
        if rng.random() < 1 / 3
        else rng.choice([*(f"u{i}" for i in range(34)), ""])
    )
    return user_id, f"p{int(rng.random() ** 2 * 18)}"


def _generate_users(rng: Random) -> list[dict]:
    emails = [
        "",
        "junk",
        "junk",
        " Twin@shop.test ",
        "twin@SHOP.test",
        "É@shop.test",
        "é@shop.test",
        "\ttwin@shop.test",
    ]
    phones = [
        "",
        "123456",
        "123456",
        "+1 (555) 010-0",
        "whatsapp:+15550100",
        "WhatsApp:5550199",
        "5550199",
    ]
    return [
        user(
            f"u{i}",
            name=rng.choice(NAMES),
            email=rng.choice(emails) if i < 14 else f"chain{i // 2}@shop.test",
            phone=rng.choice(phones) if i < 14 else f"+999000{(i + 1) // 2}",
        )
        for i in range(30)
    ]


def _generate_products(rng: Random) -> list[dict]:
    return [
        product(
            f"p{i}",
            *PRICES[i % len(PRICES)],
            name=rng.choice(NAMES),
            category=rng.choice(CATEGORIES[:4]),
        )
        for i in range(16)
    ]


def _generate_events(rng: Random) -> list[dict]:
    base_event_types = [VIEW] * 12 + [CART] * 4 + [CHECKOUT] * 2 + [REMOVE, "Purchase"]
    rows = []
    for _ in range(220):
        user_product = _random_pair(rng)
        days = rng.sample(DAYS, 2)
        event_types = base_event_types + [PURCHASE] * rng.choice([0, 0, 0, 8])
        for _ in range(rng.choice([1, 2, 4, 8, 24])):
            overrides = {
                "session_id": rng.choice(["s1", "s1", "s2", "s3"]),
                "product_price": Decimal(
                    rng.choice(["0", "10", "10", "19.99", "-4.5", "250.25"])
                ),
                "product_category": rng.choice(CATEGORIES),
            }
            rows.append(
                make_event(
                    rng.choice(event_types),
                    _random_timestamp(rng, days),
                    *user_product,
                    **overrides,
                )
            )
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return [{**row, "event_id": 3 * i - 10} for i, row in enumerate(rows)]


def _generate_offers(rng: Random) -> list[dict]:
    rows = []
    for _ in range(220):
        user_product = _random_pair(rng)
        sent_at = _random_timestamp(rng)
        for channel in rng.sample([*CHANNELS, "push", "Email"], rng.randint(1, 4)):
            overrides = {
                "discount_applied": rng.choice([0.0, 0.0, 5.0, 10.0, 15.0, 7.5, -5.0]),
                "message_type": rng.choice(["discount", "nudge", "Discount"]),
                "message_text": rng.choice([None, *NAMES]),
                "converted": rng.random() < 0.2,
                "conversion_timestamp": rng.choice([None, None, sent_at]),
            }
            rows.append(
                offer(
                    len(rows) + 1, sent_at, *user_product, channel=channel, **overrides
                )
            )
    return rows


def _generate_feed(
    rng: Random, rows: list[dict], bad_values: dict[str, list[str]]
) -> list[dict]:
    feed = []
    for row_id, row in enumerate(rows):
        column = rng.choice(
            [name for name in row if name != "event_id"] + list(bad_values)
        )
        values = bad_values.get(
            column,
            [
                "🙂" * length
                for length in (30, 31, 36, 37, 100, 101, 120, 121, 200, 201)
            ],
        )
        overrides = {column: rng.choice([None, *values])} if rng.random() < 0.35 else {}
        feed.append(make_feed_row(row_id, row, **overrides))
    return feed + rng.choices(feed, k=len(feed) // 4)


def _generate_confirmations(rng: Random, offers: list[dict]) -> list[dict]:
    rows = [
        {
            "offer_id": sent_offer["offer_id"],
            "converted_at": sent_offer["sent_at"]
            + rng.choice([-TICK, 0 * TICK, timedelta(days=2)]),
        }
        for sent_offer in rng.choices(offers[:120], k=150)
    ]
    unmatched_rows = [
        {"offer_id": len(offers) + i, "converted_at": datetime(2025, 4, 2)}
        for i in range(1, 9000)
    ]
    return (
        rows
        + unmatched_rows
        + [
            {"offer_id": None, "converted_at": datetime(2025, 4, 2)},
            {"offer_id": 130, "converted_at": None},
        ]
    )


def _generate_notification_log(rng: Random, users: list[dict]) -> list[dict]:
    tags = [
        "EMAIL",
        "EMAIL-FAILED",
        "SMS",
        "SMS-FAILED",
        "SMS-FAILED",
        "sms-FAILED",
        "SMS-FAILED-FAILED",
        "-FAILED",
    ]
    error_suffixes = [
        "",
        "",
        "\nERROR: timeout",
        "\nERROR: ",
        "\nERROR: one\nERROR: two\nlines",
        " ERROR: inline",
    ]
    rows = [
        {
            "logged_at": _random_timestamp(rng, DAYS[3:5])
            + timedelta(minutes=rng.choice([0, 5])),
            "channel_tag": rng.choice(tags),
            "recipient": rng.choice(users[:3])[rng.choice(["email", "phone"])],
            "message": rng.choice(NAMES[:5]) + rng.choice(error_suffixes),
        }
        for _ in range(700)
    ]
    rare_recipient_rows = [
        {
            **row,
            "recipient": f"rare{i % 12}",
            "logged_at": _random_timestamp(rng, DAYS[3:]),
        }
        for i, row in enumerate(rows[:200])
    ]
    return rows + rare_recipient_rows + rng.choices(rows, k=100)


def _generate_replies(rng: Random) -> list[dict]:
    texts = [
        None,
        "",
        " \n",
        "plain",
        "\N{NO-BREAK SPACE} in  side\N{IDEOGRAPHIC SPACE}\t",
        "\N{ZERO WIDTH SPACE}kept",
    ]
    return [
        {
            "reply_id": reply_id,
            "kind": rng.choice(["message", "message", "Message"]),
            **dict(zip(["user_id", "product_id"], _random_pair(rng))),
            "replied_at": datetime(2025, 4, 1, rng.choice([7, 8])),
            "reply": rng.choice(texts),
        }
        for reply_id in range(500)
    ]


def _generate_journeys(rng: Random) -> list[dict]:
    flags = ["product_viewed", "add_to_cart", "checkout_started", "purchase_completed"]
    rows = [
        {
            "customer_id": rng.choice([None, *(f"c{i}" for i in range(60))]),
            **{
                column: rng.choice([None, "a", "A"])
                for column in (
                    "customer_segment",
                    "acquisition_channel",
                    "campaign_name",
                )
            },
            **{flag: rng.choice([None, 0, 1, 1, 2]) for flag in flags},
            "website_visit_date": rng.choice(
                [None, date(2025, 2, 28), date(2025, 3, 1)]
            ),
            "page_views": rng.choice([None, -3, 4, 2**31 - 1]),
            "purchase_value": rng.choice(
                [None, float("nan"), float("inf"), float("-inf"), -2.5, 10.1]
            ),
            "bounce_status": rng.choice([None, "Bounced", "bounced", "Engaged"]),
            "funnel_stage": rng.choice([None, "Add to Cart", "PURCHASE COMPLETED"]),
            "conversion_status": rng.choice(
                [None, "Converted", "converted", "Not Converted"]
            ),
            "customer_feedback_score": rng.choice([None, 1, 5, -(2**31)]),
            "customer_retention_status": rng.choice(
                [None, "Churned", "churned", "Retained"]
            ),
        }
        for _ in range(150)
    ]
    return rows + rows[:20]


def _generate_trial_assignments(rng: Random) -> list[dict]:
    arms = [(True, 0.0), (True, 5.0), (False, 0.0), (False, 10.0)]
    return [
        {
            "trial_id": trial_id,
            **dict(
                zip(
                    ["user_id", "product_id", "held_out", "discount_applied"],
                    _random_pair(rng) + rng.choice(arms),
                )
            ),
            "assigned_at": _random_timestamp(rng),
            "bought": rng.choice([None, True, False, False]),
        }
        for trial_id in range(400)
    ]
