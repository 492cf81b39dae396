"""Test parsing of LLM briefing replies against Python's JSON parser."""

from __future__ import annotations

import json

from tests.support import NOON, collect_sorted, sql_rows
from winback.queries.dashboard import briefing_reply_parse

# Synthetic replies, most of them intentionally malformed.
REPLIES = [
    None,
    "",
    " [ ] ",
    "```json\n[]",
    '```[{"title": "fence never closed"}]',
    '```json [{"title": "first"}] ``` and ```json [{"title": "second"}]```',
    '```JSON\n[{"title": "wrong tag"}]\n```',
    '``` json\n[{"title": "late tag"}]\n```',
    '[{"title": "a ``` inside"}]',
    '\N{NO-BREAK SPACE}[{"impact": "sky-HIGH"}, {}]\n',
    '[{"title": "trailing prose"}] Hope this helps!',
    '[{"title": "closes early"}]]',
    '[{"title": "two"}], [{"title": "arrays"}]',
    '{"title": "lone object"}',
    '"[{}]"',
    "[{'title': 'single quotes'}]",
    '[{"title": "trailing comma"},]',
    '[{"title": "then a null"}, null]',
    '[{}, {}, {}, {}, "fifth is no object"]',
    '[[{"title": "nested"}]]',
    '[{"title": "old", "title": "new", "Title": "other", "impact": null}]',
    '[{"priority": 2.0}, {"priority": "2"}, {"priority": true}, {"priority": -3}, {"priority": 5}]',
    '[{"priority": 99999999999}, {"priority": null}, {"priority": [1]}, {"priority": 1e0}]',
]


def expected_rows(reply):
    text = (reply or "").strip()
    if text.startswith("```"):
        text = text[3:].partition("```")[0].removeprefix("json")
    try:
        cards = json.loads(text)
    except ValueError:
        cards = None
    if (
        not cards
        or not isinstance(cards, list)
        or not all(isinstance(card, dict) for card in cards)
    ):
        yield 0, "empty" if cards == [] else "fallback", *[None] * 8
        return
    for position, card in enumerate(cards[:4], start=1):
        text_fields = map(
            card.get, ["icon", "title", "description", "impact", "confidence"]
        )
        priority = (
            card["priority"]
            if type(card.get("priority")) is int and abs(card["priority"]) < 2**31
            else None
        )
        impact_class = (
            "high" if "high" in (card.get("impact") or "").lower() else "medium"
        )
        yield position, "parsed", *text_fields, priority, card.get(
            "action"
        ), impact_class


def test_parsed_cards_match_python_json_parser(spark, make_shop, sample_data):
    sample_replies = sql_rows(
        sample_data / "sf0.01",
        "SELECT reply FROM model_replies WHERE kind = 'briefing'",
    )
    replies = list(enumerate([*REPLIES, *(reply for (reply,) in sample_replies)]))
    rows = [
        {"reply_id": reply_id, "kind": "briefing", "replied_at": NOON, "reply": reply}
        for reply_id, reply in replies
    ]
    shop = make_shop(
        model_replies=[
            *rows,
            {"reply_id": -1, "kind": "message", "replied_at": NOON, "reply": "[{}]"},
        ]
    )
    assert collect_sorted(briefing_reply_parse(spark, shop.path)) == [
        (reply_id, *row) for reply_id, reply in replies for row in expected_rows(reply)
    ]
