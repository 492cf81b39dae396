"""The executive briefing: four insight cards, generated by an LLM or rendered from templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    inline,
    lit,
    md5,
    posexplode_outer,
    regexp_replace,
    schema_of_variant,
    size,
    split_part,
    to_json,
    transform,
    try_variant_get,
    when,
)

from winback.functions.numbers import format_plain_decimal, format_with_commas
from winback.functions.records import make_struct
from winback.functions.text import render_template, strip_whitespace

CARD_FIELDS = (
    "icon",
    "title",
    "description",
    "impact",
    "confidence",
    "priority",
    "action",
)
MAX_CARDS = 4

# Fallback cards for when no model reply is available. Descriptions are templates with KPI placeholders.
CARD_TEMPLATES = [
    {
        "priority": 1,
        "icon": "$",
        "title": "Revenue Performance",
        "impact": "HIGH IMPACT",
        "confidence": "90%",
        "description": "Revenue of ${revenue} is ${gap} {side} the ${revenue_target} target "
        "({revenue_achievement}% achievement).",
        "action": "Set this period's conversion and retention goals by the distance to the target.",
    },
    {
        "priority": 2,
        "icon": "funnel",
        "title": "Funnel Bottleneck Analysis",
        "impact": "HIGH IMPACT",
        "confidence": "85%",
        "description": "Cart abandonment rate is {abandonment_rate}%. {abandoners} users added items to cart "
        "but did not purchase, representing ${revenue_at_risk} in at-risk revenue.",
        "action": "Remove obstacles between cart and payment, and follow up every abandoned cart with an offer.",
    },
    {
        "priority": 3,
        "icon": "target",
        "title": "Offer Conversion Effectiveness",
        "impact": "MEDIUM IMPACT",
        "confidence": "80%",
        "description": "{total_offers_sent} offers sent across 3 channels resulted in {total_conversions} conversions. "
        "ROAS stands at {roas}x, indicating strong notification ROI.",
        "action": "Move budget to the discount levels and channels that convert best.",
    },
    {
        "priority": 4,
        "icon": "chart",
        "title": "Recovery Opportunity",
        "impact": "MEDIUM IMPACT",
        "confidence": "75%",
        "description": "Estimated recovery potential of ${recovery_low} to ${recovery_high} from at-risk revenue "
        "through targeted retention campaigns.",
        "action": "Begin with the shoppers who left during checkout; they are the closest to buying.",
    },
]

BRIEFING_SYSTEM_PROMPT = "You advise the management of an online shop on its figures. Answer in valid JSON and nothing else."
BRIEFING_PROMPT_TEMPLATE = """Write the executive briefing for the shop described below.

Sales
- Revenue is ${revenue}, or {revenue_achievement}% of the ${revenue_target} target.
- Of {total_users} users, {purchasers} bought something ({cvr}%) and {abandoners} abandoned their cart.
- {abandonment_rate}% of the users with a cart never bought, which puts ${revenue_at_risk} at risk.

Campaigns
- {total_offers_sent} offers led to {total_conversions} conversions; the return on message spend is {roas}x.

Details, as JSON
- Users per funnel stage: {funnel}
- Drop-off between stages: {dropoffs}
- Most abandoned products: {top_abandoned_products}
- Users per intent tier: {segments}

Reply with a JSON array of exactly 4 insights, without markdown or commentary. Each is an object with:
- "icon": whichever of "$", "funnel", "target" and "chart" fits best
- "title": a few words
- "description": two or three sentences of analysis
- "impact": "HIGH IMPACT" or "MEDIUM IMPACT"
- "confidence": a percentage as text, such as "80%"
- "priority": a whole number from 1 (most urgent) to 4
- "action": one concrete next step"""

_CODE_FENCE = "```"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def render_template_cards() -> Column:
    """Render the card templates from the metrics row as an array of structs."""
    metrics = _format_metrics()
    rendered_cards = [
        card | {"description": render_template(card["description"], metrics)}
        for card in CARD_TEMPLATES
    ]
    return array(
        *(
            make_struct(**{name: card[name] for name in CARD_FIELDS})
            for card in rendered_cards
        )
    )


def build_template_briefing(metrics: DataFrame) -> DataFrame:
    """Return one row per rendered template card."""
    return metrics.select(inline(render_template_cards())).select(*CARD_TEMPLATES[0])


def with_briefing_prompts(overview: DataFrame) -> DataFrame:
    """Add the briefing's ``system_prompt`` and ``user_prompt`` columns to the dashboard overview."""
    details = {
        name: to_json(name)
        for name in ("funnel", "dropoffs", "top_abandoned_products", "segments")
    }
    user_prompt = render_template(BRIEFING_PROMPT_TEMPLATE, _format_metrics() | details)
    return overview.withColumns(
        {"system_prompt": lit(BRIEFING_SYSTEM_PROMPT), "user_prompt": user_prompt}
    )


def with_reply_cards(df: DataFrame, reply_column: str) -> DataFrame:
    """Add a ``cards`` column with the first four cards parsed from the model reply.

    The reply must be a JSON array of objects, optionally in a code fence; otherwise ``cards`` is null.
    """
    stripped = col("bare")
    payload = col("payload")
    fence_content = regexp_replace(
        split_part(stripped, lit(_CODE_FENCE), lit(2)), r"\Ajson", ""
    )
    df = df.withColumn("bare", strip_whitespace(col(reply_column)))
    df = df.withColumn(
        "payload",
        when(stripped.startswith(_CODE_FENCE), fence_content).otherwise(stripped),
    )

    lenient_schema = ", ".join(
        f"{name}: {'variant' if name == 'priority' else 'string'}"
        for name in CARD_FIELDS
    )
    df = df.withColumn(
        "cards",
        from_json(payload, f"array<struct<{lenient_schema}>>", _STRICT_JSON_OPTIONS),
    )
    is_valid = _is_one_json_array(payload) & forall(
        "cards", lambda card: card.isNotNull()
    )
    cards = transform(
        F.slice("cards", 1, MAX_CARDS),
        lambda card: card.withField("priority", _variant_to_int(card["priority"])),
    )
    return df.withColumn("cards", when(is_valid, cards)).drop("bare", "payload")


def parse_recorded_cards(model_replies: DataFrame) -> DataFrame:
    """Parse recorded briefing replies into one row per card.

    A reply without cards yields a single row with ``item_no`` 0 and outcome ``empty``, or ``fallback`` if invalid.
    """
    cards, card = col("cards"), col("card")
    briefings = with_reply_cards(
        model_replies.filter(col("kind") == "briefing"), "reply"
    )
    outcome = (
        when(cards.isNull(), "fallback")
        .when(size(cards) == 0, "empty")
        .otherwise("parsed")
    )
    exploded = briefings.select(
        "reply_id",
        outcome.alias("outcome"),
        posexplode_outer(cards).alias("position", "card"),
    )
    impact_class = when(card["impact"].rlike("(?i)high"), "high").when(
        card.isNotNull(), "medium"
    )
    item_no = coalesce(col("position") + 1, lit(0))
    return exploded.select(
        "reply_id",
        item_no.alias("item_no"),
        "outcome",
        "card.*",
        impact_class.alias("impact_class"),
    )


def _format_metrics() -> dict[str, Column]:
    amounts = (
        "revenue",
        "revenue_target",
        "revenue_at_risk",
        "recovery_low",
        "recovery_high",
        "roas",
    )
    percentages = ("revenue_achievement", "cvr", "abandonment_rate")
    counts = (
        "total_users",
        "purchasers",
        "abandoners",
        "total_offers_sent",
        "total_conversions",
    )
    return {
        **{name: format_with_commas(col(name)) for name in amounts},
        **{name: format_plain_decimal(col(name)) for name in percentages},
        **{name: col(name).cast("string") for name in counts},
        "gap": format_with_commas(F.abs("revenue_gap")),
        "side": when(col("revenue_gap") >= 0, "above").otherwise("below"),
    }


def _is_one_json_array(text: Column) -> Column:
    """Return whether the text is a single JSON array with no trailing content.

    ``from_json`` accepts a single object as an array and ignores anything after the first value. The text must
    therefore start with ``[`` and still parse with a sentinel appended directly after it. The sentinel is the text's
    own MD5 hash, which the text cannot contain.
    """
    sentinel = md5(text)
    parsed = from_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return text.rlike(r"\A\s*\[") & (get(parsed, 1) == sentinel)


def _variant_to_int(value: Column) -> Column:
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "int")
    )
