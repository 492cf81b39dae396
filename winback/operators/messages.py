"""Build offer messages from templates or language model responses, and add per-channel delivery fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, desc, lit, when

from winback.domain import CHANNELS, EMAIL, PAIR_KEY, PROMPT_COLUMNS, WHATSAPP
from winback.functions.text import strip_whitespace
from winback.functions.wording import (
    email_subject,
    system_prompt,
    template_message,
    user_prompt,
)
from winback.operators.behaviour import with_details
from winback.operators.deliveries import recipient
from winback.plans.joins import first_per_key

MODEL = "model"
TEMPLATE = "template"

WHATSAPP_PREFIX = "whatsapp:"


def render_template_messages(
    sent_offers: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Render the template message for each stored offer, regardless of the text originally sent."""
    return with_details(sent_offers, users, products, "left").select(
        "offer_id", template_message().alias("message")
    )


def build_prompts(
    sent_offers: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Build prompts for offers deduplicated across channels and resends, keeping the lowest ``offer_id``."""
    deduped = sent_offers.groupBy(*PAIR_KEY, "message_type", "discount_applied").agg(
        F.min("offer_id").alias("offer_id")
    )
    return with_prompts(with_details(deduped, users, products, "left")).select(
        "offer_id", *PAIR_KEY, *PROMPT_COLUMNS
    )


def with_prompts(offers: DataFrame) -> DataFrame:
    """Add the ``system_prompt`` and ``user_prompt`` used to generate each offer's message."""
    return offers.withColumns(
        {"system_prompt": system_prompt(), "user_prompt": user_prompt()}
    )


def with_messages(offers: DataFrame) -> DataFrame:
    """Add ``message_text`` and its ``origin`` from the model's ``answer``, falling back to the template if null."""
    return _with_template_fallback(offers, "answer").drop("answer", "model_text")


def with_recorded_messages(offers: DataFrame, model_replies: DataFrame) -> DataFrame:
    """Like :func:`with_messages`, but use each pair's latest recorded reply and add ``reply_id`` and ``model_text``."""
    valid_replies = model_replies.filter(
        (col("kind") == "message") & col("reply").isNotNull()
    )
    latest = first_per_key(
        valid_replies, PAIR_KEY, [desc("replied_at"), desc("reply_id")]
    ).select(*PAIR_KEY, "reply_id", "reply")
    return _with_template_fallback(offers.join(latest, PAIR_KEY, "left"), "reply").drop(
        "reply"
    )


def with_delivery_fields(offers: DataFrame) -> DataFrame:
    """Add the ``recipient`` and, for email, the ``subject`` to offer rows with user and product details."""
    return offers.withColumns(
        {
            "recipient": recipient(),
            "subject": when(col("channel") == EMAIL, email_subject()),
        }
    )


def build_outbox(offers: DataFrame) -> DataFrame:
    """Build outbox rows from offers with delivery fields, keeping only supported channels."""
    channel = col("channel")
    address = col("recipient")
    needs_prefix = (channel == WHATSAPP) & ~address.startswith(WHATSAPP_PREFIX)
    return offers.filter(channel.isin(*CHANNELS)).select(
        "offer_id",
        channel,
        address,
        when(needs_prefix, concat(lit(WHATSAPP_PREFIX), address))
        .otherwise(address)
        .alias("address"),
        "subject",
        coalesce("message_text", lit("")).alias("body"),
    )


def _with_template_fallback(offers: DataFrame, response_column: str) -> DataFrame:
    origin = when(col(response_column).isNull(), TEMPLATE).otherwise(MODEL)
    trimmed = offers.withColumns(
        {"origin": origin, "model_text": strip_whitespace(col(response_column))}
    )
    return trimmed.withColumn(
        "message_text", coalesce("model_text", template_message())
    )
