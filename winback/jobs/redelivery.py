"""Retry failed messages whose offers are still relevant."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, lower, when

from winback.domain import PAIR_KEY, PURCHASE
from winback.functions.events import is_event
from winback.jobs.dispatch import send
from winback.operators.behaviour import with_details
from winback.operators.deliveries import (
    MESSAGE_KEY,
    with_message_key,
    digest,
    build_retry_queue,
)
from winback.operators.messages import with_delivery_fields
from winback.plans.execution import materialize
from winback.plans.joins import first_per_key
from winback.plans.services import Service
from winback.sources.schemas import NOTIFICATION_LOG
from winback.sources.store import Store

RESENT = "resent"

# Fallback when no sender is configured: nothing is sent, but each attempt still gets its own timestamp.
_NOOP_SENDER = Service(
    lambda: lambda **message: None, calls_per_task=1, rows_per_task=1_000_000
)


def retry_failed_messages(store: Store, sender: Service | None = None) -> DataFrame:
    """Match each message in the retry queue to its latest offer, and resend it unless the product was purchased.

    Returns the queue with each message's ``offer_id``, ``outcome`` and ``attempted_at`` timestamp. Attempts are
    logged batch by batch, so delivered messages leave the queue permanently and failed ones remain for the next run.
    """
    queue = build_retry_queue(store.read(NOTIFICATION_LOG)).withColumn(
        "body_digest", digest("body")
    )
    queue = materialize(queue.select(*MESSAGE_KEY, "body"), "retry-queue")
    matching_offers = with_message_key(store.offers, store.users).join(
        queue, MESSAGE_KEY, "left_semi"
    )
    latest_offers = first_per_key(
        matching_offers, MESSAGE_KEY, [desc("sent_at"), desc("offer_id")]
    )
    purchases = (
        store.events.filter(is_event(PURCHASE))
        .select(*PAIR_KEY, lit(True).alias("purchased"))
        .distinct()
    )
    outcome = (
        when(col("recipient") == "", "no_address")
        .when(col("offer_id").isNull(), "no_offer")
        .when(col("converted") | col("purchased"), "bought")
        .otherwise(RESENT)
    )
    messages = queue.join(
        latest_offers.join(purchases, PAIR_KEY, "left"), MESSAGE_KEY, "left"
    )
    output_columns = ["channel", "recipient", "body", "offer_id", "outcome"]
    messages = materialize(
        messages.withColumn("outcome", outcome).select(*output_columns, *PAIR_KEY),
        "traced",
    )

    retries = messages.filter(col("outcome") == RESENT)
    offers = retries.select(
        "offer_id",
        *PAIR_KEY,
        lower("channel").alias("channel"),
        col("body").alias("message_text"),
    )
    outgoing = with_delivery_fields(
        with_details(offers, store.users, store.products, "left")
    )
    attempts = send(store, outgoing, datetime.now(), sender or _NOOP_SENDER)
    resent = retries.join(
        attempts.select("offer_id", col("logged_at").alias("attempted_at")), "offer_id"
    )
    skipped = messages.filter(col("outcome") != RESENT)
    return resent.unionByName(skipped, allowMissingColumns=True).select(
        *output_columns, "attempted_at"
    )
