"""Send stored offers and log the outcome of each attempt."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, upper, when

from winback.domain import ERROR_MARKER, FAILED_SUFFIX
from winback.functions.times import timestamp_lit
from winback.operators.behaviour import with_details
from winback.operators.deliveries import parse_log_entries
from winback.operators.messages import build_outbox, with_delivery_fields
from winback.plans.pruning import compute_covering_ranges, in_ranges
from winback.plans.services import Service, waves, with_service_responses
from winback.sources.schemas import NOTIFICATION_LOG, Field, Table
from winback.sources.store import StagedWrite, Store

# The notification log, extended with offer details for entries written by this store. Each retry appends a new entry.
DISPATCH_LOG = Table(
    NOTIFICATION_LOG.name,
    (
        Field("offer_id", "bigint"),
        *NOTIFICATION_LOG.fields,
        Field("address"),
        Field("subject", nullable=True),
    ),
)


def dispatch(
    store: Store, offers: DataFrame, logged_at: datetime, sender: Service | None = None
) -> DataFrame:
    """Add current contact details to offers that have no log entry, and :func:`send` them.

    Failed sends already have a log entry and are handled by :func:`winback.jobs.redelivery.retry_failed_messages`.
    """
    addressed_offers = with_delivery_fields(
        with_details(
            get_unsent_offers(store, offers), store.users, store.products, "left"
        )
    )
    return send(store, addressed_offers, logged_at, sender)


def get_unsent_offers(store: Store, offers: DataFrame) -> DataFrame:
    """Return offers with no log entry. The log scan is pruned to the offers' id ranges."""
    if not store.folders(DISPATCH_LOG):
        return offers
    log_entries = store.read(DISPATCH_LOG).filter(
        in_ranges("offer_id", compute_covering_ranges(offers, "offer_id"))
    )
    return offers.join(log_entries, "offer_id", "left_anti")


def send(
    store: Store, offers: DataFrame, logged_at: datetime, sender: Service | None = None
) -> DataFrame:
    """Send offers that already have their delivery fields, and return the new log rows.

    The sender is called as ``client(offer_id=, channel=, address=, subject=, body=)`` and raises on failure.
    Each call is logged with its own timestamp. Without a sender, messages are only logged, at ``logged_at``.
    The log is published after each batch, so a restart resends at most one batch. To prevent duplicate deliveries,
    the sender should pass ``offer_id`` to its gateway as the idempotency key.
    """
    folders = []
    for batch in (
        waves(build_outbox(offers), sender, ["offer_id"])
        if sender
        else [build_outbox(offers)]
    ):
        staged = store.stage(DISPATCH_LOG, _attempt_sends(batch, logged_at, sender))
        store.publish(append=[staged])
        folders += staged.folders
    return store.read_staged(StagedWrite(DISPATCH_LOG, folders))


def to_delivery_receipts(dispatch_log: DataFrame) -> DataFrame:
    """Convert log rows to receipts containing the message fields and a ``delivered`` flag."""
    return parse_log_entries(dispatch_log).select(
        "offer_id",
        "channel_tag",
        "recipient",
        "address",
        "subject",
        "body",
        (~col("failed")).alias("delivered"),
    )


def _attempt_sends(
    messages: DataFrame, logged_at: datetime, sender: Service | None
) -> DataFrame:
    timestamp = timestamp_lit(logged_at)
    tag = upper("channel")
    text = col("body")
    if sender is not None:
        messages = with_service_responses(
            messages, sender, ["offer_id", "channel", "address", "subject", "body"]
        )
        timestamp = col("called_at")
        failed = col("error").isNotNull()
        tag = when(failed, concat(tag, lit(FAILED_SUFFIX))).otherwise(tag)
        text = when(failed, concat(text, lit(ERROR_MARKER), "error")).otherwise(text)
    log_entries = messages.withColumns(
        {"logged_at": timestamp, "channel_tag": tag, "message": text}
    )
    return log_entries.select(*DISPATCH_LOG.columns)
