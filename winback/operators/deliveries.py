"""Notification log analysis: delivery failures, pending retries and reconciliation against stored offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    left,
    length,
    lit,
    lower,
    sha2,
    struct,
    substring_index,
    unhex,
    upper,
    when,
)

from winback.domain import CHANNELS, EMAIL, ERROR_MARKER, FAILED_SUFFIX, PAIR_KEY
from winback.functions.times import date_of
from winback.plans.joins import skew_safe_join, union_by_name

# Gateway and network errors, which do not indicate an invalid address.
TRANSIENT_ERROR_PATTERN = r"(?i)\((429|50[0-4])\)|too many requests|rate limit|service unavailable|time(d )?out|connection"

MESSAGE_KEY = ["channel", "recipient", "body_digest"]


def recipient() -> Column:
    """Return the user's stored ``email`` or ``phone``, depending on ``channel``, or an empty string if missing."""
    return coalesce(
        when(col("channel") == EMAIL, col("email")).otherwise(col("phone")), lit("")
    )


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``, used to avoid comparing and shuffling long messages."""
    return unhex(sha2(text, 256))


def parse_log_entries(log: DataFrame) -> DataFrame:
    """Parse each log entry's tag into ``failed`` and ``channel``, and its message into ``body`` and ``error``."""
    tag = col("channel_tag")
    message = col("message")
    failed = tag.endswith(FAILED_SUFFIX)
    parsed = log.withColumns(
        {
            "failed": failed,
            "channel": when(
                failed, left(tag, length(tag) - len(FAILED_SUFFIX))
            ).otherwise(tag),
            "error": when(
                failed & message.contains(ERROR_MARKER),
                substring_index(message, ERROR_MARKER, -1),
            ),
        }
    )
    text_before_error = left(
        message, length(message) - length("error") - len(ERROR_MARKER)
    )
    return parsed.withColumn("body", coalesce(text_before_error, message))


def build_retry_queue(log: DataFrame) -> DataFrame:
    """Return failed messages that have not since been delivered to the same recipient on the same channel."""
    entries = parse_log_entries(log).withColumn("body_digest", digest("body"))
    latest_deliveries = (
        entries.filter(~col("failed"))
        .groupBy(*MESSAGE_KEY)
        .agg(F.max("logged_at").alias("delivered_at"))
    )
    failures = (
        entries.filter("failed")
        .select(*MESSAGE_KEY, "body", "logged_at", "error")
        .distinct()
    )
    needs_retry = coalesce(col("logged_at") > col("delivered_at"), lit(True))
    last_failure = F.max(struct("logged_at", "error"))
    return (
        skew_safe_join(failures, latest_deliveries, MESSAGE_KEY, "left")
        .filter(needs_retry)
        .groupBy("channel", "recipient", "body")
        .agg(
            count("*").alias("failures"),
            last_failure["logged_at"].alias("last_failed_at"),
            last_failure["error"].alias("last_error"),
        )
    )


def find_unreachable_recipients(
    log: DataFrame,
    min_failed_days: int = 2,
    transient_error_pattern: str = TRANSIENT_ERROR_PATTERN,
) -> DataFrame:
    """Return recipients with failures on at least ``min_failed_days`` days since their last delivery on a channel.

    Rate limits, outages, timeouts and connection errors (``transient_error_pattern``) are ignored, as are empty
    recipients. Counting days rather than attempts prevents one burst of retries from marking an address unreachable.
    """
    address_key = ["channel", "recipient"]
    logged_at = col("logged_at")
    is_permanent_failure = col("failed") & ~coalesce(
        col("error").rlike(transient_error_pattern), lit(False)
    )
    daily_attempts = (
        parse_log_entries(log)
        .filter("recipient != ''")
        .groupBy(*address_key, date_of(logged_at))
    )
    return (
        daily_attempts.agg(
            F.max(when(~col("failed"), logged_at)).alias("reached"),
            F.max(when(is_permanent_failure, logged_at)).alias("refused"),
        )
        .withColumn("reached", F.max("reached").over(Window.partitionBy(*address_key)))
        .filter("refused > reached OR refused IS NOT NULL AND reached IS NULL")
        .groupBy(*address_key, date_of("reached").alias("last_reached_on"))
        .agg(
            count("*").alias("failed_days"),
            date_of(F.max("refused")).alias("last_failed_on"),
        )
        .filter(col("failed_days") >= min_failed_days)
    )


def with_message_key(sent_offers: DataFrame, users: DataFrame) -> DataFrame:
    """Add the ``MESSAGE_KEY`` columns for joining offers to the log, dropping unknown users and channels."""
    offers = sent_offers.filter(col("channel").isin(*CHANNELS))
    offers = offers.withColumn(
        "body_digest", digest(coalesce("message_text", lit("")))
    ).drop("message_text")
    return offers.join(users, "user_id").withColumns(
        {"recipient": recipient(), "channel": upper("channel")}
    )


def reconcile_deliveries(
    sent_offers: DataFrame, users: DataFrame, log: DataFrame
) -> DataFrame:
    """Return mismatches between delivery and stored offer counts per day, channel and recipient since the log began."""
    log_start = log.agg(date_of(F.min("logged_at")).cast("timestamp_ntz")).scalar()
    stored_offers = (
        sent_offers.filter(
            col("channel").isin(*CHANNELS) & (col("sent_at") >= log_start)
        )
        .join(users, "user_id")
        .select(
            date_of("sent_at").alias("send_date"),
            "channel",
            recipient().alias("recipient"),
        )
    )
    logged_attempts = (
        parse_log_entries(log)
        .select("logged_at", "channel", "failed", "recipient", digest("message"))
        .distinct()
        .select(
            date_of("logged_at").alias("send_date"),
            lower("channel").alias("channel"),
            "recipient",
            "failed",
        )
    )
    failed = col("failed")
    counts = (
        union_by_name([stored_offers, logged_attempts])
        .groupBy("send_date", "channel", "recipient")
        .agg(
            count_if(failed.isNull()).alias("stored"),
            count_if(~failed).alias("delivered"),
            count_if(failed).alias("failed"),
        )
    )
    return counts.filter(col("stored") != col("delivered"))


def get_channel_status(
    sent_offers: DataFrame, users: DataFrame, log: DataFrame
) -> DataFrame:
    """Return delivery status (``email_ok``, ``sms_ok``, ``whatsapp_ok``) per user-product pair and send date.

    An offer was attempted if a log entry matches its ``offer_id``, or its channel, recipient, text and send date.
    It was delivered if such an entry succeeded or the same message succeeded later. Channels with no attempt are null.
    """
    entries = parse_log_entries(log).withColumns(
        {"body_digest": digest("body"), "day": date_of("logged_at")}
    )
    daily_status = entries.groupBy(*MESSAGE_KEY, "day").agg(
        bool_or(~col("failed")).alias("ok")
    )
    message_status = daily_status.withColumn(
        "ok", bool_or("ok").over(Window.partitionBy(*MESSAGE_KEY).orderBy(desc("day")))
    )
    offers = sent_offers.withColumn("day", date_of("sent_at"))
    outcomes = [
        skew_safe_join(
            with_message_key(offers, users), message_status, [*MESSAGE_KEY, "day"]
        ),
        offers.join(
            entries.select("offer_id", (~col("failed")).alias("ok")), "offer_id", "left"
        ),
    ]
    status_aggs = [
        bool_or(when(lower("channel") == channel, col("ok"))).alias(f"{channel}_ok")
        for channel in CHANNELS
    ]
    attempts = union_by_name(
        df.select(*PAIR_KEY, col("day").alias("send_date"), "channel", "ok")
        for df in outcomes
    )
    return attempts.groupBy(*PAIR_KEY, "send_date").agg(*status_aggs)
