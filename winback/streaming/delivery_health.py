"""Monitor the notification log for channels with high delivery failure rates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import StreamingQuery

from winback.operators.deliveries import digest, parse_log_entries
from winback.plans.execution import cached
from winback.sources.schemas import TIMESTAMP_TYPE, Table
from winback.sources.store import Store, repartition_for_write, get_partition_values
from winback.streaming.runner import StagedChanges, format_interval, start_stream

WINDOW_DURATION = timedelta(minutes=15)
SLIDE_DURATION = timedelta(minutes=5)
MIN_ATTEMPTS_FOR_ALARM = 10

DELIVERY_HEALTH = Table.of(
    "delivery_health",
    key=("window_start", "channel"),
    divided_by="date(window_start)",
    window_start=TIMESTAMP_TYPE,
    channel="string",
    attempts="bigint",
    failures="bigint",
    alarm="boolean",
)
COUNTED_ENTRIES = Table.of(
    "counted_entries",
    divided_by="date(logged_at)",
    logged_at=TIMESTAMP_TYPE,
    channel="string",
    failed="boolean",
    recipient="string",
    message="binary",
)


def start(
    log: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Count attempts and failures per channel in sliding windows, and flag high failure rates.

    ``alarm`` is set when a window has at least ``MIN_ATTEMPTS_FOR_ALARM`` attempts and more than half of them failed.
    Each micro-batch is deduplicated against the entries already counted for its dates, so a duplicate is ignored
    however late it arrives. Only the affected date partitions are read or written.
    """

    def stage_batch(batch: DataFrame) -> StagedChanges:
        entries = (
            parse_log_entries(batch)
            .withColumn("message", digest("message"))
            .select(*COUNTED_ENTRIES.columns)
        )
        with cached(entries):
            new_entries = entries.subtract(
                store.read_parts(
                    COUNTED_ENTRIES, get_partition_values(COUNTED_ENTRIES, entries)
                )
            )
            staged = store.stage(
                COUNTED_ENTRIES, repartition_for_write(COUNTED_ENTRIES, new_entries)
            )
        new_counts = _assign_windows(store.read_staged(staged))
        dates = get_partition_values(DELIVERY_HEALTH, new_counts)
        windows = _aggregate_window_counts(
            new_counts.unionByName(
                store.read_parts(DELIVERY_HEALTH, dates).drop("alarm")
            )
        )
        return StagedChanges(
            [staged],
            [
                store.stage_parts(
                    DELIVERY_HEALTH,
                    dates,
                    repartition_for_write(DELIVERY_HEALTH, windows),
                )
            ],
        )

    return start_stream(log, store, stage_batch, every)


def read(store: Store) -> DataFrame:
    """Return the current delivery metrics per window and channel."""
    return store.read(DELIVERY_HEALTH)


def _assign_windows(entries: DataFrame) -> DataFrame:
    return entries.withColumn(
        "window",
        window(
            "logged_at",
            format_interval(WINDOW_DURATION),
            format_interval(SLIDE_DURATION),
        ),
    ).select(
        col("window.start").alias("window_start"),
        "channel",
        lit(1).alias("attempts"),
        col("failed").cast("int").alias("failures"),
    )


def _aggregate_window_counts(counts: DataFrame) -> DataFrame:
    attempts = F.sum("attempts")
    failures = F.sum("failures")
    alarm = (attempts >= MIN_ATTEMPTS_FOR_ALARM) & (2 * failures > attempts)
    windows = counts.groupBy(*DELIVERY_HEALTH.key)
    return windows.agg(
        attempts.alias("attempts"), failures.alias("failures"), alarm.alias("alarm")
    )
