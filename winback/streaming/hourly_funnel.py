"""Streaming hourly funnel with exact distinct user counts per stage and total revenue."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window
from pyspark.sql.streaming import StreamingQuery

from winback.domain import STAGE_USERS, STAGES
from winback.functions.events import is_event, revenue
from winback.functions.numbers import MONEY_TYPE
from winback.plans.execution import cached
from winback.plans.joins import union_by_name
from winback.sources.schemas import TIMESTAMP_TYPE, Table
from winback.sources.store import Store, repartition_for_write, get_partition_values
from winback.streaming.runner import StagedChanges, start_stream

HOURLY_FUNNEL = Table.of(
    "hourly_funnel",
    key=("hour_start",),
    hour_start=TIMESTAMP_TYPE,
    event_count="bigint",
    **dict.fromkeys(STAGE_USERS.values(), "bigint"),
    revenue=MONEY_TYPE,
)
COUNTED_USERS = Table.of(
    "counted_users",
    divided_by="date(hour_start)",
    hour_start=TIMESTAMP_TYPE,
    event_type="string",
    user_id="string",
)


def start(
    events: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Start the stream that updates ``hourly_funnel``. Late events always count toward their event-time hour.

    Users are deduplicated per hour and stage against ``counted_users``, reading only the date partitions present
    in the micro-batch. New users, event counts and revenue are then added to the stored totals.
    """

    def stage_batch(batch: DataFrame) -> StagedChanges:
        hourly_events = batch.withColumn(
            "hour_start", window("event_ts", "1 hour")["start"]
        )
        with cached(
            hourly_events.groupBy(*COUNTED_USERS.columns).agg(
                count("*").alias("event_count"), revenue()
            )
        ) as user_metrics:
            staged_users = store.stage(
                COUNTED_USERS,
                repartition_for_write(
                    COUNTED_USERS, _get_uncounted_users(user_metrics, store)
                ),
            )
            new_users = store.read_staged(staged_users).withColumns(
                {
                    name: is_event(stage).cast("bigint")
                    for stage, name in STAGE_USERS.items()
                }
            )
            grouped_by_hour = union_by_name(
                [user_metrics, new_users, store.read(HOURLY_FUNNEL)]
            ).groupBy("hour_start")
            totals = grouped_by_hour.agg(
                *(F.sum(name).alias(name) for name in HOURLY_FUNNEL.columns[1:])
            ).fillna(0)
            return StagedChanges(
                append=[staged_users], replace=[store.stage(HOURLY_FUNNEL, totals)]
            )

    return start_stream(events, store, stage_batch, every)


def read(store: Store) -> DataFrame:
    """Return the current hourly funnel totals."""
    return store.read(HOURLY_FUNNEL)


def _get_uncounted_users(user_metrics: DataFrame, store: Store) -> DataFrame:
    batch_users = user_metrics.filter(is_event(*STAGES)).select(*COUNTED_USERS.columns)
    if not store.folders(COUNTED_USERS):
        return batch_users
    counted_users = store.read_parts(
        COUNTED_USERS, get_partition_values(COUNTED_USERS, user_metrics)
    )
    return batch_users.join(counted_users, COUNTED_USERS.columns, "left_anti")
