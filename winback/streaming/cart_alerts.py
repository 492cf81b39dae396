"""Generate abandoned cart alerts from the event stream without waiting for the daily run."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from winback.domain import CART, PAIR_KEY, PURCHASE, REMOVE
from winback.functions.events import is_event
from winback.functions.times import HOUR, timestamp_lit, time_bucket
from winback.plans.execution import cached, materialize
from winback.sources.schemas import PRICE_TYPE, TIMESTAMP_TYPE, Table
from winback.sources.store import Store, repartition_for_write, get_partition_values
from winback.streaming.runner import StagedChanges, start_stream

# The last cart event and the activity that could cancel its alert, per user-product pair and time slot. A slot is one
# timeout long, so only its last cart event can be abandoned, and only events in that slot or the next can cancel it.
CART_TIMERS = Table.of(
    "cart_timers",
    key=(*PAIR_KEY, "slot_start"),
    divided_by="date(slot_start)",
    user_id="string",
    product_id="string",
    slot_start=TIMESTAMP_TYPE,
    cart=f"struct<event_ts:{TIMESTAMP_TYPE},product_price:{PRICE_TYPE}>",
    last_emptied=TIMESTAMP_TYPE,
    next_move=TIMESTAMP_TYPE,
    alert_at=TIMESTAMP_TYPE,
)
LATEST_EVENT_TIME_KEY = "stream/latest_event"


def start(
    events: DataFrame,
    store: Store,
    timeout: timedelta = HOUR,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain a timer for each cart event with no purchase, removal or further cart event within ``timeout``.

    A timer fires once the latest event time reaches it, and a late event can retract the alert. Per-slot min/max
    aggregates can be merged in any order, so each micro-batch reads and rewrites only the affected date partitions.
    """

    def stage_batch(batch: DataFrame) -> StagedChanges:
        with cached(
            batch.select(*PAIR_KEY, "event_type", "event_ts", "product_price")
        ) as batch_events:
            new_timers = materialize(
                _compute_timers(_assign_time_slots(batch_events, timeout), timeout),
                "timers",
            )
            (batch_max_ts,) = batch_events.agg(F.max("event_ts")).first()
        dates = get_partition_values(CART_TIMERS, new_timers)
        join_keys = list(CART_TIMERS.key)
        existing = store.read_parts(CART_TIMERS, dates)
        merged = _compute_timers(
            existing.join(new_timers, join_keys, "left_semi").unionByName(new_timers),
            timeout,
        )
        timers = existing.join(new_timers, join_keys, "left_anti").unionByName(
            repartition_for_write(CART_TIMERS, merged)
        )
        latest_event_time = max(
            batch_max_ts or datetime.min, _get_latest_event_time(store)
        )
        return StagedChanges(
            replace=[store.stage_parts(CART_TIMERS, dates, timers)],
            marks={LATEST_EVENT_TIME_KEY: latest_event_time.isoformat()},
        )

    return start_stream(events, store, stage_batch, every)


def read(store: Store) -> DataFrame:
    """Return the alerts that are due as of the latest event time."""
    due = store.read(CART_TIMERS).filter(
        col("alert_at") <= timestamp_lit(_get_latest_event_time(store))
    )
    return due.selectExpr(
        *PAIR_KEY,
        "cart.event_ts AS carted_at",
        "alert_at",
        "cart.product_price AS cart_price",
    )


def _assign_time_slots(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Explode each cart, removal or purchase event into rows for its own time slot and the previous one."""
    event_ts = col("event_ts")
    is_own_slot = col("back") == 0
    cart_activity = events.filter(is_event(CART, REMOVE, PURCHASE)).withColumn(
        "back", explode(lit([0, 1]))
    )
    return cart_activity.select(
        *PAIR_KEY,
        (
            timestamp_lit(datetime.min)
            + lit(timeout) * (time_bucket(event_ts, timeout) - col("back"))
        ).alias("slot_start"),
        when(is_own_slot & is_event(CART), struct(event_ts, "product_price")).alias(
            "cart"
        ),
        when(is_own_slot & ~is_event(CART), event_ts).alias("last_emptied"),
        when(~is_own_slot, event_ts).alias("next_move"),
    )


def _compute_timers(slots: DataFrame, timeout: timedelta) -> DataFrame:
    """Aggregate slots by key and set ``alert_at`` for carts with no further activity within ``timeout``."""
    aggregations = {"cart": F.max, "last_emptied": F.max, "next_move": F.min}
    merged = slots.groupBy(*CART_TIMERS.key).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )
    carted_at = col("cart.event_ts")
    alert_at = carted_at + lit(timeout)
    is_cancelled = (col("last_emptied") >= carted_at) | (col("next_move") <= alert_at)
    return merged.withColumn("alert_at", when(is_cancelled, None).otherwise(alert_at))


def _get_latest_event_time(store: Store) -> datetime:
    return datetime.fromisoformat(
        store.marks.get(LATEST_EVENT_TIME_KEY, datetime.min.isoformat())
    )
