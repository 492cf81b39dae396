"""Event summary tables, updated incrementally to avoid rescanning the full history."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from winback.domain import PAIR_KEY
from winback.functions.numbers import MONEY_TYPE
from winback.operators.behaviour import (
    COUNT_COLUMNS,
    merge_activity,
    aggregate_pair_activity,
)
from winback.operators.sketches import build_daily_reach_sketches, merge_reach_sketches
from winback.plans.execution import materialize
from winback.plans.pruning import in_ranges
from winback.sources.schemas import TIMESTAMP_TYPE, Table
from winback.sources.store import Lookup, StagedWrite, Store, repartition_for_write

PAIR_ACTIVITY = Table.of(
    "pair_activity",
    key=tuple(PAIR_KEY),
    user_id="string",
    product_id="string",
    **dict.fromkeys(COUNT_COLUMNS, "bigint"),
    revenue=MONEY_TYPE,
    cart_value=MONEY_TYPE,
    first_ts=TIMESTAMP_TYPE,
    last_ts=TIMESTAMP_TYPE,
)
DAILY_REACH = Table.of(
    "daily_reach",
    key=("day", "stage"),
    day="date",
    stage="string",
    event_count="bigint",
    users="binary",
)


def get_applied_batches(store: Store, table: Table) -> list[tuple[int, int]]:
    """Return the first and last event id of each batch applied to a summary table, oldest first."""
    return [tuple(batch) for batch in store.marks.get(_batches_marker_key(table), [])]


def update_pair_activity(
    store: Store, events: DataFrame, batches: int = 1
) -> DataFrame:
    """Merge events into the pair activity table, and return the updated table.

    A batch covers the full range from its minimum to its maximum event id. Batches may arrive in any order, and events
    in an already applied range are skipped, so replays are safe. A large backlog can be split into ``batches``,
    each of which is committed separately.
    """
    if batches == 1 and not get_applied_batches(store, PAIR_ACTIVITY):
        _bootstrap_pair_activity(store, events)
    else:
        for batch, markers in _get_pending_batches(
            store, PAIR_ACTIVITY, events, batches
        ):
            store.publish(
                replace=[
                    stage_activity(store, PAIR_ACTIVITY, aggregate_pair_activity(batch))
                ],
                marks=markers,
            )
    return store.read(PAIR_ACTIVITY)


def stage_activity(
    store: Store,
    table: Table,
    new_activity: DataFrame,
    enrich: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> StagedWrite:
    """Merge new activity into a per-pair activity table, and stage the result to be published as a replacement.

    Only buckets with new activity are rewritten. Stored rows are joined to the new keys rather than all being
    re-aggregated, which avoids shuffling them as long as each bucket's increment is small enough to broadcast.
    ``enrich`` adds any remaining table columns to the changed pairs.
    """
    table = store.bucketed(table)
    if not store.folders(table):
        return store.stage(
            table,
            repartition_for_write(table, enrich(new_activity).select(*table.columns)),
        )

    def merge_batch(stored: DataFrame, batch: DataFrame, lookup: Lookup) -> DataFrame:
        keys = lookup(batch.select(*PAIR_KEY))
        merged = merge_activity(
            stored.join(keys, PAIR_KEY, "left_semi")
            .select(*batch.columns)
            .union(batch),
            *PAIR_KEY,
        )
        changed = repartition_for_write(table, enrich(merged).select(*table.columns))
        return stored.join(keys, PAIR_KEY, "left_anti").unionByName(changed)

    return store.stage_changed(
        table, materialize(new_activity, "activity"), merge_batch
    )


def update_daily_reach(store: Store, events: DataFrame, batches: int = 1) -> DataFrame:
    """Merge events into the user sketches per day and funnel stage, batching as in :func:`update_pair_activity`."""
    for batch, markers in _get_pending_batches(store, DAILY_REACH, events, batches):
        merged = merge_reach_sketches(
            store.read(DAILY_REACH).unionByName(build_daily_reach_sketches(batch))
        )
        store.publish(replace=[store.stage(DAILY_REACH, merged)], marks=markers)
    return store.read(DAILY_REACH)


def _bootstrap_pair_activity(store: Store, events: DataFrame) -> None:
    """Load the full history as the first batch, capturing its id range in the same pass as the aggregation."""
    batch = events.filter(col("event_id").isNotNull())
    id_range = Observation()
    if batch.isEmpty():
        return
    observed = batch.observe(
        id_range, F.min("event_id").alias("first"), F.max("event_id").alias("last")
    )
    staged = stage_activity(store, PAIR_ACTIVITY, aggregate_pair_activity(observed))
    store.publish(
        replace=[staged],
        marks={
            _batches_marker_key(PAIR_ACTIVITY): [
                (id_range.get["first"], id_range.get["last"])
            ]
        },
    )


def _get_pending_batches(
    store: Store, table: Table, events: DataFrame, batches: int
) -> list[tuple[DataFrame, dict]]:
    """Split events not yet applied to ``table`` into even id ranges, each with the markers that record its merge."""
    event_id = col("event_id")
    applied = get_applied_batches(store, table)
    if applied:
        events = events.filter(~in_ranges("event_id", applied))
    min_id, max_id = events.agg(F.min(event_id), F.max(event_id)).first()
    if min_id is None:
        return []
    boundaries = sorted(
        {
            min_id + (max_id + 1 - min_id) * index // batches
            for index in range(batches + 1)
        }
    )
    pending = []
    for start, stop in zip(boundaries, boundaries[1:]):
        applied = [*applied, (start, stop - 1)]
        pending.append(
            (
                events.filter(event_id.between(start, stop - 1)),
                {_batches_marker_key(table): applied},
            )
        )
    return pending


def _batches_marker_key(table: Table) -> str:
    return f"{table.name}/batches"
