"""Merge raw feed batches into the stored tables. Merges are idempotent."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, struct, when

from winback.plans.execution import cached, run_concurrently
from winback.plans.joins import first_per_key, skew_safe_join
from winback.plans.ranking import with_global_row_number
from winback.sources import feeds
from winback.sources.feeds import REJECTED_ROWS
from winback.sources.schemas import (
    EVENT_FEED,
    EVENT_FIELDS,
    PRODUCT_FEED,
    PRODUCTS,
    USER_EVENTS,
    USER_FEED,
    USERS,
    Table,
)
from winback.sources.store import StagedWrite, Store, get_partition_values

EVENT_DEDUP_KEY = ["user_id", "session_id", "product_id", "event_type", "event_ts"]


def upsert_users(store: Store, delivery: DataFrame) -> DataFrame:
    """Upsert the latest valid row per user. Return the merged table with an ``outcome`` for every row."""
    return _upsert(store, delivery, USER_FEED, USERS)


def upsert_products(store: Store, delivery: DataFrame) -> DataFrame:
    """Upsert products as in :func:`upsert_users`; the result also includes ``old_selling_price``."""
    return _upsert(store, delivery, PRODUCT_FEED, PRODUCTS, "selling_price")


def append_events(store: Store, delivery: DataFrame) -> DataFrame:
    """Append valid events that are not already stored, and return them with their ``row_id``.

    Deduplication reads only the date partitions present in the batch, regardless of history size. New ids are
    assigned in input order, because they break ties between events with the same timestamp.
    """
    validated = feeds.reject_orphan_events(
        feeds.validate_feed(delivery, EVENT_FIELDS), store.users, store.products
    )
    with cached(
        feeds.prepare_for_storage(validated, EVENT_FEED, EVENT_FIELDS)
    ) as prepared:
        valid = prepared.filter(feeds.is_valid()).select(*EVENT_FEED.columns)
        stored = store.read_parts(USER_EVENTS, get_partition_values(USER_EVENTS, valid))
        batch_keys = valid.select(*EVENT_DEDUP_KEY).distinct()
        existing_keys = skew_safe_join(
            stored.select(*EVENT_DEDUP_KEY), batch_keys, EVENT_DEDUP_KEY, "left_semi"
        ).distinct()
        new_events = first_per_key(valid, EVENT_DEDUP_KEY, ["row_id"]).join(
            existing_keys, EVENT_DEDUP_KEY, "left_anti"
        )
        event_id = store.highest_id(USER_EVENTS) + col("place")
        numbered = with_global_row_number(new_events, ["row_id"], "place").withColumn(
            "event_id", event_id
        )
        numbered = numbered.select("row_id", *USER_EVENTS.columns)
        staged_events, staged_rejects = _stage_with_rejects(
            store, USER_EVENTS, numbered, prepared
        )
    store.publish(append=[staged_events, staged_rejects])
    return store.read_staged(staged_events)


def _upsert(
    store: Store,
    delivery: DataFrame,
    feed: Table,
    table: Table,
    *old_value_columns: str,
) -> DataFrame:
    key = list(table.key)
    value_columns = [name for name in table.columns if name not in table.key]
    prepared = feeds.prepare_for_storage(
        feeds.validate_feed(delivery, table.fields), feed, table.fields
    )
    latest = first_per_key(prepared.filter(feeds.is_valid()), key, [desc("row_id")])
    stored = store.read(table).select(*key, struct(*value_columns).alias("old"))
    joined = stored.join(
        latest.select(*key, struct(*value_columns).alias("new")), key, "full"
    )

    old, new = col("old"), col("new")
    merged = joined.select(
        *key,
        *(coalesce(new[name], old[name]).alias(name) for name in value_columns),
        *(old[name].alias(f"old_{name}") for name in old_value_columns),
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
        .alias("outcome"),
    )
    staged_table, staged_rejects = _stage_with_rejects(store, table, merged, prepared)
    store.publish(replace=[staged_table], append=[staged_rejects])
    return store.read_staged(staged_table)


def _stage_with_rejects(
    store: Store, table: Table, df: DataFrame, validated: DataFrame
) -> list[StagedWrite]:
    rejects = feeds.get_new_rejected_rows(validated, store.read(REJECTED_ROWS))
    return run_concurrently(
        store.spark,
        partial(store.stage, table, df),
        partial(store.stage, REJECTED_ROWS, rejects),
    )
