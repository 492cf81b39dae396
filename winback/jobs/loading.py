"""Full loads into the store from raw feeds, another copy of the tables, journey CSVs or log files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from winback.functions.numbers import MONEY_TYPE
from winback.plans.execution import small_splits, run_concurrently
from winback.plans.joins import skew_safe_join, union_by_name
from winback.sources import feeds
from winback.sources.feeds import REJECTED_ROWS
from winback.sources.journey_csv import LOADED, parse_lines
from winback.sources.schemas import (
    CUSTOMER_JOURNEYS,
    EVENT_FEED,
    EVENT_FIELDS,
    NOTIFICATION_LOG,
    PRODUCT_FEED,
    PRODUCTS,
    SENT_OFFERS,
    SHOP_TABLES,
    USER_EVENTS,
    USER_FEED,
    USERS,
    Table,
)
from winback.sources.store import (
    StagedWrite,
    Store,
    repartition_for_write,
    repartition_if_fragmented,
)
from winback.sources.tables import Shop
from winback.sources.text_log import read_entries

BAD_JOURNEY_LINES = Table.of(
    "bad_journey_lines",
    line_id="bigint",
    file_name="string",
    line_text="string",
    outcome="string",
)
UNPARSED_LOG_TEXT = Table.of(
    "unread_log_text", file_name="string", unread_text="string"
)

_IMPORTED_LOG_MARKER = f"{NOTIFICATION_LOG.name}/imported"


def load_raw_feeds(
    store: Store, user_feed: DataFrame, product_feed: DataFrame, event_feed: DataFrame
) -> DataFrame:
    """Overwrite users, products and events with the feed rows that pass validation, and truncate the offers.

    Users and products are deduplicated by key, keeping the first valid row. Events use their row id as ``event_id``.
    Returns the ``outcome`` of every input row. Rejected rows are stored in ``rejected_rows``.
    """
    (users, rejected_users), (products, rejected_products), empty_offers = (
        run_concurrently(
            store.spark,
            partial(_stage_keyed_feed, store, user_feed, USER_FEED, USERS),
            partial(_stage_keyed_feed, store, product_feed, PRODUCT_FEED, PRODUCTS),
            partial(store.stage, SENT_OFFERS, SENT_OFFERS.empty(store.spark)),
        )
    )
    validated = feeds.validate_feed(event_feed.distinct(), EVENT_FIELDS)
    validated = feeds.reject_orphan_events(
        validated, store.read_staged(users), store.read_staged(products)
    )
    prepared = feeds.prepare_for_storage(
        validated, EVENT_FEED, EVENT_FIELDS
    ).withColumn("event_id", col("row_id"))
    prepared = repartition_for_write(USER_EVENTS, prepared)
    events, rejected_events = store.stage_split(
        prepared, feeds.is_valid(), USER_EVENTS, REJECTED_ROWS
    )

    loaded = [users, products, events]
    rejected = [rejected_users, rejected_products, rejected_events]
    _reset_store(store, [*loaded, empty_offers, *rejected])
    outcome = coalesce("reason", lit(LOADED)).alias("outcome")
    return union_by_name(
        store.read_staged(staged).select("feed", "row_id", outcome)
        for staged in loaded + rejected
    )


def import_tables(store: Store, source: Shop) -> None:
    """Overwrite the four shop tables with typed copies from a folder, a database or a dump."""

    def stage_table(table: Table) -> StagedWrite:
        return store.stage(table, repartition_if_fragmented(table, source.read(table)))

    with small_splits(store.spark):
        staged_writes = run_concurrently(
            store.spark, *(partial(stage_table, table) for table in SHOP_TABLES)
        )
    _reset_store(store, staged_writes)


def compute_control_totals(shop: Shop) -> DataFrame:
    """Return one row of counts, sums and timestamp ranges per table, for reconciling two copies of the tables."""

    def build_time_range_aggs(timestamp_col: str) -> list:
        return [
            F.min(timestamp_col).alias("first_ts"),
            F.max(timestamp_col).alias("last_ts"),
        ]

    aggs_by_table = {
        USERS: [],
        PRODUCTS: [F.sum("selling_price").cast(MONEY_TYPE).alias("price_sum")],
        USER_EVENTS: [
            F.sum("product_price").cast(MONEY_TYPE).alias("price_sum"),
            *build_time_range_aggs("event_ts"),
        ],
        SENT_OFFERS: [
            *build_time_range_aggs("sent_at"),
            count_if("converted").alias("converted_rows"),
        ],
    }
    return union_by_name(
        shop.read(table).agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count"), *aggs
        )
        for table, aggs in aggs_by_table.items()
    )


def load_journeys(store: Store, lines: DataFrame) -> DataFrame:
    """Overwrite ``customer_journeys`` with valid lines and ``bad_journey_lines`` with the rest; return all lines."""
    staged_writes = store.stage_split(
        parse_lines(lines),
        col("outcome") == LOADED,
        CUSTOMER_JOURNEYS,
        BAD_JOURNEY_LINES,
    )
    store.publish(replace=staged_writes)
    return union_by_name(map(store.read_staged, staged_writes)).select(
        "line_id", "outcome", *CUSTOMER_JOURNEYS.columns
    )


def import_notification_log(store: Store, folder: str) -> DataFrame:
    """Import plain-text log files into ``notification_log``, replacing any previous import, and return the entries.

    Entries written by this store are preserved. Text that is not a complete entry overwrites ``unread_log_text``.
    """
    is_entry = col("logged_at").isNotNull()
    entries, unparsed = store.stage_split(
        read_entries(store.spark, folder), is_entry, NOTIFICATION_LOG, UNPARSED_LOG_TEXT
    )
    dispatch_folders = [
        name
        for name in store.folders(NOTIFICATION_LOG)
        if name not in store.marks.get(_IMPORTED_LOG_MARKER, [])
    ]
    store.publish(
        [entries],
        [StagedWrite(NOTIFICATION_LOG, dispatch_folders), unparsed],
        {_IMPORTED_LOG_MARKER: entries.folders},
    )
    return store.read_staged(entries).select(*NOTIFICATION_LOG.columns)


def _stage_keyed_feed(
    store: Store, delivery: DataFrame, feed: Table, table: Table
) -> tuple[StagedWrite, StagedWrite]:
    validated = feeds.validate_feed(delivery, table.fields)
    first_row_ids = (
        validated.filter(feeds.is_valid())
        .groupBy(*table.key)
        .agg(F.min("row_id").alias("first_row_id"))
    )
    joined = skew_safe_join(validated.distinct(), first_row_ids, table.key, "left")
    validated = feeds.reject_where(
        joined, col("row_id") > col("first_row_id"), feeds.DUPLICATE_KEY
    )
    prepared = feeds.prepare_for_storage(
        validated.drop("first_row_id"), feed, table.fields
    )
    return store.stage_split(prepared, feeds.is_valid(), table, REJECTED_ROWS)


def _reset_store(store: Store, staged_writes: Sequence[StagedWrite]) -> None:
    """Replace the store's contents with ``staged_writes``.

    Logs, summaries and markers refer to the old tables and are dropped. The journey tables are independent and kept.
    """
    journeys = [
        StagedWrite(table, store.folders(table))
        for table in (CUSTOMER_JOURNEYS, BAD_JOURNEY_LINES)
    ]
    store.publish(append=[*staged_writes, *journeys], afresh=True)
