"""Ingest a stream of raw events into a typed table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from winback.plans.joins import union_by_name, with_exists_flag
from winback.plans.pruning import compute_covering_ranges, in_ranges
from winback.sources import feeds
from winback.sources.feeds import REJECTED_ROWS
from winback.sources.schemas import EVENT_FEED, EVENT_FIELDS, Field, Table
from winback.sources.store import Store
from winback.sources.tables import Shop
from winback.streaming.runner import StagedChanges, start_stream

INGESTED_EVENTS = Table(
    "ingested_events",
    (Field("row_id", "bigint"), *EVENT_FIELDS, Field("known_product", "boolean")),
    key=("row_id",),
)


def start(
    raw_events: DataFrame, shop: Shop, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Append valid rows to ``ingested_events`` and invalid rows to ``rejected_rows``, once per row id.

    Duplicates can arrive arbitrarily late. To avoid keeping every id in streaming state, each micro-batch is
    deduplicated against the matching id ranges of both tables.
    """

    def stage_batch(batch: DataFrame) -> StagedChanges:
        new_rows = batch.distinct()
        existing_id_dfs = [
            store.read(table).select("row_id")
            for table in (INGESTED_EVENTS, REJECTED_ROWS)
            if store.folders(table)
        ]
        if existing_id_dfs:
            new_rows = new_rows.join(
                union_by_name(existing_id_dfs).filter(
                    in_ranges("row_id", compute_covering_ranges(batch, "row_id"))
                ),
                "row_id",
                "left_anti",
            )
        prepared = feeds.prepare_for_storage(
            feeds.validate_feed(new_rows, EVENT_FIELDS), EVENT_FEED, EVENT_FIELDS
        )
        prepared = with_exists_flag(
            prepared, shop.products, "product_id", "known_product"
        )
        return StagedChanges(
            append=store.stage_split(
                prepared, feeds.is_valid(), INGESTED_EVENTS, REJECTED_ROWS
            )
        )

    return start_stream(raw_events, store, stage_batch, every)


def read(store: Store) -> DataFrame:
    """Return the events ingested so far."""
    return store.read(INGESTED_EVENTS)
