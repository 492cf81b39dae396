"""Validate raw feeds against the store's constraints and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, struct, to_json, when

from winback.functions.text import strict_cast
from winback.plans.joins import with_exists_flag
from winback.sources.schemas import Field, Table

# Rejection reasons for feed rows.
MISSING = "missing"
TOO_LONG = "too_long"
MALFORMED = "malformed"
DUPLICATE_KEY = "duplicate_key"
ORPHAN = "orphan"

REJECTED_ROWS = Table.of(
    "rejected_rows", feed="string", row_id="bigint", reason="string", content="string"
)


def validate_feed(feed_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a ``reason`` column with the first row-level constraint each row violates, or null if it is valid."""
    missing = _any_of(col(field.name).isNull() for field in fields)
    too_long = _any_of(
        length(field.name) > field.max_length for field in fields if field.max_length
    )
    malformed = _any_of(value.isNull() for value in build_column_casts(fields).values())
    reason = when(missing, MISSING).when(too_long, TOO_LONG).when(malformed, MALFORMED)
    return feed_df.withColumn("reason", reason)


def is_valid() -> Column:
    """Return a predicate that matches validated rows with no rejection reason."""
    return col("reason").isNull()


def reject_where(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Mark validated rows that match ``condition`` as rejected, preserving any existing reason."""
    return df.withColumn("reason", coalesce("reason", when(condition, reason)))


def reject_orphan_events(
    events: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Mark validated events as rejected if they reference an unknown user or product."""
    flagged = with_exists_flag(events, users, "user_id", "known_user")
    flagged = with_exists_flag(flagged, products, "product_id", "known_product")
    return reject_where(
        flagged, ~(col("known_user") & col("known_product")), ORPHAN
    ).select(*events.columns)


def build_column_casts(fields: Sequence[Field]) -> dict[str, Column]:
    """Build a cast from raw text for each non-string field. Malformed values become null."""
    return {
        field.name: strict_cast(col(field.name), field.type)
        for field in fields
        if field.type != "string"
    }


def prepare_for_storage(
    df: DataFrame, feed: Table, fields: Sequence[Field]
) -> DataFrame:
    """Cast validated rows to their declared types and add the ``rejected_rows`` columns for invalid rows."""
    raw_json = to_json(
        struct(*(field.name for field in fields)), {"ignoreNullFields": "false"}
    )
    annotated = df.withColumns(
        {"feed": lit(feed.name), "content": when(~is_valid(), raw_json)}
    )
    return annotated.withColumns(build_column_casts(fields))


def get_new_rejected_rows(df: DataFrame, existing_rejects: DataFrame) -> DataFrame:
    """Return the distinct rejected rows from :func:`prepare_for_storage` that are not already stored."""
    return (
        df.filter(~is_valid()).select(*REJECTED_ROWS.columns).subtract(existing_rejects)
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
