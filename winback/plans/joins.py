"""Join, union and top-N helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit


def skew_safe_join(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table aggregated by the join keys, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join partition only when both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. Aggregating by the join keys, before or after, prevents
    that. Adding a hash of the keys to the join keys forces dedicated shuffles. Spark still broadcasts a side
    that turns out to be small at runtime.
    """
    if any(rows.schema[key].dataType != per_key.schema[key].dataType for key in keys):
        raise TypeError(
            f"{', '.join(keys)} must have the same type on both sides, or the hashes would differ"
        )
    key_hash = F.hash(*keys)
    hashed_rows = rows.withColumn("key_hash", key_hash)
    hashed_per_key = per_key.withColumn("key_hash", key_hash)
    return hashed_rows.join(hashed_per_key, ["key_hash", *keys], how).drop("key_hash")


def with_exists_flag(
    rows: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether each row's ``key`` exists in ``lookup_df``, where it must be unique."""
    lookup_keys = lookup_df.select(key, lit(True).alias(flag_col))
    return rows.join(lookup_keys, key, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies a small row-number limit before the shuffle, so a hot key shuffles only ``limit`` rows
    per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_per_key(rows, keys, order_by, 1, "first_place").drop("first_place")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_aggregates(*aggregate_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    combined_df = union_by_name(aggregate_dfs)
    return combined_df.agg(
        *(first(name, ignorenulls=True).alias(name) for name in combined_df.columns)
    )
