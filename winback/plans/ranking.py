"""Distributed ranking, rank cutoffs and id generation that avoid moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from winback.plans.execution import materialize

_ID_BUCKETS = 65536
_HISTOGRAM_BITS = 12


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number ordered by ``order_by``, which must have no ties.

    Rows are sorted in parallel and numbered within each partition. Offsets computed from the cumulative partition
    sizes, which take only one row per task, then make the numbers global.
    """
    local_id_cols = {
        "part_no": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    numbered_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(local_id_cols),
        "ranks",
    )
    partition_stats = numbered_df.groupBy("part_no").agg(
        F.count("*").alias("rows"), F.max(output_col).alias("last")
    )
    offsets = partition_stats.select(
        "part_no",
        (F.sum("rows").over(Window.orderBy("part_no")) - col("last")).alias("shift"),
    )
    joined_df = numbered_df.join(broadcast(offsets), "part_no")
    return joined_df.select(
        *df.columns, (col(output_col) + col("shift")).alias(output_col)
    )


def with_new_ids(
    df: DataFrame, keys: Sequence[str], max_id: int, output_col: str, block: int = 1
) -> DataFrame:
    """Allocate ``block`` consecutive ids above ``max_id`` to each row and store the first in ``output_col``.

    Rows are hash-bucketed by ``keys``, which must be unique, and numbered within each bucket. The ids are
    deterministic, so a retried task assigns the same ones, and they are nearly contiguous for large inputs.
    """
    bucketed_df = df.withColumn("stripe", _id_bucket(keys))
    index_in_bucket = (
        row_number().over(Window.partitionBy("stripe").orderBy(*keys)).cast("bigint")
        - 1
    )
    numbered_df = bucketed_df.withColumn(
        output_col, index_in_bucket * _ID_BUCKETS + col("stripe")
    ).drop("stripe")
    return numbered_df.withColumn(output_col, max_id + 1 + col(output_col) * block)


def repartition_by_id_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-partition rows for :func:`with_new_ids`. Once cached, any subset can be assigned ids without a shuffle."""
    return df.repartition(_id_bucket(keys))


def find_rank_cutoff(
    df: DataFrame, value: Column, get_target_rank: Callable[[int], int]
) -> int | None:
    """Return a cutoff with exactly ``get_target_rank(n)`` of the n values at or below it, or None for empty input.

    Values must be distinct 64-bit integers. Each pass builds a histogram of at most 4096 buckets and narrows to the
    bucket containing the cutoff, so no input rows are shuffled and at most six passes are needed.
    """
    remaining, shift = None, 64
    while True:
        shift = max(shift - _HISTOGRAM_BITS, 0)
        bucket = shiftright(value, shift)
        histogram = sorted(df.groupBy(bucket).count().collect())
        if not histogram:
            return None
        if remaining is None:
            remaining = get_target_rank(sum(count for _, count in histogram))
        for bucket_id, count in histogram:
            if count >= remaining:
                break
            remaining -= count
        if count == remaining or shift == 0:
            return ((bucket_id + 1) << shift) - 1
        df = df.filter(bucket == bucket_id)


def _id_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_ID_BUCKETS))
