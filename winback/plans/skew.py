"""Skew handling: detect the few keys that are too large for one task and process them separately.

A window partitioned by user, session or pair is the cheapest plan for nearly every key, but would sort all rows of
the guest account, or of a bot, on a single core. These hot keys are therefore detected first. Regular keys use the
plain window, and only hot keys incur the cost of being split across tasks. Both paths give the same result, so the
choice only affects performance.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    spark_partition_id,
    struct,
    xxhash64,
)

from winback.plans.execution import materialize, get_shuffle_partitions
from winback.plans.joins import union_by_name

SLICE_COLUMN = "slice_no"

# A key is hot if it alone fills half a shuffle partition and has enough rows for the skew to matter.
SMALLEST_HOT_KEY = 50_000
SAMPLED_SHARE = 0.002


@dataclass(frozen=True)
class HotKeys:
    """The hot (skewed) values of a set of key columns.

    Attributes:
        hashes: hashes of the hot key values; at most two per shuffle partition.
        slices: number of slices to split their rows into, each about half the size of a shuffle partition.
    """

    keys: Sequence[str]
    hashes: Sequence[int] = ()
    slices: int = 0

    @classmethod
    def among(cls, keys: Sequence[str], *tables: DataFrame) -> HotKeys:
        """Detect hot keys in the union of ``tables`` by sampling their key columns."""
        max_slices = _max_slices(tables[0])
        sample_df = union_by_name(
            table.select(*keys).sample(SAMPLED_SHARE, seed=0) for table in tables
        )
        key_counts = (
            sample_df.select(xxhash64(*keys).alias("hash")).rollup("hash").count()
        )
        candidates = key_counts.filter(col("count") >= SMALLEST_HOT_KEY * SAMPLED_SHARE)
        counts = dict(
            candidates.orderBy(desc("count"), "hash").limit(max_slices + 1).collect()
        )
        slice_size = counts.pop(None, 1) / max_slices
        hot_counts = {
            key_hash: count for key_hash, count in counts.items() if count >= slice_size
        }
        return cls(
            keys, list(hot_counts), math.ceil(sum(hot_counts.values()) / slice_size)
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into regular-key rows and hot-key rows."""
        is_hot = xxhash64(*self.keys).isin(list(self.hashes))
        return rows.filter(~is_hot), rows.filter(is_hot)

    def parts(
        self, rows: DataFrame, order_by: Sequence[Column | str]
    ) -> list[DataFrame]:
        """Return the regular-key rows and, if there are hot keys, their rows range-partitioned into even slices.

        The second DataFrame has a ``slice_no`` column. ``order_by`` must start with the key and end with a tiebreaker,
        so that traffic spikes and duplicates are split too. Spark samples the range boundaries, so the slices are
        materialized to keep them stable.
        """
        if not self:
            return [rows]
        regular_df, hot_df = self.split(rows)
        sliced_df = hot_df.repartitionByRange(self.slices, *order_by).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
        return [regular_df, materialize(sliced_df, "slices")]

    def with_totals(
        self, rows: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add per-key aggregates to every row. There are few hot keys, so their aggregates are broadcast."""
        window_cols = {
            name: agg.over(Window.partitionBy(*self.keys))
            for name, agg in aggregates.items()
        }
        if not self:
            return rows.withColumns(window_cols)
        regular_df, hot_df = self.split(rows)
        # A struct join key is null-safe, which matches how window partitioning treats null keys.
        hot_df = hot_df.withColumn("hot_key", struct(*self.keys))
        hot_totals = hot_df.groupBy("hot_key").agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        return regular_df.withColumns(window_cols).unionByName(
            hot_df.join(broadcast(hot_totals), "hot_key").drop("hot_key")
        )

    def without(self, rows: DataFrame, excluded_df: DataFrame) -> DataFrame:
        """Anti-join ``rows`` with ``excluded_df``. Hot keys use a broadcast join to avoid shuffling their rows."""
        keys = list(self.keys)
        if not self:
            return rows.join(excluded_df, keys, "left_anti")
        (regular_df, hot_df), (_, excluded_hot_keys) = self.split(rows), self.split(
            excluded_df.select(*keys)
        )
        filtered_hot_df = hot_df.join(
            broadcast(excluded_hot_keys.distinct()), keys, "left_anti"
        )
        return regular_df.join(excluded_df, keys, "left_anti").unionByName(
            filtered_hot_df
        )


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Place each slice in its own partition.

    Hot-key rows compress so well that AQE, which sizes partitions by bytes, would otherwise coalesce the slices.
    """
    return sliced_df.repartitionById(_max_slices(sliced_df), SLICE_COLUMN)


def _max_slices(rows: DataFrame) -> int:
    return 2 * get_shuffle_partitions(rows.sparkSession)
