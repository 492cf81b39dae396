"""Self-joins in tiles of bounded size, for reports with one row per pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from winback.plans.execution import get_shuffle_partitions


def tiled_self_join(
    df: DataFrame,
    group_cols: Sequence[str],
    group_size: Column,
    id_col: str,
    tile_side: int,
) -> DataFrame:
    """Return all pairs of rows within each group as structs ``a`` and ``b``, where ``a`` has the lower ``id_col``.

    ``group_size`` is an upper bound on the group's row count. Each group is hashed into blocks of about
    ``tile_side`` rows and each pair of blocks is joined in its own tile, which distributes large groups across the
    cluster. The partition count is fixed because AQE would coalesce the partitions based on their small input size.
    """
    num_blocks = ceil(group_size / tile_side).cast("int")
    tiled_df = df.select(
        *group_cols,
        struct(*df.drop(*group_cols).columns).alias("member"),
        num_blocks.alias("blocks"),
    )
    tiled_df = tiled_df.withColumn(
        "block", pmod(xxhash64(f"member.{id_col}"), col("blocks")).cast("int")
    )
    tiled_df = tiled_df.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )
    tiled_df = tiled_df.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    tile_keys = [*group_cols, "low", "high"]
    tiled_df = tiled_df.repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)
    left = tiled_df.select(*tile_keys, col("member").alias("a"), "partner")
    right = tiled_df.select(*tile_keys, col("member").alias("b"), "block")
    pair_condition = (col("partner") == col("block")) & (
        col(f"a.{id_col}") < col(f"b.{id_col}")
    )
    return left.join(right, tile_keys).filter(pair_condition).select("a", "b")
