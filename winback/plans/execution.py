"""Execution helpers for caching, truncating lineage and running independent actions concurrently."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from winback.sources.files import create_temp_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_BYTES = 32 * 1024**2


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them back, to truncate lineage and survive executor loss."""
    path = create_temp_folder(rows.sparkSession, label)
    rows.write.parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query ends instead of waiting for garbage collection.

    Use this for a sequence of large steps that each write a table, so that the largest step bounds disk usage.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that each task can sort its rows in memory.

    A write with ``partitionBy`` sorts each task's rows, which are about ten times larger in memory than in Parquet.
    """
    previous_value = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    size, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", previous_value.strip().lower()
    ).groups()
    if int(size) * 1024 ** "bkmgtp".index(unit or "b") <= _SMALL_SPLIT_BYTES:
        yield
        return
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, _SMALL_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Spark recomputes cached partitions after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns results in input order. Any exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
