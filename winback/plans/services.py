"""Per-row calls from the executors to an external service, such as a language model or a message gateway."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from winback.plans.execution import materialize
from winback.sources.files import HadoopFolder, create_temp_folder

# Rows per task in each shard, unless the service sets rows_per_task. A batch consists of one or more shards.
ROWS_PER_TASK = 1000
_MAX_SHARDS = 100
_MAX_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class Service:
    """Connection and concurrency settings for a service. At most ``tasks * calls_per_task`` calls are in flight.

    Attributes:
        connect: client factory, run once per task; returns a thread-safe function called with each row's arguments.
        calls_per_task: maximum number of concurrent calls per task.
        tasks: number of concurrent tasks; defaults to one per cluster core.
        rows_per_task: approximate rows per task, and therefore the number of calls a task retry repeats. By default
            it starts at 1000 and adapts to the service's throughput, up to 100,000.
        reconnect_after: backoff delay in seconds before each connection retry.
        wave_seconds: target batch duration, used to size batches when ``rows_per_task`` is not set.
    """

    connect: Callable[[], Callable[..., str | None]]
    calls_per_task: int = 8
    tasks: int | None = None
    rows_per_task: int | None = None
    reconnect_after: Sequence[float] = (0.2, 1.0, 3.0)
    wave_seconds: float = 30.0


def waves(rows: DataFrame, service: Service, key: Sequence[str]) -> Iterator[DataFrame]:
    """Split rows by a hash of their unique ``key`` into batches, each sized for one wave of the service's tasks.

    A job that persists each batch's responses before starting the next repeats at most one batch after a restart.
    Each batch costs a Spark job and a store version regardless of size, so faster services get larger batches.
    """
    spark = rows.sparkSession
    rows = materialize(rows, "calls")
    num_shards = math.ceil(
        rows.count()
        / (_get_task_count(rows, service) * (service.rows_per_task or ROWS_PER_TASK))
    )
    if num_shards <= 1:
        yield from [rows] * num_shards
        return
    folder = HadoopFolder(spark, create_temp_folder(spark, "waves"))
    sharded_df = rows.withColumn("wave", pmod(xxhash64(*key), lit(num_shards))).hint(
        "rebalance", "wave"
    )
    sharded_df.write.partitionBy("wave").parquet(folder.resolve("rows"))
    pending_shards = folder.subfolders("rows")
    batch_size = 1
    while pending_shards:
        batch_shards = pending_shards[:batch_size]
        pending_shards = pending_shards[batch_size:]
        start = time.monotonic()
        yield spark.read.schema(rows.schema).parquet(*map(folder.resolve, batch_shards))
        if service.rows_per_task is None:
            batch_size = _next_batch_size(
                batch_size, time.monotonic() - start, service.wave_seconds
            )


def with_service_responses(
    df: DataFrame, service: Service, argument_cols: Sequence[str]
) -> DataFrame:
    """Call the service per row with ``argument_cols`` as kwargs, adding ``answer``, ``error`` and ``called_at``.

    A failed call does not affect other rows. Spark repeats the calls whenever it recomputes the result, so write it
    out before reusing it.
    """
    connect = service.connect
    calls_per_task = service.calls_per_task
    retry_delays = service.reconnect_after
    argument_cols = list(argument_cols)

    # Nested so that it is pickled by value and the executors do not need this package installed.
    def call_service(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def try_call(func: Callable, kwargs: dict) -> tuple[object, str | None]:
            try:
                return func(**kwargs), None
            except Exception as error:
                return None, str(error) or type(error).__name__

        for delay in (0, *retry_delays):
            time.sleep(delay)
            client, connection_error = try_call(connect, {})
            if not connection_error:
                break

        def send_request(kwargs: dict) -> tuple[str | None, str | None, datetime]:
            called_at = datetime.now()
            response, error = (
                (None, connection_error)
                if connection_error
                else try_call(client, kwargs)
            )
            return response if isinstance(response, str) else None, error, called_at

        result_type = pa.struct(
            {
                "answer": pa.string(),
                "error": pa.string(),
                "called_at": pa.timestamp("us"),
            }
        )
        with ThreadPoolExecutor(calls_per_task) as pool:
            map_fn = pool.map if calls_per_task > 1 else map
            for batch in batches:
                results = pa.array(
                    list(map_fn(send_request, batch.select(argument_cols).to_pylist())),
                    result_type,
                )
                yield pa.record_batch(
                    [*batch.columns, *results.flatten()],
                    [*batch.schema.names, *result_type.names],
                )

    schema = (
        StructType(list(df.schema))
        .add("answer", StringType())
        .add("error", StringType())
    )
    return df.repartition(_get_task_count(df, service)).mapInArrow(
        call_service, schema.add("called_at", TimestampNTZType())
    )


def _next_batch_size(num_shards: int, seconds: float, target_seconds: float) -> int:
    """Return how many shards fit in the target time at the last batch's rate, capping growth to limit outliers."""
    growth = (
        _MAX_GROWTH_FACTOR
        if seconds * _MAX_GROWTH_FACTOR <= target_seconds
        else target_seconds / seconds
    )
    return max(1, min(int(num_shards * growth), _MAX_SHARDS))


def _get_task_count(rows: DataFrame, service: Service) -> int:
    return service.tasks or rows.sparkSession.sparkContext.defaultParallelism
