"""Write a stream to a dedicated store, committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from winback.sources.store import StagedWrite, Store

LAST_BATCH_ID_KEY = "stream/last_batch"


@dataclass(frozen=True)
class StagedChanges:
    """Table writes and metadata updates staged by a micro-batch."""

    append: Sequence[StagedWrite] = ()
    replace: Sequence[StagedWrite] = ()
    marks: Mapping[str, Any] = field(default_factory=dict)


def start_stream(
    stream_df: DataFrame,
    store: Store,
    stage_batch: Callable[[DataFrame], StagedChanges],
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a stream that runs every ``trigger_interval`` or, by default, processes all available data and stops.

    Each micro-batch's changes are committed together with its batch ID. Spark replays a batch if it stopped before
    checkpointing it, so batches already in the store are skipped. Late rows must never be dropped, so streaming
    state could never be evicted. The queries are therefore stateless and read the stored table partitions they need.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.marks.get(LAST_BATCH_ID_KEY, -1):
            changes = stage_batch(batch)
            store.publish(
                changes.append,
                changes.replace,
                {**changes.marks, LAST_BATCH_ID_KEY: batch_id},
            )

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{store.path}/checkpoint"
    )
    return writer.trigger(
        **(
            {"processingTime": format_interval(trigger_interval)}
            if trigger_interval
            else {"availableNow": True}
        )
    ).start()


def format_interval(duration: timedelta) -> str:
    """Format a duration as a Spark interval string for windows and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"
