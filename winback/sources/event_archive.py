"""Event history partitioned and sorted for data skipping on date, event type and user."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from winback.functions.events import is_event
from winback.functions.numbers import money_sum
from winback.functions.times import date_of
from winback.sources.schemas import USER_EVENTS


class EventArchive:
    """A Parquet table partitioned by event date and sorted by event type and user within each partition.

    Date filters use partition pruning; type and user filters skip data using Parquet's min/max statistics.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def write_days(self, events: DataFrame) -> None:
        """Overwrite the date partitions present in ``events``, leaving other partitions unchanged."""
        # Ending the range key with event_id splits a busy day, or the guest account within it, into evenly sized files.
        sort_columns = ["event_date", "event_type", "user_id", "event_id"]
        dated_events = events.select(
            *USER_EVENTS.columns, date_of("event_ts").alias("event_date")
        )
        writer = (
            dated_events.repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
            .write.partitionBy("event_date")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def read(
        self,
        first_day: date | None = None,
        last_day: date | None = None,
        event_types: Sequence[str] = (),
        user_id: str | None = None,
    ) -> DataFrame:
        """Read events with their ``event_date``, applying any given filters. Both date bounds are inclusive."""
        events = self.spark.read.schema(f"{USER_EVENTS.ddl}, event_date date").parquet(
            self.path
        )
        if first_day is not None:
            events = events.filter(col("event_date") >= first_day)
        if last_day is not None:
            events = events.filter(col("event_date") <= last_day)
        if event_types:
            events = events.filter(is_event(*event_types))
        if user_id is not None:
            events = events.filter(col("user_id") == user_id)
        return events

    def stock(self) -> DataFrame:
        """Return the event count, distinct user count, price sum and time range per date and event type."""
        return (
            self.read()
            .groupBy("event_date", "event_type")
            .agg(
                count("*").alias("event_count"),
                count_distinct("user_id").alias("user_count"),
                money_sum("product_price").alias("price_sum"),
                F.min("event_ts").alias("first_ts"),
                F.max("event_ts").alias("last_ts"),
            )
        )
