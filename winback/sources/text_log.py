"""Parse the shop's plain-text notification log. Each entry has a header line, a message and a terminator line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    struct,
    url_decode,
    when,
)

from winback.functions.text import strict_cast
from winback.plans.execution import materialize
from winback.sources.schemas import TIMESTAMP_TYPE

ENTRY_TERMINATOR = "─" * 60

_SEPARATOR = f"\n{ENTRY_TERMINATOR}\n"
_BYTE_ORDER_MARK_SIZE = 3

# A message that itself ends with a terminator line leaves an extra terminator at the start of the next entry.
_ENTRY_PATTERN = (
    rf"(?s)\A(?:{ENTRY_TERMINATOR}\n)*+\[([^\]\n]*)\] \[([^\]\n]*)\] To: ([^\n]*)\n(.*)"
)


def read_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a folder of UTF-8 log files into ``notification_log`` rows, each with its ``file_name``.

    Malformed or truncated entries have a null ``logged_at`` and keep their raw text in ``unread_text``. The terminator
    line is the record separator, so Spark can split files of any size at entry boundaries.
    """
    records = spark.read.text(
        str(folder), lineSep=_SEPARATOR, recursiveFileLookup=True
    ).select(
        "value",
        struct(
            "_metadata.file_path", "_metadata.file_name", "_metadata.file_size"
        ).alias("file"),
        struct(
            "_metadata.file_block_start", monotonically_increasing_id().alias("number")
        ).alias("place"),
    )
    records = materialize(records, "log-records")
    flagged = records.join(
        materialize(_find_truncated_records(records), "cut-short"),
        ["file", "place"],
        "left",
    )

    raw_timestamp, *text_cols = (
        regexp_extract("value", _ENTRY_PATTERN, group) for group in range(1, 5)
    )
    logged_at = when(
        F.col("cut_short").isNull(), strict_cast(raw_timestamp, TIMESTAMP_TYPE)
    )
    return flagged.select(
        logged_at.alias("logged_at"),
        *(
            col.alias(name)
            for col, name in zip(text_cols, ["channel_tag", "recipient", "message"])
        ),
        url_decode(replace("file.file_name", lit("+"), lit("%2B"))).alias("file_name"),
        when(logged_at.isNull(), F.col("value")).alias("unread_text"),
    )


def _find_truncated_records(records: DataFrame) -> DataFrame:
    """Find the last record of each file with no final terminator by comparing file size with total record size."""
    separator_size = len(_SEPARATOR.encode())
    file_stats = records.groupBy("file").agg(
        F.max("place").alias("place"),
        (F.sum(octet_length("value") + separator_size) - separator_size).alias("size"),
    )
    truncated = file_stats.filter(
        (F.col("file.file_size") - F.col("size")).isin(0, _BYTE_ORDER_MARK_SIZE)
    )
    return truncated.select("file", "place", lit(True).alias("cut_short"))
