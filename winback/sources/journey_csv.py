"""Parse marketing's customer journey CSV files into typed rows."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, monotonically_increasing_id, when

from winback.functions.text import strict_cast
from winback.sources.schemas import CUSTOMER_JOURNEYS

HEADER_PREFIX = "Customer ID,"

LOADED = "loaded"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

# Match lines with exactly the expected number of fields, quoted or unquoted. This check runs first because some
# lines, such as one with tens of thousands of commas, would make Spark's CSV parser fail the whole job.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_CSV_ROW_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(CUSTOMER_JOURNEYS.fields) - 1}}}\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with one record per line as ``journey_lines`` rows."""
    return spark.read.text(str(path)).select(
        monotonically_increasing_id().alias("line_id"),
        "_metadata.file_name",
        col("value").alias("line_text"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop empty and header lines, then add an ``outcome`` and the twenty typed journey columns.

    The typed columns are null unless the outcome is ``loaded``: exactly twenty fields, each empty or well-formed.
    """
    text = col("line_text")
    string_schema = ", ".join(f"{name} string" for name in CUSTOMER_JOURNEYS.columns)
    cells = when(
        text.rlike(_CSV_ROW_PATTERN),
        from_csv(
            text, string_schema, {"escape": '"', "charToEscapeQuoteEscaping": '"'}
        ),
    )
    parsed = lines.filter((text != "") & ~text.startswith(HEADER_PREFIX)).withColumn(
        "cells", cells
    )
    typed = parsed.withColumns(
        {
            f.name: strict_cast(col("cells")[f.name], f.type)
            for f in CUSTOMER_JOURNEYS.fields
        }
    )

    non_string_cols = [
        field.name for field in CUSTOMER_JOURNEYS.fields if field.type != "string"
    ]
    cast_failed = reduce(
        or_,
        (
            col("cells")[name].isNotNull() & col(name).isNull()
            for name in non_string_cols
        ),
    )
    outcome = (
        when(col("cells").isNull(), BAD_SHAPE)
        .when(cast_failed, BAD_VALUE)
        .otherwise(LOADED)
    )
    values = [
        when(col("outcome") == LOADED, col(name)).alias(name)
        for name in CUSTOMER_JOURNEYS.columns
    ]
    return typed.withColumn("outcome", outcome).select(
        *lines.columns, "outcome", *values
    )
