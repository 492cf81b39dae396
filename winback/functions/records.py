"""Helpers for building structs from keyword arguments. Inlining an array of them unpivots a wide row into report rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def make_struct(**fields: object) -> Column:
    """Build a struct from columns and literals. Strings are treated as literals, not column names."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def create_literal_df(spark: SparkSession, *records: Column) -> DataFrame:
    """Create a small DataFrame from literal structs. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(inline(array(*records)))
