"""Helpers for reading corpus tables and joining operator results back to their input rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

ROW_KEY = "row_key"
ORIGINAL = "original"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_key() -> Column:
    """Build a join key from the document id and text hash. Using a struct makes the join null-safe on the id."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    ).alias(ROW_KEY)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def pack_original_row(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, plus the full row as a struct so operator outputs cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias(ORIGINAL))


def unpack_original_row(df: DataFrame) -> DataFrame:
    """Restore the rows saved by ``pack_original_row``."""
    return df.select(f"{ORIGINAL}.*")


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, evaluating the struct only once."""
    name = unique_column_name(df, "fields")
    with_struct = df.withColumn(name, struct_col)
    return with_struct.withColumns(
        {field: col(name)[field] for field in with_struct.schema[name].dataType.names}
    ).drop(name)


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``key`` to the first column of ``lookup`` and add the columns from ``build_columns(match)``.

    The lookup key must be unique. ``match`` is a struct of the remaining lookup columns, which prevents name
    collisions with ``df``. It is null for unmatched rows.
    """
    key_name = unique_column_name(df, "lookup_key")
    match_name = unique_column_name(df, "found")
    packed = lookup.select(
        col(lookup.columns[0]).alias(key_name),
        struct(*lookup.columns[1:]).alias(match_name),
    )
    joined = df.withColumn(key_name, key).join(packed, key_name, "left")
    return joined.withColumns(dict(build_columns(col(match_name)))).drop(
        key_name, match_name
    )


def is_held_out() -> Column:
    """Return whether a document is in the deterministic 20% holdout split used for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``(doc_id, text, label)``.

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels. The sampled ids are broadcast to
    avoid shuffling text; ``max_rows`` bounds the broadcast size.
    """
    valid_labels = labels.filter(col(label_col).isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg(label_col).alias("share"))
        .filter("share IN (0, 1)")
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    sampled_labels = sampled_labels.select("doc_id", (col("share") == 1).alias("label"))
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return sample.withColumn("text", sanitize_text())
