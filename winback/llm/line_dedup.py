"""Line-level deduplication of boilerplate shared by many documents, such as menus, notices and signatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from winback.llm.corpus import ROW_KEY, row_key, sanitize_text, with_lookup
from winback.llm.expressions import WHITE_SPACE, ascii_lower, let
from winback.plans.execution import materialize
from winback.plans.joins import skew_safe_join


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Drop common lines, adding ``kept_text``, ``n_lines``, ``n_dropped`` and ``dropped_lines`` (zero-based positions).

    Text is split on ``\\n``. Each line's key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has
    at least ``min_length`` code points and appears in at least ``min_documents`` documents, every occurrence is
    dropped. Other lines are unchanged. Null or empty text counts as one empty line. Rows sharing a ``doc_id``,
    including null, count as one document, but each is returned with its own lines.

    Only 128-bit hashes are counted, with partial aggregation before the shuffle, so very common lines do not cause
    skew. Text is shuffled at most once, to join it with the dropped line positions.
    """
    lines = materialize(_hash_lines(docs, min_length), "lines")
    doc_frequencies = lines.groupBy("line_hash").agg(
        count_distinct(struct(f"{ROW_KEY}.doc_id")).alias("documents")
    )
    common_hashes = materialize(
        doc_frequencies.filter(col("documents") >= min_documents).select("line_hash"),
        "common-lines",
    )
    dropped_lines = skew_safe_join(lines, common_hashes, ["line_hash"])
    dropped_positions = dropped_lines.groupBy(ROW_KEY).agg(
        sort_array(collect_set("position")).alias("positions")
    )
    # Joining directly on the aggregate would stop Spark from splitting partitions skewed by duplicate documents.
    dropped_positions = materialize(dropped_positions, "dropped-lines")
    return with_lookup(
        docs,
        row_key(),
        dropped_positions,
        lambda match: _line_dedup_columns(coalesce(match["positions"], array())),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    texts = docs.select(row_key(), sanitize_text().alias("text"))
    lines = texts.select(
        ROW_KEY, posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = lines.withColumn("line", btrim("line", lit(WHITE_SPACE))).filter(
        length("line") >= min_length
    )
    return stripped.select(
        ROW_KEY, "position", unhex(md5(ascii_lower(col("line")))).alias("line_hash")
    )


def _line_dedup_columns(dropped_positions: Column) -> dict[str, Column]:
    def concat_retained_lines(lines: Column) -> Column:
        retained_positions = array_except(
            sequence(lit(0), size(lines) - 1), dropped_positions
        )
        return concat_ws(
            "\n", transform(retained_positions, lambda position: lines[position])
        )

    all_lines = split(sanitize_text(), "\n")
    return {
        "n_lines": size(all_lines).cast("long"),
        "n_dropped": size(dropped_positions).cast("long"),
        "dropped_lines": dropped_positions,
        "kept_text": when(size(dropped_positions) == 0, sanitize_text()).otherwise(
            let(all_lines, concat_retained_lines)
        ),
    }
