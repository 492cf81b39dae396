"""Detect benchmark contamination with a prefix-filtered set join, using only built-in Spark expressions.

Each window of a benchmark item is a set of shingles at known offsets. A document can meet the containment threshold
only if it contains one of the window's rarest shingles (its *prefix*), so only those are joined. Length and positional
filters then prune candidates with too few nearby benchmark shingles, and the rest are verified against the aligned span
of the document. Shingles are compared as text to rule out hash collisions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from winback.functions.records import make_struct
from winback.llm.corpus import ROW_KEY, row_key, sanitize_text, with_lookup
from winback.llm.expressions import (
    ALPHANUMERIC_WORD_PATTERN,
    extract_matches,
    ascii_lower,
    covered_length,
    let,
    shingles,
)
from winback.plans.execution import materialize
from winback.plans.joins import skew_safe_join

# Broadcast threshold for the benchmark shingles. Above it, a shuffle join is used.
MOST_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle_width: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` (word offsets), ``item_ids`` and ``contaminated`` to each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window``
    consecutive words of a ``benchmark`` text, or the whole text if shorter. It matches where a document contains at
    least the fraction ``containment`` of its shingles at the expected offsets, so the default requires an exact match.
    Every word in a matched span counts as a hit.

    Null text has no words or windows. Items with a null id still produce hits but are omitted from ``item_ids``.
    Duplicate items count once, and duplicate documents each get their own result.
    """
    if min(window, shingle_width) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "windows and shingles need a word, and containment must lie above 0 and at most at 1"
        )
    item_windows = materialize(
        _extract_item_windows(benchmark, window), "benchmark-windows"
    )
    window_shingles = _extract_window_shingles(
        item_windows.select("window").distinct(), shingle_width
    )
    vocabulary = (
        window_shingles.select("shingle", "width")
        .distinct()
        .withColumn("token", monotonically_increasing_id())
    )
    vocabulary = materialize(vocabulary, "benchmark-shingles")
    postings = materialize(_build_postings(docs, vocabulary), "postings")
    prefixes = _select_prefix_shingles(
        window_shingles.join(vocabulary.drop("width"), "shingle"), postings, containment
    )
    occurrences = _find_occurrences(
        _with_neighbours(postings, max(window - shingle_width, 0)), prefixes
    )
    hits = skew_safe_join(occurrences, item_windows, ["window"]).groupBy(ROW_KEY)
    hits = hits.agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    with_word_counts = docs.withColumn(
        "n_words",
        regexp_count(sanitize_text(), lit(ALPHANUMERIC_WORD_PATTERN)).cast("long"),
    )
    return with_lookup(
        with_word_counts, row_key(), materialize(hits, "hits"), _contamination_columns
    )


def _words() -> Column:
    return extract_matches(let(sanitize_text(), ascii_lower), ALPHANUMERIC_WORD_PATTERN)


def _extract_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    windows = let(
        _words(),
        lambda words: shingles(
            words, greatest(lit(1), least(lit(window), size(words)))
        ),
    )
    return benchmark.select("item_id", explode(windows).alias("window")).distinct()


def _extract_window_shingles(windows: DataFrame, shingle_width: int) -> DataFrame:
    tokenized = windows.withColumn("words", split("window", " ")).withColumn(
        "length", size("words")
    )
    tokenized = tokenized.withColumn("width", least("length", lit(shingle_width)))
    exploded_shingles = posexplode(shingles(col("words"), col("width"))).alias(
        "offset", "shingle"
    )
    return tokenized.select("window", "length", "width", exploded_shingles)


def _build_postings(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return every corpus position where a benchmark shingle starts. Other shingles cannot contribute to an overlap."""
    size_bytes, widths = vocabulary.agg(
        F.sum(octet_length("shingle") + _BYTES_PER_ENTRY), collect_set("width")
    ).first()
    tokens = vocabulary.select("shingle", "token")
    if (size_bytes or 0) <= MOST_BROADCAST_BYTES:
        tokens = broadcast(tokens)
    texts = docs.select(row_key(), _words().alias("words")).withColumn(
        "width", explode(lit(sorted(widths) or [1]))
    )
    exploded_shingles = posexplode(shingles(col("words"), col("width"))).alias(
        "position", "shingle"
    )
    doc_shingles = texts.withColumn("n_words", size("words")).select(
        ROW_KEY, "n_words", "width", exploded_shingles
    )
    return doc_shingles.join(tokens, "shingle").drop("shingle")


def _select_prefix_shingles(
    window_shingles: DataFrame, postings: DataFrame, containment: float
) -> DataFrame:
    """Select each window's prefix: its rarest shingles, at least one of which must appear in any match."""
    with_counts = skew_safe_join(
        window_shingles, postings.groupBy("token").count(), ["token"], "left"
    ).fillna({"count": 0})
    windows = with_counts.groupBy("window", "length").agg(
        sort_array(collect_list(struct("count", "token", "offset"))).alias("by_rarity"),
        collect_list(struct("offset", "token")).alias("expected"),
    )
    min_overlap = ceil(size("expected") * lit(Decimal(str(containment)))).cast("int")
    prefix = F.slice("by_rarity", 1, size("expected") - min_overlap + 1)
    return windows.select(
        "window", "length", "expected", min_overlap.alias("needed"), inline(prefix)
    ).filter("count > 0")


def _with_neighbours(postings: DataFrame, reach: int) -> DataFrame:
    """Add the same document's postings within ``reach`` positions of each posting, and how many of them precede it."""
    window_spec = Window.partitionBy(ROW_KEY, "width").orderBy("position")
    nearby = collect_set(struct("position", "token")).over(
        window_spec.rangeBetween(-reach, reach)
    )
    n_preceding = count("*").over(window_spec.rangeBetween(-reach, 0)) - 1
    return postings.distinct().withColumns({"nearby": nearby, "before": n_preceding})


def _find_occurrences(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    offset = col("offset")
    n_preceding = col("before")
    min_overlap = col("needed")
    start = col("position") - offset
    length_filter = (
        (start >= 0)
        & (start + col("length") <= col("n_words"))
        & (size("nearby") >= min_overlap)
    )
    max_overlap = least(n_preceding, offset) + least(
        size("nearby") - n_preceding, size("expected") - offset
    )
    aligned = transform(
        "nearby",
        lambda posting: make_struct(
            offset=posting["position"] - start, token=posting["token"]
        ),
    )
    is_contained = size(array_intersect(aligned, col("expected"))) >= min_overlap
    candidates = skew_safe_join(postings, prefixes, ["token"]).filter(
        length_filter & (max_overlap >= min_overlap)
    )
    return candidates.filter(is_contained).select(
        ROW_KEY, "window", start.alias("start"), (start + col("length")).alias("end")
    )


def _contamination_columns(found: Column) -> dict[str, Column]:
    spans = coalesce(found["spans"], array())
    return {
        "n_hit": covered_length(spans),
        "hit_spans": spans,
        "item_ids": coalesce(found["item_ids"], array()),
        "contaminated": found.isNotNull(),
    }
