"""Queries that run each operator on a full table and return counts and digests that are cheap to store and compare.

The ``*_SQL`` constants are DuckDB reference queries for some of the results. They read views named after the tables.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from winback.llm import bpe
from winback.llm.corpus import is_held_out, read_table
from winback.llm.decontamination import find_contamination
from winback.llm.expressions import format_spans
from winback.llm.jaccard_join import JaccardJoin
from winback.llm.line_dedup import drop_common_lines
from winback.llm.main_text import extract_main_text
from winback.llm.personal_data import find_personal_data
from winback.llm.quality import apply_quality_rules, train_quality_rules
from winback.llm.secret_scan import find_secrets
from winback.llm.substring_dedup import remove_repeated_passages
from winback.llm.toxicity import score_toxicity, train_toxicity

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``token_ids`` and ``decoded_bytes``."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(btrim(to_json("token_ids"), lit("[]"))).alias("ids_sha256"),
        _sha256(col("decoded_bytes")).alias("decoded_sha256"),
    ]


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to token ids, decode it again, and return the token count and digests."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, load_multilingual_vocabulary(tokenizer_dir), round_trip=True
    ).select("doc_id", *token_digests())


COMMON_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and return line counts and a digest of the remaining text."""
    deduplicated = drop_common_lines(
        read_table(spark, data_dir, "documents"), min_documents=10
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256(col("kept_text")).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document. Return counts and a digest for the four base kinds, and spans for all kinds."""
    detections = find_personal_data(read_table(spark, data_dir, "documents"))
    return detections.select("doc_id", *_span_digests(["email", "ip", "card", "phone"]))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document. Return counts and a digest for the three base kinds, and spans for all kinds."""
    detections = find_secrets(read_table(spark, data_dir, "documents"))
    return detections.select("doc_id", *_span_digests(["assign", "access", "hex"]))


REPEATED_PASSAGES_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts FROM documents),
words AS (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS position FROM split),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM words),
judged AS (SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS copied FROM windows),
covered AS (
    SELECT *, bool_or(copied) OVER (PARTITION BY doc_id ORDER BY position ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in an earlier document, and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(col("kept_text")).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic statistics, its quality filter result, and the deciding learned rule, if any."""
    docs = read_table(spark, data_dir, "documents")
    classified = apply_quality_rules(
        docs, train_quality_rules(docs, load_training_labels(spark, data_dir))
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return classified.select("doc_id", *stat_columns, "base_failed", "kept", "rule")


BENCHMARK_HITS_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
windows AS (
    SELECT id AS item_id, unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS run
    FROM split WHERE is_item AND len(words) > 0),
runs AS (
    SELECT id, unnest([{'start': i, 'run': words[i:i + n - 1]} FOR i IN range(1, len(words) - n + 2)], max_depth := 2)
    FROM split, (SELECT DISTINCT len(run) AS n FROM windows) WHERE NOT is_item),
hit AS (SELECT id, item_id, unnest(range(start, start + len(run))) AS position FROM runs JOIN windows USING (run)),
hits AS (
    SELECT id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hit GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matching items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(item_ids_csv).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences (``start:end``). Training excludes held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    sentence_spans = transform(
        "toxic_sentences", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return score_toxicity(
        docs, train_toxicity(docs, load_training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join(sentence_spans, ",").alias("toxic_sentences"),
    )


SIMILARITY_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 2, 1) + 1)]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
entries AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity of at least 0.9 on three-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    ).components()


def _sha256(value: Column) -> Column:
    return sha2(value, 256)


def _span_digests(base_kinds: Sequence[str]) -> list[Column]:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return [
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _sha256(format_spans(filter_spans(*base_kinds))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    ]
