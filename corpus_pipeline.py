"""Prepare training tokens: filter toxic documents, boilerplate, near-duplicates and benchmark leaks, then tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``, where the directory ``sf_dir`` contains the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from winback.llm import bpe
from winback.llm.corpus import (
    ORIGINAL,
    read_table,
    unpack_original_row,
    pack_original_row,
)
from winback.llm.decontamination import find_contamination
from winback.llm.jaccard_join import JaccardJoin
from winback.llm.line_dedup import drop_common_lines
from winback.llm.queries import (
    load_multilingual_vocabulary,
    token_digests,
    load_training_labels,
)
from winback.llm.toxicity import score_toxicity, train_toxicity
from winback.plans.execution import materialize
from winback.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with toxicity below 0.5. Null and empty texts are kept, as are all rows if no label is toxic."""
    model = train_toxicity(docs, load_training_labels(spark, sf_dir))
    return unpack_original_row(
        score_toxicity(pack_original_row(docs), model).filter("score < 0.5")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents and update ``n_chars``.

    All rows are kept, even if their text becomes empty. Rows with no removed lines, such as null texts, are unchanged.
    """
    updates = {"text": col("kept_text"), "n_chars": length("kept_text")}
    row = col(ORIGINAL)
    for name in updates.keys() & set(docs.columns):
        row = row.withField(
            name,
            when(col("n_dropped") > 0, updates[name]).otherwise(col(ORIGINAL)[name]),
        )
    return unpack_original_row(
        drop_common_lines(pack_original_row(docs)).withColumn(ORIGINAL, row)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each connected component (Jaccard similarity >= 0.8 on five-word shingles).

    Documents with no words match nothing and are kept. Duplicate rows are reduced to one.
    """
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return unpack_original_row(
        find_contamination(pack_original_row(docs), benchmark).filter(
            "NOT contaminated"
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids``, token count, and digests of the token ids and the decoded text.

    A null or empty text has no tokens.
    """
    encoded = bpe.encode(docs, load_multilingual_vocabulary(), round_trip=True)
    return encoded.select("doc_id", *token_digests(), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in the shared directory for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "source", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.source).write.parquet(arguments.output)
