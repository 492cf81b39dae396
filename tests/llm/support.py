"""Helpers for building small corpora. All texts, addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\v\f\r",
    "one",
    "É é İ K 🙂\N{NO-BREAK SPACE}x\x85y\x1cz\0",
    " a  b\r\n",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all four tables as Parquet and return the directory path; omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def random_words(rng: Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random synthetic words of two to six letters."""
    return [_make_word(rng.randrange(vocabulary)) for _ in range(n_words)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def word_ngrams(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _make_word(word_id: int) -> str:
    digest = hashlib.md5(str(word_id).encode()).digest()
    return "".join(
        string.ascii_lowercase[byte % 26] for byte in digest[: 2 + word_id % 5]
    )


def _to_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )
