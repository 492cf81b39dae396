"""Corpus-wide lookups of word n-grams that shuffle only a few bytes per n-gram.

Documents are partitioned into *blocks* of a few megabytes. Each block reduces its n-grams to distinct fingerprints and
packs them into one request row per hash *bucket*. A bucket receives every occurrence of its fingerprints and responds
with one byte for each, in request order, so positions and ids never leave the block. An n-gram reaches its bucket
once per block, regardless of how many documents contain it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from winback.llm.batches import TextBatch, to_binary_array
from winback.llm.corpus import ROW_KEY, row_key, sanitize_text
from winback.plans.execution import materialize

BLOCK_BYTES = 4 << 20

# ``note`` is opaque per-block metadata that is returned unchanged with the responses.
REQUEST_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "bucket": pa.int32(),
        "note": pa.binary(),
        "prints": pa.binary(),
        "values": pa.binary(),
    }
)
_RESPONSE_SCHEMA = "block int, bucket int, note binary, answers binary"
_BLOCKS_PER_BUCKET = 2
_ROW_BYTES = 64


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents as ``(block, doc_id, text_hash, text)``. Duplicate texts are distributed across blocks."""

    rows: DataFrame
    buckets: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DocumentBlocks:
        """Derive the block count from the corpus size and hash-partition the documents by id.

        If a repeated id, including null, would skew a block, all rows are partitioned by position instead.
        Positions can change between passes, so that assignment is first materialized to shared storage.
        """
        row_bytes = zeroifnull(octet_length("text")) + _ROW_BYTES
        sizes_by_id = docs.groupBy("doc_id").agg(
            F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("longest")
        )
        total_bytes, skew_bytes = sizes_by_id.agg(
            F.sum("total"), F.max(col("total") - col("longest"))
        ).first()
        num_blocks = math.ceil((total_bytes or 1) / block_bytes)
        is_skewed = (skew_bytes or 0) > block_bytes / 4
        key_hash = xxhash64(monotonically_increasing_id() if is_skewed else "doc_id")
        rows = docs.select(
            pmod(key_hash, lit(num_blocks)).cast("int").alias("block"),
            row_key(),
            sanitize_text().alias("text"),
        )
        rows = rows.select("block", f"{ROW_KEY}.*", "text")
        return cls(
            materialize(rows, "blocks") if is_skewed else rows,
            math.ceil(num_blocks / _BLOCKS_PER_BUCKET),
        )

    def map(self, func: Callable[[pa.Table], pa.Table], schema: pa.Schema) -> DataFrame:
        """Apply ``func(rows)`` to each block, with its rows in deterministic order."""
        return self.rows.groupBy("block").applyInArrow(
            lambda rows: func(_sort_documents(rows)), from_arrow_schema(schema)
        )

    def map_answered(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, BlockResponse], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``func(rows, response)`` to each block. Within a query, Spark reuses one text shuffle for all passes."""
        docs = self.rows.toDF(*self.rows.columns)
        cogrouped = docs.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, response: func(
                _sort_documents(rows), BlockResponse.of(response)
            ),
            from_arrow_schema(schema),
        )


@dataclass(frozen=True)
class BlockResponse:
    """A block's lookup results: one byte per distinct fingerprint, plus the ``note`` sent with its requests."""

    answers: np.ndarray
    note: bytes

    @classmethod
    def of(cls, rows: pa.Table) -> BlockResponse:
        return cls(
            TextBatch.of(rows.sort_by("bucket")["answers"]).data,
            b"".join(rows["note"].drop_null().to_pylist()),
        )


class Fingerprints:
    """A block's distinct n-gram hashes, in request order.

    A fingerprint has 32 bits within its bucket, which is enough when a collision only adds a candidate. Passing
    ``secondary_hashes``, independent hashes of the same n-grams, extends it to 96 bits.

    Attributes:
        first: the index of the first n-gram with each fingerprint.
        codes: the fingerprint index of each n-gram.
    """

    SHORT, LONG = 4, 12

    def __init__(
        self,
        hashes: np.ndarray,
        buckets: int,
        secondary_hashes: np.ndarray | None = None,
    ) -> None:
        codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
        first_indices = np.flatnonzero(
            np.diff(np.maximum.accumulate(codes), prepend=-1)
        )
        bucket_ids = ((hashes[first_indices] >> 32) * buckets >> 32).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        inverse_order = np.empty(len(order), np.int32)
        inverse_order[order] = np.arange(len(order))
        self.first = first_indices[order]
        self.codes = inverse_order[codes]
        self._bucket = bucket_ids[order].astype(np.int32)
        self._hashes = hashes
        self._checks = secondary_hashes

    def questions(
        self,
        rows: pa.Table,
        values: np.ndarray | None = None,
        note: bytes | None = None,
    ) -> pa.Table:
        """Build the per-bucket requests for the block in ``rows``, optionally with a numeric value per fingerprint."""
        if not len(self.first):
            return REQUEST_SCHEMA.empty_table()
        fingerprints = self._hashes[self.first].astype(np.uint32)
        if self._checks is not None:
            fingerprints = np.column_stack(
                [fingerprints, self._checks[self.first].view(np.uint32).reshape(-1, 2)]
            )
        starts = np.flatnonzero(np.diff(self._bucket, prepend=-1))

        def pack_by_bucket(items: np.ndarray) -> pa.Array:
            return to_binary_array(
                np.append(starts, len(items)) * items[0].nbytes, items
            )

        columns = [
            pa.repeat(rows["block"][0], len(starts)),
            self._bucket[starts],
            [note] + [None] * (len(starts) - 1),
            pack_by_bucket(fingerprints),
            (
                pa.nulls(len(starts), pa.binary())
                if values is None
                else pack_by_bucket(values)
            ),
        ]
        return pa.table(columns, REQUEST_SCHEMA)


def process_bucket_requests(
    requests: DataFrame,
    handler: Callable[[np.ndarray, np.ndarray], np.ndarray],
    fingerprint_bytes: int = Fingerprints.SHORT,
    value_type: type = np.int64,
) -> DataFrame:
    """Apply ``handler(codes, values)`` to each bucket, where ``codes`` are its fingerprints dictionary-encoded from 0."""

    def process_bucket(rows: pa.Table) -> pa.Table:
        packed = TextBatch.of(rows["prints"])
        count = len(packed.data) // fingerprint_bytes
        fingerprints = pa.Array.from_buffers(
            pa.binary(fingerprint_bytes), count, [None, pa.py_buffer(packed.data)]
        )
        fingerprints = (
            fingerprints.view(pa.uint32())
            if fingerprint_bytes == Fingerprints.SHORT
            else fingerprints
        )
        values = TextBatch.of(rows["values"].drop_null()).data.view(value_type)
        responses = handler(
            fingerprints.dictionary_encode().indices.to_numpy(), values
        ).astype(np.uint8)
        metadata = rows.select(["block", "bucket", "note"])
        return metadata.append_column(
            "answers", to_binary_array(packed.bounds // fingerprint_bytes, responses)
        )

    return requests.groupBy("bucket").applyInArrow(
        lambda rows: process_bucket(rows), _RESPONSE_SCHEMA
    )


def _sort_documents(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
