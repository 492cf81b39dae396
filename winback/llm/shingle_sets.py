"""Word shingle sets for each document, ordered by corpus-wide document frequency."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from winback.llm.batches import (
    TextBatch,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    extend_hashes,
    offsets_to_parent_indices,
)
from winback.llm.blocks import (
    BLOCK_BYTES,
    REQUEST_SCHEMA,
    DocumentBlocks,
    Fingerprints,
    BlockResponse,
    process_bucket_requests,
)

_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "size": pa.int64(),
        "set_hash": pa.binary(),
        "unshared": pa.int64(),
        "shared": pa.list_(pa.int64()),
    }
)


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per input row, with a unique ``node`` id and its shingle set's ``size`` and 128-bit ``set_hash``.

    In the global ordering, a set starts with ``unshared`` shingles that are unique to the row. ``shared`` lists the
    rest, each packed as its log2 document frequency bucket followed by its hash. If too few are shared to reach the
    threshold, or an earlier row in the block has the same set, ``shared`` is empty and all shingles count as unshared.
    """
    blocks = DocumentBlocks.of(docs, block_bytes)
    open_block = partial(_Block, width=width, buckets=blocks.buckets)
    frequency_buckets = process_bucket_requests(
        blocks.map(lambda rows: open_block(rows).counts(), REQUEST_SCHEMA),
        _frequency_bucket,
        value_type=np.int32,
    )
    return blocks.map_answered(
        frequency_buckets,
        lambda rows, response: open_block(rows).sets(response, threshold),
        _SHINGLE_SET_SCHEMA,
    )


def _frequency_bucket(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each shingle's document frequency, which is 1 for a shingle unique to one row."""
    return np.frexp(np.bincount(codes, counts))[1][codes]


class _Block:
    """The distinct shingles of each row in a block."""

    def __init__(self, rows: pa.Table, width: int, buckets: int) -> None:
        words = TextBatch.of(rows["text"]).lowered().words()
        remaining = words.remaining()
        word_hashes = words.hashes()
        is_start = remaining >= width
        is_start[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
        starts = np.flatnonzero(is_start)
        hashes = np.ones(len(starts), np.uint64)
        remaining = remaining[starts]
        for offset in range(width):
            hashes = extend_hashes(
                hashes,
                word_hashes.take(starts + offset, mode="clip") * (remaining > offset),
            )
        self._rows = rows
        self._prints = Fingerprints(hashes, buckets)
        self._hashes = hashes[self._prints.first]
        packed_keys = np.sort(
            offsets_to_parent_indices(words.bounds)[starts].astype(np.int64) << 32
            | self._prints.codes
        )
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        self._codes = packed_keys.astype(np.int32)
        self._bounds = np.searchsorted(packed_keys, np.arange(len(rows) + 1) << 32)

    def counts(self) -> pa.Table:
        return self._prints.questions(
            self._rows, np.bincount(self._codes).astype(np.int32)
        )

    def sets(self, response: BlockResponse, threshold: Fraction) -> pa.Table:
        rows, sizes = self._rows, np.diff(self._bounds)
        hashes = self._hashes[self._codes]
        frequency_buckets = response.answers[self._codes]
        row_indices = offsets_to_parent_indices(self._bounds)
        hash_parts = np.column_stack(
            [self._sums(hashes), self._sums(extend_hashes(hashes, hashes >> 32))]
        )
        set_hashes = to_binary_array(np.arange(len(rows) + 1) * 16, hash_parts)
        is_first = (
            np.diff(
                np.maximum.accumulate(
                    set_hashes.dictionary_encode().indices.to_numpy()
                ),
                prepend=-1,
            )
            > 0
        )
        shared_counts = self._sums(frequency_buckets > 1).astype(np.int64)
        shared_counts *= is_first & (
            shared_counts * threshold.denominator >= sizes * threshold.numerator
        )
        is_shared = (frequency_buckets > 1) & (shared_counts > 0)[row_indices]
        shared = frequency_buckets[is_shared].astype(np.int64) << 57 | (
            hashes[is_shared] >> 7
        ).astype(np.int64)
        shared = to_list_array(
            lengths_to_offsets(shared_counts),
            shared[np.lexsort([shared, row_indices[is_shared]])],
        )
        node_ids = (rows["block"][0].as_py() << 32) + np.arange(len(rows))
        return pa.table(
            [
                node_ids,
                rows["doc_id"],
                rows["text_hash"],
                sizes,
                set_hashes,
                sizes - shared_counts,
                shared,
            ],
            _SHINGLE_SET_SCHEMA,
        )

    def _sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the values of each row, modulo 2**64."""
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, dtype=np.uint64, out=prefix_sums[1:])
        return np.diff(prefix_sums[self._bounds])
