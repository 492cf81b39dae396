"""Substring deduplication: remove passages that occur in an earlier document, using level-wise window doubling.

A window can be a duplicate only if all its sub-windows are. Each level takes the windows that the previous level found
in two or more documents, doubles their length, and checks them against the corpus again; the final level is capped at
the target length. Blocks with no remaining candidates are skipped in later levels. Going beyond the target length
would not change the result, because a longer duplicate is a run of duplicate windows.

Early levels only prune candidates, so they use short fingerprints. The final level compares 64-bit fingerprints within
a block (about a million windows) and 96-bit fingerprints within a bucket.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from winback.llm.batches import (
    TextBatch,
    to_list_array,
    to_struct_array,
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

_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "kept_text": pa.string(),
    }
)
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    initial_length: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove duplicate passages, returning only ``(doc_id, n_words, n_removed, removed_spans, kept_text)`` per row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of ``window`` consecutive
    words that also occur in the original text of a document with a smaller id. The remaining words are joined by single
    spaces, and spans are code point offsets into the input. Null text has no words. Rows with the same id are not
    deduplicated against each other, and null ids sort last.

    ``initial_length`` is the window length of the first level and only affects performance: in a large corpus nearly
    all unigrams and bigrams repeat, so those levels would prune little.
    """
    lengths = doubling_lengths(initial_length, window)
    blocks = DocumentBlocks.of(docs, block_bytes)
    open_block = partial(_Block, buckets=blocks.buckets, window=window)
    requests = blocks.map(
        lambda rows: open_block(rows).ask_all(lengths[0]), REQUEST_SCHEMA
    )
    for shorter, longer in pairwise(lengths):
        responses = process_bucket_requests(requests, _is_duplicate)
        requests = blocks.map_answered(
            responses,
            partial(_extend_windows, open_block, shorter, longer),
            REQUEST_SCHEMA,
        )
    responses = process_bucket_requests(
        requests, _has_earlier_document, Fingerprints.LONG
    )
    return blocks.map_answered(
        responses,
        lambda rows, reply: open_block(rows).without_repeats(reply),
        _RESULT_SCHEMA,
    )


def doubling_lengths(initial_length: int, window: int) -> list[int]:
    """Return the window length for each level."""
    if min(initial_length, window) < 1:
        raise ValueError("a window has at least one word")
    return (
        [window]
        if initial_length >= window
        else [initial_length, *doubling_lengths(2 * initial_length, window)]
    )


def _extend_windows(
    open_block: partial[_Block],
    shorter: int,
    longer: int,
    rows: pa.Table,
    reply: BlockResponse,
) -> pa.Table:
    return (
        open_block(rows).ask_survivors(reply, shorter, longer)
        if reply.note
        else REQUEST_SCHEMA.empty_table()
    )


def _is_duplicate(codes: np.ndarray, _: np.ndarray) -> np.ndarray:
    return np.bincount(codes)[codes] > 1


def _has_earlier_document(codes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(codes), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return min_doc_ids[codes] < doc_ids


class _Block:
    """A tokenized block of rows sorted by id. Each window is identified by the position of its first word."""

    def __init__(self, rows: pa.Table, buckets: int, window: int) -> None:
        self._rows = rows
        self._buckets = buckets
        self._window = window
        self._texts = TextBatch.of(rows["text"])
        self._words = self._texts.words()
        self._hashes = self._words.hashes()
        self._doc_ids = np.repeat(
            rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(),
            np.diff(self._words.bounds),
        )

    def ask_all(self, length: int) -> pa.Table:
        return self._ask(self._words.remaining() >= length, length)

    def ask_survivors(
        self, reply: BlockResponse, shorter: int, longer: int
    ) -> pa.Table:
        """Build requests for the longer windows whose shorter sub-windows each also occur in another document."""
        starts, fingerprints = self._recall(reply, shorter)
        is_repeated = reply.answers.astype(bool)
        is_repeated[
            fingerprints.codes[self._follows_in_block(starts, fingerprints)]
        ] = True
        repeated_starts = starts[is_repeated[fingerprints.codes]]
        extension = longer - shorter
        is_candidate = np.zeros(len(self._hashes), bool)
        is_candidate[repeated_starts[:-extension]] = (
            repeated_starts[extension:] - repeated_starts[:-extension] == extension
        )
        return self._ask(is_candidate & (self._words.remaining() >= longer), longer)

    def without_repeats(self, reply: BlockResponse) -> pa.Table:
        starts, fingerprints = self._recall(reply, self._window)
        duplicate_starts = starts[
            reply.answers.astype(bool)[fingerprints.codes]
            | self._follows_in_block(starts, fingerprints)
        ]
        window_ends = np.zeros(len(self._hashes), np.int64)
        window_ends[duplicate_starts] = duplicate_starts + self._window
        is_removed = np.maximum.accumulate(window_ends) > np.arange(len(window_ends))
        words = self._words
        kept_offsets = lengths_to_offsets(~is_removed)[words.bounds]
        kept_words = to_list_array(
            kept_offsets,
            words.distinct.take(words.codes[~is_removed]).view(pa.string()),
        )
        counts = [np.diff(words.bounds), np.diff(words.bounds - kept_offsets)]
        return pa.table(
            [
                self._rows["doc_id"],
                *counts,
                self._spans(is_removed),
                pc.binary_join(kept_words, " "),
            ],
            _RESULT_SCHEMA,
        )

    def _ask(self, is_candidate: np.ndarray, length: int) -> pa.Table:
        starts = np.flatnonzero(is_candidate)
        fingerprints = self._fingerprints(starts, length)
        min_doc_ids = (
            self._doc_ids[starts[fingerprints.first]]
            if length == self._window
            else None
        )
        return fingerprints.questions(
            self._rows, min_doc_ids, note=np.packbits(is_candidate).tobytes()
        )

    def _recall(
        self, reply: BlockResponse, length: int
    ) -> tuple[np.ndarray, Fingerprints]:
        starts = np.flatnonzero(np.unpackbits(np.frombuffer(reply.note, np.uint8)))
        return starts, self._fingerprints(starts, length)

    def _fingerprints(self, starts: np.ndarray, length: int) -> Fingerprints:
        seeds = [[1], [2]] if length == self._window else [[1]]
        hash_parts = np.array(seeds, np.uint64)
        for offset in range(length):
            hash_parts = extend_hashes(hash_parts, self._hashes[offset:][starts])
        return Fingerprints(hash_parts[0], self._buckets, *hash_parts[1:])

    def _follows_in_block(
        self, starts: np.ndarray, fingerprints: Fingerprints
    ) -> np.ndarray:
        """Return a mask of the windows that also occur in a document with a smaller id in this block."""
        doc_ids = self._doc_ids[starts]
        return doc_ids > doc_ids[fingerprints.first][fingerprints.codes]

    def _spans(self, is_removed: np.ndarray) -> pa.ListArray:
        continues_span = np.zeros(len(is_removed) + 1, bool)
        continues_span[1:-1] = is_removed[:-1] & is_removed[1:]
        continues_span[self._words.bounds] = False
        first_words = np.flatnonzero(is_removed & ~continues_span[:-1])
        last_words = np.flatnonzero(is_removed & ~continues_span[1:])
        offsets = np.searchsorted(first_words, self._words.bounds)
        starts, ends = self._texts.character_spans(
            self._words.starts[first_words],
            self._words.ends[last_words],
            offsets_to_parent_indices(offsets),
        )
        return to_list_array(offsets, to_struct_array(start=starts, end=ends))
