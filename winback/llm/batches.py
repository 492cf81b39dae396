"""Flat NumPy views of Arrow text batches, so tasks can avoid Python loops over bytes or words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from winback.llm.expressions import WHITE_SPACE

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in slices of about this size.
SLICE_BYTES = 2 << 20


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


WHITESPACE_MASK = build_byte_mask(WHITE_SPACE.encode())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from offsets and a flat byte buffer."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slices(
    batch: pa.Array | pa.RecordBatch, row_sizes: pa.Array
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield consecutive slices of about ``SLICE_BYTES`` each, without splitting any row."""
    slice_ids = (
        np.cumsum(row_sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[TextBatch]:
    """Yield a :class:`TextBatch` for each slice of each input batch."""
    for batch in batches:
        yield from map(TextBatch.of, slices(batch, pc.binary_length(batch)))


@dataclass(frozen=True)
class TextBatch:
    """Texts stored in one contiguous UTF-8 buffer; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Create a view of a string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets_buffer, data = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def character_spans(
        self, starts: np.ndarray, ends: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty byte ranges to code point offsets within their texts, expanded to character boundaries."""
        char_counts = np.zeros(len(self.data) + 1, np.int32)
        np.cumsum(self.data & 0xC0 != 0x80, out=char_counts[1:])
        text_starts = char_counts[self.bounds][text_indices]
        return (
            char_counts[starts + 1] - 1 - text_starts,
            char_counts[ends] - text_starts,
        )

    def words(self, separator_mask: np.ndarray = WHITESPACE_MASK) -> WordBatch:
        """Split the texts into words, defined as maximal runs of non-separator bytes."""
        in_word = ~separator_mask[self.data]
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        encoded = to_binary_array(
            lengths_to_offsets(ends - starts), self.data[in_word]
        ).dictionary_encode()
        return WordBatch(
            starts,
            ends,
            encoded.indices.to_numpy(),
            encoded.dictionary,
            np.searchsorted(starts, self.bounds),
        )


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a text batch, in order.

    Attributes:
        starts, ends: each word's byte range.
        codes: each word's index in the ``distinct`` dictionary.
        bounds: word offsets; text ``i`` contains words ``bounds[i]:bounds[i + 1]``.
    """

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct.to_numpy(False)), np.uint64
        )[self.codes]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.codes)
        )


def extend_hashes(hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by mixing in the hash of the next word."""
    mixed = (hashes ^ next_word_hashes) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed
