"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches and without a shuffle."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from winback.llm.batches import (
    WHITESPACE_MASK,
    TextBatch,
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    build_byte_mask,
    offsets_to_parent_indices,
    slices,
    iter_text_slices,
)
from winback.llm.corpus import sanitize_text, expand_struct

# Pre-tokenization pattern. Merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible UTF-8 lead bytes of a whitespace character.
_WHITESPACE_LEAD_BYTE_MASK = WHITESPACE_MASK | build_byte_mask([0xC2, 0xE1, 0xE2, 0xE3])

_MAX_CACHED_CHUNKS = 500_000
_CHUNKS_PER_CALL = 2_000
_TOKEN_FIELDS = "token_ids array<int>, token_starts array<int>, token_ends array<int>"


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model, serialized in the ``tokenizers`` JSON format."""

    definition: str

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file with one base64 token and rank per line. Only the driver needs access to it."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a model that always merges the adjacent pair forming the lowest-ranked token. Ranks become ids."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        byte_to_char = bytes_to_unicode()
        token_strings = {
            token: "".join(byte_to_char[byte] for byte in token) for token in ranks
        }
        splits = (
            _find_merge_parts(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [
            (token_strings[parts[0]], token_strings[parts[1]])
            for parts in splits
            if len(parts) == 2
        ]
        token_to_id = {token_strings[token]: rank for token, rank in ranks.items()}
        tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(tokenizer.to_str())


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize documents, adding ``token_ids``, ``token_starts`` and ``token_ends``.

    Offsets are in code points and end-exclusive. If a character is split across tokens, each token spans the whole
    character. No special tokens are added. Null or empty text yields no tokens, and duplicate rows are each encoded.
    With ``round_trip``, the same task also decodes the ids into ``decoded_bytes``, avoiding a second transfer to
    Python.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _CachingTokenizer(vocabulary)
        for texts in iter_text_slices(batches):
            ids = tokenizer.encode(texts)
            starts, ends = tokenizer.offsets(texts, ids)
            decoded = {"decoded_bytes": tokenizer.decode(ids)} if round_trip else {}
            yield to_struct_array(
                token_ids=ids, token_starts=starts, token_ends=ends, **decoded
            )

    schema = f"{_TOKEN_FIELDS}, decoded_bytes binary" if round_trip else _TOKEN_FIELDS
    return expand_struct(docs, arrow_udf(encode_batches, schema)(sanitize_text()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_bytes`` and ``decoded_text`` columns.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are preserved. Incomplete
    characters and null or unknown ids become U+FFFD in the text. A null list is treated as empty.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _CachingTokenizer(vocabulary)
        for batch in batches:
            yield from map(tokenizer.decode, slices(batch, pc.list_value_length(batch)))

    decoded = arrow_udf(decode_batches, "binary")(col("token_ids").cast("array<int>"))
    return df.withColumn("decoded_bytes", decoded).withColumn(
        "decoded_text", sanitize_text("decoded_bytes")
    )


def _find_merge_parts(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Run BPE on a token's bytes, stopping before the final merge.

    A merge can produce the token only if exactly two parts remain.
    """
    parts = [token[index : index + 1] for index in range(len(token))]
    while len(parts) > 2:
        candidates = [
            (ranks[pair], index)
            for index, pair in enumerate(map(b"".join, pairwise(parts)))
            if pair in ranks
        ]
        if not candidates:
            break
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


class _CachingTokenizer:
    """Per-task tokenizer that caches the ids of each distinct text chunk to avoid re-encoding repeated words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        code_point_to_byte = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        token_to_id = self._tokenizer.get_vocab()
        self._unknown_id = max(token_to_id.values()) + 1
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (self._unknown_id + 1)
        for token_string, token_id in token_to_id.items():
            tokens[token_id] = token_string.translate(code_point_to_byte).encode(
                "latin-1"
            )
        self._token_bytes = pa.array(tokens, pa.large_binary())
        self._token_lengths = pc.binary_length(self._token_bytes).to_numpy()
        self._forget()

    def encode(self, texts: TextBatch) -> pa.ListArray:
        chunk_offsets = self._cuts(texts)
        chunks = to_binary_array(chunk_offsets, texts.data).dictionary_encode()
        chunk_ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return to_list_array(
            chunk_ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, texts.bounds)],
            chunk_ids.values,
        )

    def offsets(
        self, texts: TextBatch, ids: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        list_offsets = ids.offsets.to_numpy()
        byte_offsets = lengths_to_offsets(self._token_lengths[ids.values.to_numpy()])
        starts, ends = texts.character_spans(
            byte_offsets[:-1], byte_offsets[1:], offsets_to_parent_indices(list_offsets)
        )
        return to_list_array(list_offsets, starts), to_list_array(list_offsets, ends)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = TextBatch.of(
            self._token_bytes.take(
                np.minimum(flat_ids.view(np.uint32), self._unknown_id)
            )
        )
        return to_binary_array(
            tokens.bounds[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
            tokens.data,
        )

    @staticmethod
    def _cuts(texts: TextBatch) -> np.ndarray:
        """Return chunk boundary offsets. A space before a visible character always starts a ``SPLIT_PATTERN`` match."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[:-2] = (texts.data[:-1] == 0x20) & ~_WHITESPACE_LEAD_BYTE_MASK[
            texts.data[1:]
        ]
        is_boundary[texts.bounds - 1] = False
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        if (
            len(self._known_chunks) > _MAX_CACHED_CHUNKS
            or self._known_ids.nbytes > 64 * _MAX_CACHED_CHUNKS
        ):
            self._forget()
        n_cached = len(self._known_chunks)
        dict_encoded = pa.concat_arrays(
            [self._known_chunks, chunks]
        ).dictionary_encode()
        self._known_chunks = dict_encoded.dictionary
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *self._tokenize(dict_encoded.dictionary[n_cached:])]
        )
        return self._known_ids.take(dict_encoded.indices[n_cached:])

    def _tokenize(self, chunks: pa.Array) -> Iterator[pa.ListArray]:
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL]
            texts = batch.cast(pa.string()).to_numpy(False).tolist()
            ids = np.array(
                self._tokenizer.encode(
                    texts, is_pretokenized=True, add_special_tokens=False
                ).ids,
                np.int32,
            )
            yield to_list_array(
                np.searchsorted(
                    lengths_to_offsets(self._token_lengths[ids]),
                    TextBatch.of(batch).bounds,
                ),
                ids,
            )

    def _forget(self) -> None:
        self._known_chunks = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
