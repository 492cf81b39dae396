"""Test byte-level BPE for parity with tiktoken and for encode/decode round trips."""

from __future__ import annotations

import base64
import os
from itertools import product
from pathlib import Path
from random import Random

import pytest
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import EDGE_CASE_TEXTS, create_df, sha256
from tests.support import collect_sorted, sql_rows
from winback.llm import bpe, queries


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines()
    )
    return make_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    rng = Random(1)
    fragments = [
        *"   \n\t\r\x85\xa0   　\x1c\0aZé9٣'!-«漢🙂",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ends with a space ",
        "starts",
        "long text, " * 300_000,
        "a" * 3000,
        " " * 3000 + "x",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    characters = [
        chr(code_point)
        for code_point in range(0x32000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts += [
        " a".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    decoded = bpe.decode(
        bpe.encode(create_df(spark, enumerate(texts)).coalesce(2), vocabulary),
        vocabulary,
    )
    assert collect_sorted(decoded, "doc_id", "token_ids", "decoded_text") == [
        (doc_id, expected_ids(text or ""), text or "")
        for doc_id, text in enumerate(texts)
    ]


def test_merges_match_tiktoken_for_arbitrary_ranks(spark):
    rng = Random(2)
    strings = [
        "".join(letters)
        for length in range(2, 9)
        for letters in product("ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + [
        text.encode() for text in rng.sample(strings[:60], 35)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoded = bpe.encode(
        create_df(spark, enumerate(strings)).coalesce(1),
        bpe.Vocabulary.from_ranks(ranks),
    )
    assert collect_sorted(encoded, "doc_id", "token_ids") == list(
        enumerate(map(make_reference_encoder(ranks), strings))
    )


def test_offsets_match_tokenizers_library(spark, vocabulary):
    texts = ["Grüße 𝔘 und 🙂🙂 ok", "", " two  spaces\n"]
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoded = bpe.encode(create_df(spark, enumerate(texts)).coalesce(1), vocabulary)
    offsets = [
        list(zip(starts, ends))
        for _, starts, ends in collect_sorted(
            encoded, "doc_id", "token_starts", "token_ends"
        )
    ]
    assert offsets == [tokenizer.encode(text).offsets for text in texts]
    assert offsets[0].count((6, 7)) > 1


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_character(
    spark, vocabulary, expected_ids
):
    token_ids = expected_ids("a𝔘")
    rows = list(
        enumerate(
            [token_ids, token_ids[:-1], [token_ids[0], -1, None, 10**6], [], None]
        )
    )
    decoded = bpe.decode(
        spark.createDataFrame(rows, "id int, token_ids array<long>").coalesce(1),
        vocabulary,
    )
    assert [text for _, text in collect_sorted(decoded, "id", "decoded_text")] == [
        "a𝔘",
        "a�",
        "a" + "�" * 3,
        "",
        "",
    ]


def test_byte_alphabet_matches_tokenizers_and_incomplete_vocabulary_is_rejected():
    assert sorted(bpe.bytes_to_unicode()) == sorted(pre_tokenizers.ByteLevel.alphabet())
    with pytest.raises(ValueError):
        bpe.Vocabulary.from_ranks({b"a": 0})


def test_query_hashes_token_ids_and_decoded_bytes(spark, folders, expected_ids):
    assert collect_sorted(queries.bpe_round_trip(spark, folders["sample"])) == [
        (
            doc_id,
            len(expected_ids(text)),
            sha256(",".join(map(str, expected_ids(text)))),
            sha256(text),
        )
        for doc_id, text in sql_rows(
            folders["sample"], "SELECT doc_id, text FROM documents ORDER BY 1"
        )
    ]
