"""An inverted index of byte trigrams, with Boolean queries derived from regular expressions (Cox, 2012).

Each posting is a bitmap over a *segment* of 64 consecutive document ids, so intersection is a bitwise AND, and a
trigram found in every document is distributed across all segments. Both texts and queries are ASCII case-folded.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import reduce
from re import _parser as syntax
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    coalesce,
    col,
    exists,
    lit,
    shiftright,
    when,
)

from winback.llm.batches import TextBatch, slices
from winback.llm.corpus import sanitize_text

# Conjunctive normal form: a text can match only if it has a trigram from every clause. An empty query allows any text.
TrigramQuery = frozenset[frozenset[bytes]]

_MAX_ALTERNATIVES = 12
_MAX_CLAUSES = 16


def segment() -> Column:
    """Return the row's segment. Null ids are indexed as 0, which can only add false-positive candidates."""
    return shiftright(_indexed_id(), 6)


def is_member(bitmap: Column) -> Column:
    """Check whether the row's bit is set in a bitmap for its segment. A null bitmap is treated as empty."""
    return coalesce(
        bit_get(bitmap, _indexed_id().bitwiseAND(63).cast("int")) == 1, lit(False)
    )


def build_index(
    docs: DataFrame, trigrams: Collection[bytes] | None = None
) -> DataFrame:
    """Build ``(trigram, segment, bitmap)`` postings for ``trigrams``. Omit them to build a full index for storage.

    Each trigram is encoded as a 3-byte integer. A segment that spans input slices has a separate posting per slice.
    """
    trigram_codes = (
        None if trigrams is None else [int.from_bytes(trigram) for trigram in trigrams]
    )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigram_mask = np.full(1 << 24, trigram_codes is None)
        trigram_mask[trigram_codes or []] = True
        for batch in batches:
            for rows in slices(batch, pc.binary_length(batch["text"])):
                yield from _build_postings(
                    rows["doc_id"].to_numpy(),
                    TextBatch.of(rows["text"]).lowered(),
                    trigram_mask,
                )

    texts = docs.select(_indexed_id().alias("doc_id"), sanitize_text().alias("text"))
    return texts.mapInArrow(index_batches, "trigram int, segment long, bitmap long")


def search(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return ``(segment, bitmaps)`` for segments with candidates, one bitmap per query. No query may be empty."""
    clauses = sorted({clause for query in queries for clause in query}, key=sorted)
    aliases = {clause: f"clause_{i}" for i, clause in enumerate(clauses)}

    def matches_any(trigrams: Iterable[bytes]) -> Column:
        return col("trigram").isin(sorted(map(int.from_bytes, trigrams)))

    unions = (
        bit_or(when(matches_any(clause), col("bitmap")).otherwise(0)).alias(
            aliases[clause]
        )
        for clause in clauses
    )
    clause_bitmaps = (
        index.filter(matches_any(frozenset().union(*clauses)))
        .groupBy("segment")
        .agg(*unions)
    )
    intersections = (
        reduce(Column.bitwiseAND, map(col, sorted(map(aliases.get, query))))
        for query in queries
    )
    candidates = clause_bitmaps.select(
        "segment", array(*intersections).alias("bitmaps")
    )
    return candidates.filter(exists("bitmaps", lambda bitmap: bitmap != 0))


def query_for(pattern: str) -> TrigramQuery:
    """Build a trigram query that every text matching ``pattern`` must satisfy."""
    return frozenset(_extract_clauses(syntax.parse(pattern)))


def _indexed_id() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(0))


def _build_postings(
    doc_ids: np.ndarray, texts: TextBatch, trigram_mask: np.ndarray
) -> list[pa.RecordBatch]:
    data = texts.data.astype(np.int32)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    starts = np.flatnonzero(trigram_mask[trigrams])
    row_indices = np.searchsorted(texts.bounds, starts, "right") - 1
    in_bounds = starts + 3 <= texts.bounds[row_indices + 1]
    ids = doc_ids[row_indices[in_bounds]]
    occurrences = pa.table(
        {
            "trigram": trigrams[starts[in_bounds]],
            "segment": ids >> 6,
            "bit": np.int64(1) << (ids & 63),
        }
    )
    distinct = occurrences.group_by(
        occurrences.column_names, use_threads=False
    ).aggregate([])
    bitmaps = distinct.group_by(["trigram", "segment"], use_threads=False).aggregate(
        [("bit", "sum")]
    )
    return bitmaps.rename_columns({"bit_sum": "bitmap"}).to_batches()


def _extract_clauses(nodes: Iterable[tuple[Any, Any]]) -> list[frozenset[bytes]]:
    """Extract clauses from each run of regex nodes that expands to a few literals, and recurse into the other nodes."""
    clauses, run_literals = [], {b""}
    for opcode, operand in nodes:
        literals = _expand_literals(opcode, operand)
        if literals and len(run_literals) * len(literals) <= _MAX_ALTERNATIVES:
            run_literals = {
                prefix + suffix for prefix in run_literals for suffix in literals
            }
            continue
        clauses += _or_clauses(map(_trigram_clauses, run_literals)) + (
            [] if literals else _extract_inner_clauses(opcode, operand)
        )
        run_literals = literals or {b""}
    return clauses + _or_clauses(map(_trigram_clauses, run_literals))


def _extract_inner_clauses(opcode: Any, operand: Any) -> list[frozenset[bytes]]:
    match opcode:
        case syntax.SUBPATTERN:
            return _extract_clauses(operand[-1])
        case syntax.ATOMIC_GROUP:
            return _extract_clauses(operand)
        case syntax.BRANCH:
            return _or_clauses(map(_extract_clauses, operand[-1]))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT if (
            operand[0] > 0
        ):
            return _extract_clauses([*operand[-1]] * min(operand[0], 3))
    return []


def _expand_literals(opcode: Any, operand: Any) -> set[bytes] | None:
    """Return all case-folded strings a regex node can match, or None unless they form a small set of ASCII literals."""
    match opcode:
        case syntax.LITERAL if operand < 128:
            return {bytes([operand]).lower()}
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
        case syntax.RANGE if operand[1] < 128:
            branches = [
                [(syntax.LITERAL, code)] for code in range(operand[0], operand[1] + 1)
            ]
        case syntax.IN:
            branches = [[member] for member in operand]
        case syntax.SUBPATTERN:
            branches = [operand[-1]]
        case syntax.BRANCH:
            branches = operand[-1]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT if (
            operand[1] <= _MAX_ALTERNATIVES
        ):
            branches = [
                [*operand[-1]] * n_repeats
                for n_repeats in range(operand[0], operand[1] + 1)
            ]
        case _:
            return None
    literals = set()
    for branch in branches:
        prefixes = {b""}
        for node in branch:
            suffixes = _expand_literals(*node)
            if not suffixes or len(prefixes) * len(suffixes) > _MAX_ALTERNATIVES:
                return None
            prefixes = {prefix + suffix for prefix in prefixes for suffix in suffixes}
        literals |= prefixes
    return literals if len(literals) <= _MAX_ALTERNATIVES else None


def _trigram_clauses(string: bytes) -> list[frozenset[bytes]]:
    return [frozenset([string[start : start + 3]]) for start in range(len(string) - 2)]


def _or_clauses(branches: Iterable[list[frozenset[bytes]]]) -> list[frozenset[bytes]]:
    """Return clauses implied by the OR of ``branches``. Each is the union of one clause from every branch."""
    branches = list(branches)
    if not all(branches):
        return []
    n_clauses = min(max(map(len, branches)), _MAX_CLAUSES)
    return [
        reduce(operator.or_, (branch[index % len(branch)] for branch in branches))
        for index in range(n_clauses)
    ]
