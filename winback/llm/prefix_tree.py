"""Set similarity join over one tile of shingle sets, using a prefix tree.

Shingles are numbered in the global order, rarest first, and each set is encoded as an integer bitset. The tree is
path-compressed: an edge is a run of shingles shared by all sets below it. Shingles that occur in only one set of the
tile can never match, so they are counted but not stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from winback.llm.batches import lengths_to_offsets

EDGE_SCHEMA = pa.schema(
    {"node": pa.int64(), "other": pa.int64(), "jaccard": pa.float64()}
)


@dataclass
class ShingleSet:
    """A set of ``size`` shingles, with the potentially shared ones encoded in the bitset ``bits``.

    Sets with the same ``root`` are known to be in the same connected component.
    """

    node: int
    root: int
    size: int
    bits: int


@dataclass
class _Node:
    """A tree node with its incoming edge and pruning bounds for all sets in its subtree.

    Attributes:
        root: a component root that all sets in the subtree are connected to, if one is known.
    """

    edge: int
    least_size: int
    least_unshared: int
    most_bits: int
    root: int | None
    sets: list[ShingleSet] = field(default_factory=list)
    children: dict[int, _Node] = field(default_factory=dict)


class PrefixTree:
    """An index of shingle sets that supports searching for a Jaccard similarity of at least ``threshold``."""

    def __init__(self, threshold: Fraction) -> None:
        self._threshold = threshold
        self._branches: dict[int, _Node] = {}
        self._parents: dict[int, int] = {}

    def insert(self, entry: ShingleSet) -> None:
        num_bits = entry.bits.bit_count()
        suffix = entry.bits
        branches = self._branches
        while node := branches.get(_first_shingle(suffix)):
            split_bit = (node.edge ^ suffix) & -(node.edge ^ suffix)
            if child_edge := node.edge & -split_bit:
                child = replace(node, edge=child_edge)
                node.edge, node.sets, node.children = (
                    node.edge ^ child_edge,
                    [],
                    {_first_shingle(child_edge): child},
                )
            node.least_size = min(node.least_size, entry.size)
            node.least_unshared = min(node.least_unshared, entry.size - num_bits)
            node.most_bits = max(node.most_bits, num_bits)
            node.root = node.root if self._is_connected(node.root, entry.root) else None
            suffix = suffix ^ node.edge
            branches = node.children
            if not suffix:
                node.sets.append(entry)
                return
        branches[_first_shingle(suffix)] = _Node(
            suffix, entry.size, entry.size - num_bits, num_bits, entry.root, [entry]
        )

    def similar(
        self,
        probe: ShingleSet,
        should_skip: Callable[[int | None], bool] = lambda root: False,
    ) -> Iterator[tuple[ShingleSet, float]]:
        """Yield ``(set, similarity)`` for each indexed set whose similarity to the probe meets the threshold.

        The overlap along an edge is computed once for all sets below it. A subtree is pruned when even matching all
        remaining shingles on the shorter side would not reach the threshold.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        bits, size = probe.bits, probe.size
        stack = [(self._branches, 0, 0)]
        while stack:
            branches, parent_overlap, parent_depth = stack.pop()
            for node in branches.values():
                overlap = parent_overlap + (node.edge & bits).bit_count()
                depth = parent_depth + node.edge.bit_count()
                max_overlap = overlap + min(
                    (bits >> node.edge.bit_length()).bit_count(), node.most_bits - depth
                )
                min_unmatched = max(
                    node.least_unshared + depth - overlap, node.least_size - max_overlap
                )
                if max_overlap * denominator < numerator * (
                    size + min_unmatched
                ) or should_skip(node.root):
                    continue
                for candidate in node.sets:
                    union = size + candidate.size - overlap
                    if overlap * denominator >= numerator * union and not should_skip(
                        candidate.root
                    ):
                        yield candidate, overlap / union
                stack.append((node.children, overlap, depth))

    def connect(self, probe: ShingleSet) -> Iterator[tuple[ShingleSet, float]]:
        """Like ``similar``, but merge each match's component with the probe's and skip sets already connected to it."""
        for match, similarity in self.similar(
            probe, lambda root: self._is_connected(root, probe.root)
        ):
            self._parents[self._find(probe.root)] = self._find(match.root)
            yield match, similarity

    def _is_connected(self, root: int | None, other: int) -> bool:
        return root is not None and self._find(root) == self._find(other)

    def _find(self, root: int) -> int:
        while (parent := self._parents.get(root)) is not None:
            self._parents[root] = self._parents.get(parent, parent)
            root = parent
        return root

    def stars(self) -> list[tuple[int, int]]:
        """Return an edge from each root to the minimum root of its component, excluding self-loops."""
        roots = sorted({*self._parents, *self._parents.values()})
        min_roots = {}
        return [
            (root, min_root)
            for root in roots
            if (min_root := min_roots.setdefault(self._find(root), root)) != root
        ]


def join_tile(rows: pa.Table, threshold: Fraction, all_pairs: bool) -> pa.Table:
    """Return similarity edges between the ``probing`` rows and the ``stored`` rows; a row can be both.

    If ``all_pairs`` is false, return only the edges from each root to the minimum root of its connected component.
    """
    rows = rows.sort_by(
        [("probing", "ascending"), ("stored", "descending"), ("node", "ascending")]
    )
    tree, pairs = PrefixTree(threshold), []
    search = tree.similar if all_pairs else tree.connect
    for entry, is_probe, is_stored in zip(
        _sets(rows), rows["probing"].to_pylist(), rows["stored"].to_pylist()
    ):
        if entry.bits.bit_count() < threshold * entry.size:
            continue
        if is_probe:
            pairs += [
                (entry.node, other.node, similarity)
                for other, similarity in search(entry)
            ]
        if is_stored:
            tree.insert(entry)
    edges = pairs if all_pairs else tree.stars()
    return pa.Table.from_pylist(
        [dict(zip(EDGE_SCHEMA.names, edge)) for edge in edges], EDGE_SCHEMA
    )


def _first_shingle(bits: int) -> int:
    return (bits & -bits).bit_length()


def _sets(rows: pa.Table) -> Iterator[ShingleSet]:
    encoded = pc.list_flatten(rows["shared"]).combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    shared_codes = np.flatnonzero(np.bincount(codes) > 1)
    bit_positions = np.full(len(encoded.dictionary), len(shared_codes))
    bit_positions[
        shared_codes[np.argsort(encoded.dictionary.to_numpy()[shared_codes])]
    ] = np.arange(len(shared_codes))
    ranges = pairwise(
        lengths_to_offsets(pc.list_value_length(rows["shared"]).to_numpy())
    )
    for (start, end), *metadata in zip(
        ranges, *(rows[name].to_pylist() for name in ("node", "root", "size"))
    ):
        mask = np.zeros(len(shared_codes) + 1, bool)
        mask[bit_positions[codes[start:end]]] = True
        yield ShingleSet(
            *metadata,
            int.from_bytes(np.packbits(mask[:-1], bitorder="little"), "little"),
        )
