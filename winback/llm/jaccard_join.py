"""Exact Jaccard self-join of documents on word shingles, using a prefix-tree join partitioned into tiles.

1. Convert each document to a shingle set sorted in a global order, rarest first, and deduplicate identical sets.
2. Apply prefix filtering: two similar sets must share a shingle in their prefixes. Each such shingle is assigned a
   *leader*, the lowest-numbered set with it in its prefix, and each set is shuffled to the distinct leaders of its
   prefix. This co-locates every similar pair while replicating a set only a few times rather than once per shingle.
3. Partition each leader's sets into tiles of bounded size, and join each tile using a prefix tree.

A large group of near-duplicates has a quadratic number of edges, but few are needed to connect it. A first pass
therefore joins only within its tiles, and only the sets left outside the group's largest component are then compared
with all the others.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from winback.llm.blocks import BLOCK_BYTES
from winback.llm.corpus import row_key, unique_column_name
from winback.llm.prefix_tree import EDGE_SCHEMA, join_tile
from winback.llm.shingle_sets import build_ordered_shingle_sets
from winback.plans.execution import materialize, releasing_shuffles
from winback.plans.graphs import connected_components
from winback.plans.joins import skew_safe_join

_SHINGLES_PER_CHUNK = 1_000_000

# The first pass shuffles each set twice regardless of chunk size, so its chunks are smaller by this factor.
_FIRST_PASS_GRANULARITY = 4


class JaccardJoin:
    """Jaccard similarity self-join of documents. The constructor eagerly runs steps 1 and 2.

    Words are split on ASCII whitespace, with A-Z lowercased. A text's shingle set is its distinct n-grams of ``width``
    words, or a single shingle of all its words if it is shorter. Null or blank text yields the empty set, which matches
    nothing. Each row is a separate document regardless of its id; a null id never counts as the minimum.

    ``chunk_sets`` and ``block_bytes`` control task size and do not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        chunk_sets: int = 256,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie above 0 and at most at 1"
            )
        self._docs, self._chunk_sets = docs, chunk_sets
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        with releasing_shuffles(docs.sparkSession):
            self._sets = materialize(
                build_ordered_shingle_sets(docs, width, self._threshold, block_bytes),
                "shingle-sets",
            )
            self._classes = materialize(_deduplicate_sets(self._sets), "equal-sets")
            self._members = materialize(self._group_by_leader(), "leaders")

    def components(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` per row, labelling connected components by their minimum id."""
        return self._labelled_rows().select(
            "doc_id", col("size").alias("n_shingles"), "component_id"
        )

    def deduplicated(self) -> DataFrame:
        """Return each component's minimum-id document with all its columns, keeping one copy of duplicate rows."""
        key = unique_column_name(self._docs, "row_key")
        min_id_rows = self._labelled_rows().where(
            col("doc_id").eqNullSafe(col("component_id"))
        )
        component = coalesce(col("root"), col("node")).alias("component")
        representatives = min_id_rows.groupBy(component, "doc_id").agg(
            F.min("text_hash").alias("text_hash")
        )
        keys = representatives.select(struct("doc_id", "text_hash").alias(key))
        keyed_docs = self._docs.withColumn(key, row_key())
        if (
            not self._sets.groupBy("doc_id", "text_hash")
            .count()
            .where("count > 1")
            .isEmpty()
        ):
            # Deduplicate before the join so map-side aggregation keeps duplicate rows from skewing one task.
            keyed_docs = keyed_docs.dropDuplicates([key])
            keys = keys.distinct()
        return keyed_docs.join(keys, key, "left_semi").drop(key)

    def classes(self) -> DataFrame:
        """Return ``(doc_id, class_id)`` per non-blank row, labelling identical shingle sets by their minimum id."""
        return skew_safe_join(
            self._sets, self._classes.drop("node"), ["set_hash"]
        ).select("doc_id", "class_id")

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct sets as ``(class_id, other_class_id, jaccard)``, lower id first."""
        members = self._members.withColumns({"root": col("node"), "part": lit(0)})
        edges = self._join(
            self._all_tiles(members.where("indexed"), members), every_pair=True
        ).where("node != other")
        edges = edges.select(
            least("node", "other"), greatest("node", "other"), "jaccard"
        ).distinct()
        ids = self._classes.select("node", "class_id")
        class_edges = (
            edges.toDF(*EDGE_SCHEMA.names)
            .join(ids, "node")
            .join(ids.toDF("other", "other_id"), "other")
        )
        sorted_ids = array_sort(array("class_id", "other_id"))
        return class_edges.select(
            sorted_ids[0].alias("class_id"),
            sorted_ids[1].alias("other_class_id"),
            "jaccard",
        )

    def _group_by_leader(self) -> DataFrame:
        """Return ``(leader, node, length, indexed)`` for sets that share a prefix shingle with another set.

        In a similar pair, the smaller set has a common shingle within an even shorter prefix (Xiao et al., 2008). Sets
        are marked ``indexed`` for that prefix, and only indexed sets need to be stored in the prefix tree.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        size = col("size")
        length = size - col("unshared")
        prefix = F.slice(
            "shared",
            1,
            (length - _ceil_div(size * numerator, denominator) + 1).cast("int"),
        )
        prefixes = self._sets.where(length > 0).select(
            "node", "size", length.alias("length"), prefix.alias("prefix")
        )
        prefixes = prefixes.join(self._classes.where("listed").select("node"), "node")
        postings = prefixes.select(
            "node", "size", "length", posexplode("prefix").alias("place", "shingle")
        )
        remaining = col("length") - col("place")
        postings = postings.withColumn(
            "indexed", remaining * (numerator + denominator) >= 2 * numerator * size
        )
        shingle_stats = postings.groupBy("shingle").agg(
            count("*").alias("sets"),
            F.min(when(col("indexed"), col("node"))).alias("leader"),
            F.min(when(col("indexed"), size)).alias("least_size"),
            F.max(when(col("indexed"), size)).alias("most_size"),
        )
        joined = skew_safe_join(
            postings,
            shingle_stats.where("sets > 1 AND leader IS NOT NULL"),
            ["shingle"],
        )
        candidates = joined.where(
            (size >= col("least_size"))
            & (size * numerator <= col("most_size") * denominator)
        )
        return candidates.groupBy("leader", "node", "length").agg(
            bool_or("indexed").alias("indexed")
        )

    def _labelled_rows(self) -> DataFrame:
        with releasing_shuffles(self._docs.sparkSession):
            roots = self._roots()
        classes = _with_roots(self._classes, roots)
        component_ids = classes.groupBy("root").agg(
            F.min("class_id").alias("component_id")
        )
        labels = skew_safe_join(classes, component_ids, ["root"]).select(
            "set_hash", "root", "component_id"
        )
        labelled = skew_safe_join(self._sets, labels, ["set_hash"], "left")
        return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))

    def _roots(self) -> DataFrame:
        """Return ``(node, root)`` for sets connected to a lower-numbered node."""
        sizes = self._chunk_counts(
            self._members, ["leader"], _FIRST_PASS_GRANULARITY
        ).where("sets > 1")
        members = materialize(
            skew_safe_join(self._members, sizes, ["leader"]), "groups"
        )
        roots = connected_components(self._join(self._overlapping_tiles(members)))
        split_groups = members.where("chunks > 1").select(*self._members.columns)
        if split_groups.isEmpty():
            return roots
        split_groups = materialize(_with_roots(split_groups, roots), "divided-groups")
        main_roots = (
            split_groups.groupBy("leader", "root")
            .count()
            .groupBy("leader")
            .agg(_most_frequent("root").alias("main_root"))
        )
        split_groups = skew_safe_join(split_groups, main_roots, ["leader"])
        # Part 0 indexes the largest component and is probed by the rest; part 1 indexes the rest and is probed by all.
        is_outside_main = col("root") != col("main_root")
        build_side = split_groups.where("indexed").withColumn(
            "part", is_outside_main.cast("int")
        )
        probe_side = split_groups.withColumn(
            "part", explode(when(is_outside_main, lit([0, 1])).otherwise(lit([1])))
        )
        missed_edges = materialize(
            self._join(self._all_tiles(build_side, probe_side)).select("node", "other"),
            "links",
        )
        return (
            roots
            if missed_edges.isEmpty()
            else connected_components(missed_edges.union(roots))
        )

    @staticmethod
    def _overlapping_tiles(members: DataFrame) -> DataFrame:
        """Assign each small group to one tile, and partition large groups with two salts so their chunks overlap."""
        salts = when(col("chunks") > 1, lit([0, 1])).otherwise(lit([0]))
        chunk = pmod(xxhash64("node", "leader", "deal"), col("chunks"))
        return members.withColumn("deal", explode(salts)).select(
            xxhash64("leader", "deal", chunk).alias("tile"),
            "node",
            col("node").alias("root"),
            col("indexed").alias("stored"),
            lit(True).alias("probing"),
        )

    def _all_tiles(self, build_side: DataFrame, probe_side: DataFrame) -> DataFrame:
        """Create a tile for every pair of build-side and probe-side chunks with the same leader and part."""
        keys = ["leader", "part"]
        build_counts, probe_counts = (
            self._chunk_counts(side, keys).drop("sets")
            for side in (build_side, probe_side)
        )
        grid = build_counts.toDF(*keys, "rows").join(
            probe_counts.toDF(*keys, "columns"), keys
        )
        both_sides = build_side.withColumn("stored", lit(True)).unionByName(
            probe_side.withColumn("stored", lit(False))
        )

        def explode_chunk_ids(is_partitioned: Column, count_col: str) -> Column:
            hashed_chunk = array(pmod(xxhash64("node"), col(count_col)))
            return explode(
                when(is_partitioned, hashed_chunk).otherwise(
                    sequence(lit(0), col(count_col) - 1)
                )
            )

        tiled = skew_safe_join(both_sides, grid, keys).withColumn(
            "probing", ~col("stored")
        )
        tiled = tiled.withColumn("row", explode_chunk_ids(col("stored"), "rows"))
        tiled = tiled.withColumn("column", explode_chunk_ids(col("probing"), "columns"))
        return tiled.select(
            xxhash64(*keys, "row", "column").alias("tile"),
            "node",
            "root",
            "stored",
            "probing",
        )

    def _chunk_counts(
        self, members: DataFrame, keys: list[str], granularity: int = 1
    ) -> DataFrame:
        load = greatest(
            count("*") * granularity / self._chunk_sets,
            F.sum("length") / _SHINGLES_PER_CHUNK,
        )
        return members.groupBy(*keys).agg(
            count("*").alias("sets"), ceil(load).alias("chunks")
        )

    def _join(self, tiles: DataFrame, every_pair: bool = False) -> DataFrame:
        threshold = self._threshold
        with_shingles = tiles.join(
            self._sets.where("unshared < size").select("node", "size", "shared"), "node"
        )
        return with_shingles.groupBy("tile").applyInArrow(
            lambda tile: join_tile(tile, threshold, every_pair),
            from_arrow_schema(EDGE_SCHEMA),
        )


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Return one row per distinct set with a representative ``node``, preferring one whose shingles are ``listed``."""
    listed_node = F.min(when(col("unshared") < col("size"), col("node")))
    return (
        sets.where("size > 0")
        .groupBy("set_hash")
        .agg(
            coalesce(listed_node, F.min("node")).alias("node"),
            F.min("doc_id").alias("class_id"),
            listed_node.isNotNull().alias("listed"),
        )
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _most_frequent(column: str) -> Column:
    return F.max(struct("count", column))[column]


def _ceil_div(numerator: Column, denominator: int) -> Column:
    return call_function("div", numerator + (denominator - 1), lit(denominator))
