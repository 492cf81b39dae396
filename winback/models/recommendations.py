"""Top-k recommendations of unseen products, based on popularity and item-to-item affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, lag, lit, stack, struct

from winback.domain import PAIR_KEY, SESSION_KEY
from winback.plans.execution import materialize, run_concurrently
from winback.plans.joins import skew_safe_join, union_by_name, top_per_key
from winback.plans.ranking import with_global_row_number
from winback.plans.skew import HotKeys
from winback.plans.timeline import with_next

# Smooths the affinities of products with few observed transitions.
TRANSITION_PSEUDOCOUNT = 5
AFFINITY_WEIGHT = 0.2

# Products are keyed by popularity rank, which is much more compact than their id. This sentinel rank is the source
# of the global popularity list that every user starts with.
_START_RANK = 0
_DEPTH_GROWTH_FACTOR = 8

# Users get an integer key for the same reason. This sentinel is for anonymous events, which exclude no products.
_SENTINEL_USER = 0


def recommend_products(
    history: DataFrame, products: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top ``count`` unseen products for each user in ``history``, with their ``place`` and ``score``.

    A product's score is its popularity plus its highest affinity to any product the user has seen. Affinity is learned
    from the order in which products first appear in each session, and no affinities are pruned.

    Candidate lists are built once: each product's neighbours sorted by score, and the full catalogue by popularity.
    A list is scanned for a user only while its next entry would outrank the last of their current top ``count``.
    Later entries cannot qualify, so the ranking is the same as with exhaustive scoring.
    """
    first_event_aggs = [
        F.min("event_ts").alias("event_ts"),
        F.min("event_id").alias("event_id"),
    ]
    interactions = materialize(
        history.groupBy(*SESSION_KEY, "product_id").agg(*first_event_aggs), "sightings"
    )
    pairs = materialize(interactions.select(*PAIR_KEY).distinct(), "pairs")
    popularity = _rank_by_popularity(pairs, products.select("product_id"))
    (users, seen), entries = run_concurrently(
        history.sparkSession,
        lambda: _index_seen_products(pairs, popularity),
        lambda: _build_candidate_lists(interactions, popularity),
    )
    recommendations = (
        _select_top_unseen(seen, entries, count)
        .join(popularity, "rank")
        .join(users, "user_no", "left")
    )
    return recommendations.select("user_id", "place", "product_id", "score")


def _rank_by_popularity(pairs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each product's ``rank`` by user count and its ``attention``: a smoothed, non-zero share of all pairs."""
    user_counts = catalogue.join(
        pairs.groupBy("product_id").count(), "product_id", "left"
    ).fillna(0)
    shares = user_counts.select(
        "product_id", ((col("count") + 0.5) / (pairs.count() + 1)).alias("attention")
    )
    return materialize(
        with_global_row_number(shares, [desc("attention"), "product_id"], "rank"),
        "charts",
    )


def _index_seen_products(
    pairs: DataFrame, popularity: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``user_no`` lookup table and the ``rank`` of each user's seen products, including the start rank."""
    users = materialize(
        with_global_row_number(
            pairs.select("user_id").dropna().distinct(), ["user_id"], "user_no"
        ),
        "users",
    )
    indexed_pairs = pairs.join(users, "user_id", "left").fillna(
        _SENTINEL_USER, "user_no"
    )
    anonymous_user = (
        pairs.filter(col("user_id").isNull()).select(lit(_SENTINEL_USER)).distinct()
    )
    start_rows = (
        users.select("user_no")
        .union(anonymous_user)
        .withColumn("rank", lit(_START_RANK))
    )
    return users, materialize(
        indexed_pairs.join(popularity, "product_id")
        .select(*start_rows.columns)
        .union(start_rows),
        "seen",
    )


def _build_candidate_lists(interactions: DataFrame, popularity: DataFrame) -> DataFrame:
    """Build the ``(rank, score)`` candidates per ``source``. ``depth`` is the 0-based position by descending score."""
    ranked_interactions = interactions.join(popularity, "product_id")
    transitions = with_next(
        ranked_interactions,
        SESSION_KEY,
        col("rank"),
        HotKeys.among(SESSION_KEY, interactions),
    ).dropna()
    bidirectional = transitions.select(
        stack(lit(2), "this", "next", "next", "this").alias("source", "rank")
    )
    edges = bidirectional.groupBy("source", "rank").count()
    edges = skew_safe_join(
        edges, edges.groupBy("source").agg(F.sum("count").alias("moves")), ["source"]
    )
    score = col("attention") + AFFINITY_WEIGHT * col("count") / (
        col("moves") + TRANSITION_PSEUDOCOUNT
    )
    scored = edges.join(popularity, "rank").select(
        "source", "rank", score.alias("score")
    )
    scored = materialize(
        scored.union(popularity.select(lit(_START_RANK), "rank", "attention")),
        "affinities",
    )
    entries = with_global_row_number(
        scored, ["source", desc("score"), "rank"], "position"
    )
    entries = skew_safe_join(
        entries,
        entries.groupBy("source").agg(F.min("position").alias("first")),
        ["source"],
    )
    depth = col("position") - col("first")
    return materialize(entries.select(*scored.columns, depth.alias("depth")), "lists")


def _select_top_unseen(seen: DataFrame, entries: DataFrame, count: int) -> DataFrame:
    """Select each user's top ``count`` unseen candidates, scanning deeper only in lists that may improve the result."""
    depth = col("depth")
    active_lists = seen.withColumnRenamed("rank", "source")
    excluded = seen.filter(col("user_no") != _SENTINEL_USER)
    completed = []
    carried_over = []
    start = 0
    stop = count + 2
    while True:
        batch = active_lists.join(
            entries.filter(depth.between(start, stop - 1)), "source"
        ).select("user_no", "rank", "score")
        candidates = _deduplicate_unseen(
            union_by_name([batch, *carried_over]), excluded
        )
        top_k = materialize(
            top_per_key(candidates, ["user_no"], [desc("score"), "rank"], count), "best"
        )
        next_entries = active_lists.join(entries.filter(depth == stop), "source")
        active_lists = materialize(
            _filter_expandable_lists(next_entries, top_k.filter(col("place") == count)),
            "unfinished",
        )
        if active_lists.isEmpty():
            return union_by_name([*completed, top_k])
        pending_users = active_lists.select("user_no").distinct()
        completed.append(top_k.join(pending_users, "user_no", "left_anti"))
        carried_over = [top_k.join(pending_users, "user_no", "left_semi").drop("place")]
        start, stop = stop, stop * _DEPTH_GROWTH_FACTOR


def _deduplicate_unseen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop seen products and keep the highest score per user and product.

    A single sort does both: rows from ``seen`` have a null score, so they sort first and are then filtered out.
    """
    is_first = (
        lag("rank")
        .over(Window.partitionBy("user_no", "rank").orderBy(desc_nulls_first("score")))
        .isNull()
    )
    return (
        union_by_name([candidates, seen])
        .withColumn("leads", is_first)
        .filter("leads AND score IS NOT NULL")
        .drop("leads")
    )


def _filter_expandable_lists(
    next_entries: DataFrame, kth_entries: DataFrame
) -> DataFrame:
    """Keep the lists whose next entry outranks the user's k-th result, or whose user has fewer than k results."""
    sort_key = struct((-col("score")).alias("shortfall"), "rank")
    with_threshold = next_entries.join(
        kth_entries.select("user_no", sort_key.alias("to_beat")), "user_no", "left"
    )
    return with_threshold.filter(
        col("to_beat").isNull() | (sort_key < col("to_beat"))
    ).select("user_no", "source")
