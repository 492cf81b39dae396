"""Session click path analysis: purchase probabilities and product PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    isnull,
    lit,
    split,
    struct,
    when,
)

from winback.domain import EVENT_TYPES, PURCHASE, SESSION_KEY, VIEW
from winback.functions.events import is_event
from winback.functions.records import create_literal_df, make_struct
from winback.plans.execution import materialize
from winback.plans.graphs import propagate, with_node_ids
from winback.plans.skew import HotKeys
from winback.plans.timeline import with_next

# Virtual nodes: one with a constant value of 1, and one that collects the rank to be redistributed uniformly.
_CONSTANT_NODE = -1
_TELEPORT_NODE = -2


def compute_purchase_probabilities(events: DataFrame, max_steps: int = 10) -> DataFrame:
    """Compute the probability of a purchase within ``max_steps`` more events from each (product, event type) state.

    Sessions are modelled as a Markov chain, with transition probabilities estimated from the observed transitions.
    All purchases form a single absorbing state, from which probability propagates along the reversed transitions.
    """
    spark = events.sparkSession
    event_type = col("event_type")
    # Event types contain no spaces, so a state can be encoded as one space-delimited string.
    state = when(event_type == PURCHASE, event_type).otherwise(
        concat_ws(" ", event_type, "product_id")
    )
    paths = with_next(
        events.filter(is_event(*EVENT_TYPES)),
        SESSION_KEY,
        state,
        HotKeys.among(SESSION_KEY, events),
    )
    transition_counts = _count_transitions(paths.filter(col("this") != PURCHASE))
    states = with_node_ids(_count_outgoing_transitions(transition_counts))

    next_states = states.select(col("this").alias("next"), col("node").alias("source"))
    next_states = next_states.union(
        create_literal_df(spark, make_struct(next=PURCHASE, source=_CONSTANT_NODE))
    )
    edges = (
        transition_counts.join(next_states, "next")
        .join(states, "this")
        .select(
            "source",
            col("node").alias("target"),
            (col("count") / col("departures")).alias("weight"),
        )
        .union(
            create_literal_df(
                spark,
                make_struct(source=_CONSTANT_NODE, target=_CONSTANT_NODE, weight=1.0),
            )
        )
    )
    probabilities = propagate(edges, [_CONSTANT_NODE], max_steps)

    state_parts = split("this", " ", 2)
    return states.join(probabilities, "node", "left").select(
        state_parts[1].alias("product_id"),
        state_parts[0].alias("event_type"),
        col("departures").alias("moves"),
        coalesce("value", lit(0.0)).alias("purchase_probability"),
    )


def compute_product_pagerank(
    events: DataFrame, products: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's weighted PageRank over transitions between consecutive views. Ranks sum to 1."""
    catalogue = products.select("product_id")
    views = events.filter(is_event(VIEW)).join(catalogue, "product_id", "left_semi")
    paths = with_next(
        views, SESSION_KEY, col("product_id"), HotKeys.among(SESSION_KEY, events)
    )
    transition_counts = _count_transitions(paths.filter(col("this") != col("next")))
    nodes = with_node_ids(
        catalogue.toDF("this").join(
            _count_outgoing_transitions(transition_counts), "this", "left"
        )
    )
    # The teleport node starts with all the rank, so one extra iteration is needed to distribute the initial ranks.
    ranks = propagate(
        _build_pagerank_edges(transition_counts, nodes, damping),
        [_CONSTANT_NODE, _TELEPORT_NODE],
        iterations + 1,
    )
    return nodes.join(ranks, "node").select(
        col("this").alias("product_id"), col("value").alias("browse_rank")
    )


def _build_pagerank_edges(
    transition_counts: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Build the weighted edges of the PageRank graph.

    Uniformly redistributed rank (the ``1 - damping`` share and the rank of dangling nodes) is routed through the
    teleport node. It receives that rank in the same iteration as the dangling nodes, which avoids a global sum
    per iteration.
    """
    targets = nodes.select("this", "node", isnull("departures")).toDF(
        "next", "target", "dead_end"
    )
    transition_weight = damping * col("count") / col("departures")
    transition_edges = (
        transition_counts.join(nodes, "this")
        .join(targets, "next")
        .select("node", "target", transition_weight, "dead_end")
    )
    teleport_edges = targets.select(
        lit(_TELEPORT_NODE), "target", lit(1 / max(nodes.count(), 1)), "dead_end"
    )
    direct_edges = transition_edges.union(teleport_edges).toDF(
        "source", "target", "weight", "dead_end"
    )

    redistribution_edge = when(
        col("dead_end"),
        make_struct(target=_TELEPORT_NODE, weight=damping * col("weight")),
    )
    edges = direct_edges.select(
        "source", inline(array(struct("target", "weight"), redistribution_edge))
    ).dropna()
    constant_self_loop = make_struct(
        source=_CONSTANT_NODE, target=_CONSTANT_NODE, weight=1.0
    )
    reset_edge = make_struct(
        source=_CONSTANT_NODE, target=_TELEPORT_NODE, weight=1 - damping
    )
    return edges.union(
        create_literal_df(
            transition_counts.sparkSession, constant_self_loop, reset_edge
        )
    )


def _count_transitions(transitions: DataFrame) -> DataFrame:
    return materialize(transitions.groupBy("this", "next").count(), "moves")


def _count_outgoing_transitions(transition_counts: DataFrame) -> DataFrame:
    return transition_counts.groupBy("this").agg(F.sum("count").alias("departures"))
