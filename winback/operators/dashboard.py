"""Build the dashboard data as a single nested row."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    sort_array,
    struct,
    transform,
)

from winback.domain import PROMPT_COLUMNS, STAGES
from winback.functions.records import make_struct
from winback.functions.times import timestamp_lit
from winback.operators.behaviour import aggregate_user_activity
from winback.operators.briefing import (
    render_template_cards,
    with_briefing_prompts,
    with_reply_cards,
)
from winback.operators.campaigns import aggregate_campaign_totals, offer_performance
from winback.operators.carts import top_abandoned_products
from winback.operators.funnel import dropoff_pct, funnel_steps, aggregate_shopper_totals
from winback.operators.kpis import compute_all_kpis, dashboard_kpis
from winback.plans.joins import cross_join_aggregates
from winback.plans.services import Service, with_service_responses
from winback.settings import DEFAULTS, Settings


def build_overview(
    events: DataFrame,
    products: DataFrame,
    sent_offers: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one row with all KPIs and the briefing inputs: funnel, drop-offs, segments and top abandoned products."""
    abandoned = top_abandoned_products(events, products).withColumnRenamed(
        "abandon_count", "count"
    )
    other_aggregates = cross_join_aggregates(
        aggregate_campaign_totals(sent_offers),
        _collect_sorted_array(abandoned, "place", "top_abandoned_products"),
    )
    kpis = compute_all_kpis(
        aggregate_shopper_totals(aggregate_user_activity(events), settings),
        other_aggregates,
        settings,
    )
    steps = funnel_steps()
    stages = transform(
        steps, lambda step: make_struct(stage=step["stage"], users=step["users"])
    )
    dropoffs = transform(F.slice(steps, 1, len(STAGES) - 1), _dropoff_struct)
    return kpis.withColumns({"funnel": stages, "dropoffs": dropoffs})


def build_document(
    events: DataFrame,
    products: DataFrame,
    sent_offers: DataFrame,
    generated_at: datetime,
    settings: Settings = DEFAULTS,
    model: Service | None = None,
) -> DataFrame:
    """Build the dashboard document, falling back to a template briefing if there is no model or no usable response.

    Every array in the document has a bounded length. Categories are unbounded, so they are published as separate rows.
    """
    overview = build_overview(events, products, sent_offers, settings)
    briefing = render_template_cards()
    if model is not None:
        responses = with_service_responses(
            with_briefing_prompts(overview), replace(model, tasks=1), PROMPT_COLUMNS
        )
        overview = with_reply_cards(responses, "answer")
        briefing = coalesce("cards", briefing)

    tiers = offer_performance(sent_offers).withColumnsRenamed(
        {"discount_tier": "tier", "messages_sent": "sent"}
    )
    return overview.select(
        timestamp_lit(generated_at).alias("generated_at"),
        struct(*dashboard_kpis()).alias("kpis"),
        "funnel",
        "dropoffs",
        _collect_sorted_array(tiers.withColumn("order", col("tier")), "order")
        .scalar()
        .alias("offer_performance"),
        "segments",
        "top_abandoned_products",
        briefing.alias("executive_briefing"),
    )


def _collect_sorted_array(
    df: DataFrame, sort_column: str, output_column: str = "lines"
) -> DataFrame:
    """Aggregate a small DataFrame into one array of structs, sorted by ``sort_column`` and excluding that column."""
    sorted_rows = sort_array(
        collect_list(
            struct(sort_column, struct(*df.drop(sort_column).columns).alias("line"))
        )
    )
    return df.agg(sorted_rows["line"].alias(output_column))


def _dropoff_struct(step: Column) -> Column:
    return struct(
        step["stage"].alias("from"),
        step["next_stage"].alias("to"),
        step["users"].alias("from_users"),
        step["next_users"].alias("to_users"),
        dropoff_pct(step["users"], step["next_users"]).alias("dropoff_pct"),
    )
