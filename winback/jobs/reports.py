"""Publish the CSV reports and the dashboard's JSON document."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from winback.domain import PAIR_KEY
from winback.functions.numbers import format_fixed_point, format_plain_decimal
from winback.operators import campaigns, dashboard, funnel, kpis
from winback.operators.behaviour import (
    merge_activity,
    aggregate_pair_activity,
    build_pair_summary,
)
from winback.operators.segments import segment_pairs
from winback.plans.execution import cached, run_concurrently
from winback.plans.joins import cross_join_aggregates, union_by_name
from winback.plans.services import Service
from winback.settings import DEFAULTS, Settings
from winback.sources.csv_reports import (
    FUNNEL_SUMMARY,
    KPI_SUMMARY,
    OFFER_PERFORMANCE,
    REPORTS,
    SEGMENTS,
    ReportFolder,
)
from winback.sources.tables import Shop


def write_funnel_summary(folder: ReportFolder, stages: DataFrame) -> None:
    """Write the funnel report in stage order; the last stage's drop-off is blank."""
    formatted = stages.withColumn(
        "dropoff_to_next_pct", format_plain_decimal(col("dropoff_to_next_pct"))
    )
    folder.write_in_order(FUNNEL_SUMMARY, formatted, "stage_no")


def write_offer_performance(folder: ReportFolder, tiers: DataFrame) -> None:
    """Write the discount tiers in lexicographic order, with conversion rates formatted to two decimal places."""
    formatted = tiers.withColumn(
        "conversion_rate", format_fixed_point(col("conversion_rate"), 2)
    )
    folder.write_in_order(OFFER_PERFORMANCE, formatted, "discount_tier")


def write_kpi_summary(folder: ReportFolder, kpi_report: DataFrame) -> None:
    """Write the KPI report ordered by ``kpi_no``."""
    folder.write_in_order(KPI_SUMMARY, kpi_report, "kpi_no")


def export_reports(
    shop: Shop,
    folder: ReportFolder,
    settings: Settings = DEFAULTS,
    activity: DataFrame | None = None,
) -> None:
    """Overwrite all four CSV reports from one snapshot of the tables, scanning events and offers once.

    Pass precomputed ``activity``, with one or more rows per user-product pair, to skip the event scan.
    """
    if activity is None:
        with cached(
            aggregate_pair_activity(shop.events).drop("first_ts", "last_ts")
        ) as pairs:
            write_reports(
                folder,
                pairs,
                build_pair_summary(pairs, shop.users, shop.products),
                shop.offers,
                settings,
            )
    else:
        summary = build_pair_summary(
            merge_activity(activity, *PAIR_KEY), shop.users, shop.products
        )
        write_reports(folder, activity, summary, shop.offers, settings)


def write_reports(
    folder: ReportFolder,
    pairs: DataFrame,
    summary: DataFrame,
    offers: DataFrame,
    settings: Settings,
) -> None:
    """Write the four reports from the persisted activity of all pairs and the summary of known pairs."""

    def write_aggregate_reports() -> None:
        with (
            cached(
                funnel.aggregate_shopper_totals(
                    merge_activity(pairs, "user_id"), settings
                )
            ) as totals,
            cached(
                offers.groupBy("discount_applied", "channel", "converted").count()
            ) as offer_counts,
        ):
            metrics = kpis.compute_all_kpis(
                totals,
                campaigns.aggregate_campaign_totals(offer_counts, col("count")),
                settings,
            )
            write_kpi_summary(folder, kpis.build_kpi_report(metrics))
            write_funnel_summary(folder, funnel.compute_funnel_stages(totals))
            write_offer_performance(
                folder, campaigns.offer_performance(offer_counts, col("count"))
            )

    run_concurrently(
        folder.spark,
        lambda: folder.write(SEGMENTS, segment_pairs(summary, settings)),
        write_aggregate_reports,
    )


def summarize_reports(folder: ReportFolder) -> DataFrame:
    """Read back each CSV report and return its header line and record count."""
    return union_by_name(
        cross_join_aggregates(
            folder.header(report),
            folder.read(report).agg(count("*").alias("data_rows")),
        ).select(lit(report.name).alias("report"), "header", "data_rows")
        for report in REPORTS
    )


def publish_dashboard(
    shop: Shop,
    folder: ReportFolder,
    generated_at: datetime,
    settings: Settings = DEFAULTS,
    model: Service | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the ``dashboard`` JSON document and the ``dashboard_categories`` JSON Lines output in ``folder``.

    The latter lists every category by revenue and may span multiple files. Returns both outputs, read back from storage.
    """

    def publish(name: str, df: DataFrame) -> DataFrame:
        df.write.json(f"{folder.path}/{name}", mode="overwrite", ignoreNullFields=False)
        return shop.spark.read.schema(df.schema).json(
            f"{folder.path}/{name}", mode="FAILFAST"
        )

    document = dashboard.build_document(
        shop.events, shop.products, shop.offers, generated_at, settings, model
    )
    published = run_concurrently(
        shop.spark,
        lambda: publish("dashboard", document),
        lambda: publish(
            "dashboard_categories",
            kpis.compute_category_revenue(shop.events).drop("share").orderBy("place"),
        ),
    )
    return tuple(published)
