"""End-to-end pipeline: set up the store, run retention, write back conversions and export reports."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, when, zeroifnull

from winback.domain import PURCHASE
from winback.functions.events import is_event
from winback.functions.intent import has_bought
from winback.functions.numbers import money_sum
from winback.functions.records import make_struct
from winback.jobs.conversions import write_back_conversions
from winback.jobs.loading import import_tables
from winback.jobs.reports import export_reports
from winback.jobs.retention import Campaign, get_run_offers, run_retention
from winback.operators.behaviour import aggregate_pair_activity
from winback.plans.execution import materialize
from winback.plans.joins import union_by_name
from winback.sources.run_log import RunLog
from winback.sources.schemas import OFFER_CONVERSIONS, SENT_OFFERS, USER_EVENTS, Table
from winback.sources.store import StagedWrite, Store
from winback.sources.tables import Shop

STEPS = ("setup", "run", "writeback", "export")


def run_cycle(
    store: Store,
    source: Shop,
    run_at: datetime,
    campaign: Campaign,
    steps: Collection[str] = STEPS,
) -> DataFrame:
    """Run the selected steps in ``STEPS`` order and return the store's totals after each.

    A failed step aborts the cycle. A restart with the same ``run_at`` skips completed steps, unless an earlier step
    has run since. The export modifies no tables and always reflects the current state of the store.
    Stored folders are immutable, so the run, the export and the totals reuse activity aggregates for the same events.
    """
    if not steps or not set(steps) <= set(STEPS):
        raise ValueError(f"choose steps from {', '.join(STEPS)}")
    if "export" in steps and campaign.reports is None:
        raise ValueError("the export step needs a report folder")
    versions: dict[str, Store] = {}
    activity_cache: dict[StagedWrite, DataFrame] = {}

    def get_activity(events: StagedWrite) -> DataFrame:
        if events not in activity_cache:
            activity = aggregate_pair_activity(store.read_staged(events)).drop(
                "first_ts", "last_ts"
            )
            activity_cache[events] = materialize(activity, "activity")
        return activity_cache[events]

    def run() -> None:
        if "export" in steps:
            activity = get_activity(
                StagedWrite(USER_EVENTS, tuple(store.folders(USER_EVENTS)))
            )
            run_retention(
                store, run_at, replace(campaign, reports=None), activity=activity
            )
        else:
            run_retention(store, run_at, campaign)

    def write_back_confirmations() -> None:
        # Exclude this run's offers: the confirmations predate them, so any matching id is a coincidence.
        older_offers = store.offers.join(
            get_run_offers(store, run_at), "offer_id", "left_anti"
        )
        write_back_conversions(store, source.read(OFFER_CONVERSIONS), older_offers)

    def export() -> None:
        folder_groups = _group_folders_by_versions(
            {**versions, "export": store}, USER_EVENTS
        )
        activity_dfs = [
            get_activity(events)
            for events, version_names in folder_groups.items()
            if "export" in version_names
        ]
        export_reports(
            store,
            campaign.reports,
            campaign.settings,
            union_by_name(activity_dfs) if activity_dfs else None,
        )

    actions = {
        "setup": lambda: import_tables(store, source),
        "run": run,
        "writeback": write_back_confirmations,
        "export": export,
    }
    marker_keys = [f"cycle/{run_at.isoformat()}/{step}" for step in STEPS]
    for step_no, step in enumerate(STEPS, start=1):
        if step not in steps:
            continue
        marker_key = marker_keys[step_no - 1]
        if step == "export" or store.marks.get(marker_key) is None:
            with RunLog(store).attempt(f"cycle {step}", run_at):
                actions[step]()
            store.publish(
                marks={
                    marker_key: store.version,
                    **dict.fromkeys(marker_keys[step_no:]),
                }
            )
        versions[step] = Store(store.spark, store.path, store.marks[marker_key])
    return compute_store_totals(store, versions, activity_cache)


def compute_store_totals(
    store: Store,
    versions: Mapping[str, Store],
    activity_cache: Mapping[StagedWrite, DataFrame],
) -> DataFrame:
    """Return one row of totals per step's store version: events, offers, converted offers, revenue and purchasers.

    Folders shared by several versions are read once. Events are not scanned if their activity is cached.
    """

    def read_purchases(events: StagedWrite) -> DataFrame:
        if events in activity_cache:
            return (
                activity_cache[events].filter(has_bought()).select("user_id", "revenue")
            )
        purchases = store.read_staged(events).filter(is_event(PURCHASE))
        return purchases.select("user_id", zeroifnull("product_price").alias("revenue"))

    def read_with_step_flags(
        table: Table, read: Callable[[StagedWrite], DataFrame]
    ) -> DataFrame:
        return union_by_name(
            read(group).withColumns(
                {step: lit(step in version_names) for step in versions}
            )
            for group, version_names in (
                _group_folders_by_versions(versions, table) or {StagedWrite(table): []}
            ).items()
        )

    def build_step_totals(step: str) -> Column:
        return make_struct(
            step_no=STEPS.index(step) + 1,
            step_name=step,
            event_rows=lit(versions[step].row_count(USER_EVENTS)).cast("bigint"),
            offer_rows=count_if(step),
            converted_offers=count_if(col(step) & col("converted")),
            revenue=money_sum(f"spent_{step}"),
            purchasers=count_if(
                col(f"spent_{step}").isNotNull() & col("user_id").isNotNull()
            ),
        )

    spend_aggs = (
        F.sum(when(col(step), col("revenue"))).alias(f"spent_{step}")
        for step in versions
    )
    buyers = (
        read_with_step_flags(USER_EVENTS, read_purchases)
        .groupBy("user_id")
        .agg(*spend_aggs)
    )
    offers = read_with_step_flags(SENT_OFFERS, store.read_staged).select(
        "converted", *versions
    )
    return (
        union_by_name([buyers, offers])
        .agg(array(*map(build_step_totals, versions)).alias("rows"))
        .select(inline("rows"))
    )


def _group_folders_by_versions(
    versions: Mapping[str, Store], table: Table
) -> dict[StagedWrite, list[str]]:
    """Group a table's folders by the versions that reference them, mapping each group to those version names."""
    versions_by_folder = defaultdict(list)
    groups = defaultdict(list)
    for name, version in versions.items():
        for folder in version.folders(table):
            versions_by_folder[folder].append(name)
    for folder, version_names in versions_by_folder.items():
        groups[tuple(version_names)].append(folder)
    return {
        StagedWrite(table, tuple(folders)): list(version_names)
        for version_names, folders in groups.items()
    }
