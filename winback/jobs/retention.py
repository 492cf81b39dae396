"""Retention job: turn events into tiers, margin-protected offers, messages on three channels and reports.

Offers are committed together with a run marker before anything is sent. On restart, an interrupted run finds
the marker, reuses the stored offers, and sends only the messages that have not been logged yet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import cache, partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc

from winback.domain import CHANNELS, PAIR_KEY
from winback.functions.times import timestamp_lit
from winback.jobs.copywriting import generate_messages
from winback.jobs.dispatch import send, get_unsent_offers
from winback.jobs.reports import write_reports
from winback.jobs.summaries import update_pair_activity
from winback.operators.behaviour import (
    COUNT_COLUMNS,
    counts_before,
    is_known,
    activity_aggregates,
    aggregate_pair_activity,
    with_details,
)
from winback.operators.messages import with_delivery_fields
from winback.operators.offers import (
    explode_channels,
    select_eligible_offers,
    summarize_runs,
)
from winback.plans.execution import cached, run_concurrently
from winback.plans.joins import first_per_key
from winback.plans.ranking import repartition_by_id_bucket, with_new_ids
from winback.plans.services import Service
from winback.settings import DEFAULTS, Settings
from winback.sources.csv_reports import ReportFolder
from winback.sources.run_log import COMPLETED, RunLog
from winback.sources.schemas import SENT_OFFERS, Field, Table
from winback.sources.store import StagedWrite, Store

JOB = "retention"
RUN_COUNTS = (
    "segmented_pairs",
    "offers",
    "offered_users",
    "rows_appended",
    "stored_rows",
)

# The recipient and subject are stored with each offer, so sending does not need to rejoin users and products.
_ADDRESSED_OFFERS = Table(
    SENT_OFFERS.name,
    (*SENT_OFFERS.fields, Field("recipient"), Field("subject", nullable=True)),
)


@dataclass(frozen=True)
class Campaign:
    """Configuration for offer selection, message generation, delivery and reporting.

    Attributes:
        model: generates the messages; if None, templates are used.
        sender: delivers the messages; if None, they are only logged.
        reports: output folder for the CSV reports; if None, no reports are written.
    """

    settings: Settings = DEFAULTS
    model: Service | None = None
    sender: Service | None = None
    reports: ReportFolder | None = None


def run_retention(
    store: Store,
    run_at: datetime,
    campaign: Campaign = Campaign(),
    incremental: bool = False,
    activity: DataFrame | None = None,
) -> DataFrame:
    """Create an offer for every known pair without a purchase, and return the rows appended to ``sent_offers``.

    An ``incremental`` run persists per-pair activity in the store, so it reads only unprocessed events.
    Pass precomputed per-pair ``activity`` for the stored events to skip the event scan entirely.
    """
    with _track_run(store, run_at):
        if activity is None:
            activity = (
                update_pair_activity(store, store.events)
                if incremental
                else aggregate_pair_activity(store.events)
            )
        activity = (
            activity.drop("first_ts", "last_ts")
            if campaign.reports
            else activity.select(*PAIR_KEY, *COUNT_COLUMNS)
        )
        with cached(
            with_details(activity, store.users, store.products, "left")
        ) as pairs:
            summary = pairs.filter(is_known())
            _execute_run(
                store, run_at, summary, summarize_runs(summary).first, campaign, pairs
            )
    return get_run_offers(store, run_at)


def run_daily(
    store: Store,
    first_day: date,
    last_day: date,
    campaign: Campaign = Campaign(),
    runs_per_pass: int = 7,
) -> DataFrame:
    """Execute the pending daily runs in the inclusive date range, and return the log entries for the whole range.

    Each run uses only events before its run time. Up to ``runs_per_pass`` runs share one event scan, and
    only the last run writes the reports.
    """
    days = (
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    )
    run_times = [
        datetime.combine(day, campaign.settings.daily_run_time) for day in days
    ]
    pending = [
        run_at
        for run_at in run_times
        if not store.marks.get(_run_marker_key(run_at), {}).get("completed")
    ]
    for start in range(0, len(pending), runs_per_pass):
        runs = pending[start : start + runs_per_pass]
        _run_in_one_pass(
            store,
            runs,
            campaign if runs[-1] == pending[-1] else replace(campaign, reports=None),
        )
    return get_completed_runs(store, run_times)


def get_run_offers(
    store: Store, run_at: datetime, table: Table = SENT_OFFERS
) -> DataFrame:
    """Return the rows a run appended to ``sent_offers``, as originally written; empty if it has stored none."""
    return store.read_staged(
        StagedWrite(
            table, store.marks.get(_run_marker_key(run_at), {}).get("folders", [])
        )
    )


def get_completed_runs(store: Store, run_times: Sequence[datetime]) -> DataFrame:
    """Return the latest completion entry in the run log, with its counts, for each given run that has one."""
    is_requested = (col("job") == JOB) & col("run_at").isin(
        [timestamp_lit(run_at) for run_at in run_times]
    )
    completions = (
        RunLog(store).read().filter(is_requested & (col("status") == COMPLETED))
    )
    latest = first_per_key(completions, ["run_at"], [desc("logged_at")])
    return latest.select(
        "run_at", *(col("counts")[name].alias(name) for name in RUN_COUNTS), "status"
    )


def get_completed_run_markers(store: Store) -> dict[str, dict]:
    """Return the markers of completed runs, so that another store can skip those runs."""
    markers = {
        key: marker for key, marker in store.marks.items() if key.startswith(f"{JOB}/")
    }
    return {
        key: {**marker, "folders": []}
        for key, marker in markers.items()
        if marker.get("completed")
    }


def _run_in_one_pass(
    store: Store, run_times: Sequence[datetime], campaign: Campaign
) -> None:
    """Aggregate pair counts as of each run time in one scan, then execute the runs. Only the last writes reports."""
    columns = {run_at: f"run_{index}" for index, run_at in enumerate(run_times)}
    events = store.events.filter(col("event_ts") < timestamp_lit(run_times[-1]))
    as_of_counts = (
        counts_before(run_at).alias(name) for run_at, name in columns.items()
    )
    activity = (
        events.groupBy(*PAIR_KEY)
        .agg(*activity_aggregates(), *as_of_counts)
        .drop("first_ts", "last_ts")
    )
    activity = (
        activity if campaign.reports else activity.select(*PAIR_KEY, *columns.values())
    )
    enriched = with_details(activity, store.users, store.products, "left")
    # Assigning offer ids requires a shuffle, so repartition once and share it across runs.
    with cached(
        repartition_by_id_bucket(enriched, PAIR_KEY) if len(run_times) > 1 else enriched
    ) as pairs:
        known_pairs = pairs.filter(is_known()).drop(*COUNT_COLUMNS)
        get_totals = cache(
            summarize_runs(
                known_pairs,
                *(col(f"{name}.purchase_count") == 0 for name in columns.values()),
            ).collect
        )
        for index, (run_at, name) in enumerate(columns.items()):
            with _track_run(store, run_at):
                summary = (
                    known_pairs.dropna(subset=name)
                    .select("*", f"{name}.*")
                    .drop(*columns.values())
                )
                all_pairs = pairs if run_at == run_times[-1] else None
                _execute_run(
                    store,
                    run_at,
                    summary,
                    lambda index=index: get_totals()[index],
                    campaign,
                    all_pairs,
                )


@contextmanager
def _track_run(store: Store, run_at: datetime) -> Iterator[None]:
    """Log a run attempt, and mark the run as completed only after its completion is logged."""
    marker_key = _run_marker_key(run_at)
    with RunLog(store).attempt(JOB, run_at) as counts:
        yield
        counts.update(store.marks[marker_key]["counts"])
    store.publish(marks={marker_key: {**store.marks[marker_key], "completed": True}})


def _execute_run(
    store: Store,
    run_at: datetime,
    summary: DataFrame,
    get_totals: Callable[[], Row],
    campaign: Campaign,
    all_pairs: DataFrame | None,
) -> None:
    """Store and send offers for the known pairs in ``summary``. Write reports if enabled and ``all_pairs`` is given.

    ``get_totals`` lazily fetches the run's :func:`summarize_runs` row, which is not needed if its offers are stored.
    """
    if _run_marker_key(run_at) in store.marks:
        offers = get_unsent_offers(
            store, get_run_offers(store, run_at, _ADDRESSED_OFFERS)
        )
    else:
        offers = _append_offers(store, run_at, summary, get_totals, campaign)
    steps = [partial(send, store, offers, run_at, campaign.sender)]
    if campaign.reports is not None and all_pairs is not None:
        steps.append(
            partial(
                write_reports,
                campaign.reports,
                all_pairs,
                summary,
                store.offers,
                campaign.settings,
            )
        )
    run_concurrently(store.spark, *steps)


def _append_offers(
    store: Store,
    run_at: datetime,
    summary: DataFrame,
    get_totals: Callable[[], Row],
    campaign: Campaign,
) -> DataFrame:
    def stage_offers() -> StagedWrite:
        offers = select_eligible_offers(summary, campaign.settings)
        numbered = with_new_ids(
            offers,
            PAIR_KEY,
            store.highest_id(SENT_OFFERS),
            "offer_id",
            block=len(CHANNELS),
        )
        messages = with_delivery_fields(
            explode_channels(
                generate_messages(store, numbered, run_at, campaign.model), run_at
            )
        )
        return store.stage(
            SENT_OFFERS,
            messages.select(*_ADDRESSED_OFFERS.columns),
            run_at.date().isoformat(),
        )

    staged, totals = run_concurrently(store.spark, stage_offers, get_totals)
    counts = {
        **totals.asDict(),
        "stored_rows": store.row_count(SENT_OFFERS) + totals.rows_appended,
    }
    store.publish(
        append=[staged],
        marks={_run_marker_key(run_at): {"folders": staged.folders, "counts": counts}},
    )
    return store.read_staged(staged)


def _run_marker_key(run_at: datetime) -> str:
    return f"{JOB}/{run_at.isoformat()}"
