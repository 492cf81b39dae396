"""The ``winback`` CLI, invoked by an external scheduler. Every subcommand is safe to rerun."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from winback.jobs import conversions, loading, merging, reports, summaries
from winback.jobs.audit import audit
from winback.jobs.cycle import STEPS, run_cycle
from winback.jobs.dispatch import dispatch
from winback.jobs.erasure import erase_idle_accounts
from winback.jobs.redelivery import retry_failed_messages
from winback.jobs.refresh import refresh
from winback.jobs.retention import (
    Campaign,
    get_completed_runs,
    run_daily,
    run_retention,
)
from winback.plans.services import Service
from winback.session import build_session
from winback.settings import Settings
from winback.sources import schemas
from winback.sources.csv_reports import ReportFolder
from winback.sources.database import Database, DatabaseDump
from winback.sources.event_archive import EventArchive
from winback.sources.journey_csv import read_lines
from winback.sources.store import Store, open_shop
from winback.sources.tables import TableFolder
from winback.streaming import (
    cart_alerts,
    delivery_health,
    event_ingest,
    hourly_funnel,
    live_offers,
    offer_conversions,
)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

MERGES = {
    "users": (merging.upsert_users, schemas.USER_FEED, "outcome"),
    "products": (merging.upsert_products, schemas.PRODUCT_FEED, "outcome"),
    "events": (merging.append_events, schemas.EVENT_FEED, "event_type"),
}
SUMMARIES = {
    "pair-activity": summaries.update_pair_activity,
    "daily-reach": summaries.update_daily_reach,
}
SOURCE_KINDS = {
    "tables": TableFolder,
    "dump": DatabaseDump,
    "jdbc": Database.from_environment,
}

# Maps each stream name to its module and a function that builds its inputs from a table folder.
STREAMS = {
    "event-ingest": (
        event_ingest,
        lambda source: [source.stream(schemas.EVENT_FEED), source],
    ),
    "hourly-funnel": (
        hourly_funnel,
        lambda source: [source.stream(schemas.USER_EVENTS)],
    ),
    "cart-alerts": (cart_alerts, lambda source: [source.stream(schemas.USER_EVENTS)]),
    "live-offers": (
        live_offers,
        lambda source: [source.stream(schemas.USER_EVENTS), source],
    ),
    "offer-conversions": (
        offer_conversions,
        lambda source: map(source.stream, [schemas.SENT_OFFERS, schemas.USER_EVENTS]),
    ),
    "delivery-health": (
        delivery_health,
        lambda source: [source.stream(schemas.NOTIFICATION_LOG)],
    ),
}


def _load_service(name: str) -> Service:
    resolved = resolve_name(name)
    return resolved if isinstance(resolved, Service) else Service(resolved)


OPTIONS = {
    "--store": {"required": True, "help": "folder of the store"},
    "--source": {"required": True, "help": "where the input is"},
    "--reports": {"required": True, "help": "folder for the reports"},
    "--archive": {"required": True, "help": "folder of the event archive"},
    "--output": {"help": "write the result to this new Parquet folder"},
    "--kind": {
        "choices": SOURCE_KINDS,
        "default": "tables",
        "help": "typed Parquet tables, a database dump or a JDBC URL",
    },
    "--at": {
        "type": datetime.fromisoformat,
        "help": "the run time, which identifies the run (default: today's)",
    },
    "--first-day": {"type": date.fromisoformat, "required": True},
    "--last-day": {
        "type": date.fromisoformat,
        "help": "default: the last day whose run time has passed",
    },
    "--model": {
        "type": _load_service,
        "metavar": "MODULE:NAME",
        "help": "a Service, or its connect function",
    },
    "--sender": {
        "type": _load_service,
        "metavar": "MODULE:NAME",
        "help": "a Service, or its connect function",
    },
    "--incremental": {
        "action": "store_true",
        "help": "keep a summary, and read only the events that are new to it",
    },
    "--batches": {
        "type": int,
        "default": 1,
        "help": "merge a backlog in this many batches",
    },
    "--steps": {"nargs": "+", "choices": STEPS, "default": STEPS},
    "--every": {
        "type": float,
        "metavar": "SECONDS",
        "help": "keep running; by default stop when caught up",
    },
    "table": {"choices": MERGES},
    "summary": {"choices": SUMMARIES},
    "stream": {"choices": STREAMS},
    "query": {
        "metavar": "MODULE.FUNCTION",
        "help": "a function of winback.queries, such as funnels.funnel_analysis",
    },
}
CAMPAIGN_OPTIONS = ("--store", "--reports", "--model", "--sender")

_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _commands[name] = (handler, options)
        return handler

    return register


@_register_command("setup", "--store", "--source")
def _setup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the raw user, product and event feeds into the store."""
    feeds = map(
        TableFolder(spark, args.source).read,
        (schemas.USER_FEED, schemas.PRODUCT_FEED, schemas.EVENT_FEED),
    )
    return (
        loading.load_raw_feeds(Store(spark, args.store), *feeds)
        .groupBy("feed", "outcome")
        .count()
    )


@_register_command("import", "--store", "--source", "--kind")
def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import the shop's four tables into the store."""
    store = Store(spark, args.store)
    loading.import_tables(store, SOURCE_KINDS[args.kind](spark, args.source))
    return loading.compute_control_totals(store)


@_register_command("merge", "table", "--store", "--source")
def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a raw feed into a stored table."""
    merge, feed, group_column = MERGES[args.table]
    return (
        merge(Store(spark, args.store), TableFolder(spark, args.source).read(feed))
        .groupBy(group_column)
        .count()
    )


@_register_command("refresh", "--store", "--source")
def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the daily account, price and event feeds in one step, and mark conversions."""
    changes = refresh(
        Store(spark, args.store), TableFolder(spark, args.source), args.settings
    )
    return changes.groupBy("offer_change").count()


@_register_command("import-log", "--store", "--source")
def _import_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import a folder of plain-text notification logs."""
    return (
        loading.import_notification_log(Store(spark, args.store), args.source)
        .groupBy("channel_tag")
        .count()
    )


@_register_command("erase", "--store", "--source", "--at")
def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a store or table folder into a new store, excluding all data for inactive accounts."""
    return erase_idle_accounts(
        open_shop(spark, args.source),
        Store(spark, args.store),
        _resolve_run_time(args),
        args.settings,
    )


@_register_command("journeys", "--store", "--source")
def _journeys(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load marketing's journey CSV files."""
    return (
        loading.load_journeys(Store(spark, args.store), read_lines(spark, args.source))
        .groupBy("outcome")
        .count()
    )


@_register_command("run", *CAMPAIGN_OPTIONS, "--at", "--incremental")
def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the retention job once: generate, store and send offers, and write the reports."""
    store = Store(spark, args.store)
    run_at = _resolve_run_time(args)
    run_retention(store, run_at, _build_campaign(spark, args), args.incremental)
    return get_completed_runs(store, [run_at])


@_register_command("daily", *CAMPAIGN_OPTIONS, "--first-day", "--last-day")
def _daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill missing or incomplete daily runs in a date range."""
    now = datetime.now()
    last_due_date = now.date() - timedelta(
        days=int(now.time() < args.settings.daily_run_time)
    )
    return run_daily(
        Store(spark, args.store),
        args.first_day,
        args.last_day or last_due_date,
        _build_campaign(spark, args),
    )


@_register_command("dispatch", "--store", "--sender", "--first-day")
def _dispatch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Send offers stored on or after the given date that are missing from the notification log."""
    store = Store(spark, args.store)
    offers = store.offers.filter(f"sent_at >= TIMESTAMP_NTZ '{args.first_day}'")
    return (
        dispatch(store, offers, datetime.now(), args.sender)
        .groupBy("channel_tag")
        .count()
    )


@_register_command("retry", "--store", "--sender")
def _retry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retry failed messages whose product has not been purchased."""
    return (
        retry_failed_messages(Store(spark, args.store), args.sender)
        .groupBy("outcome")
        .count()
    )


@_register_command("writeback", "--store", "--source")
def _writeback(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge confirmed conversions into the offers and append their purchase events."""
    confirmations = TableFolder(spark, args.source).read(schemas.OFFER_CONVERSIONS)
    offers = conversions.write_back_conversions(Store(spark, args.store), confirmations)
    return offers.groupBy("converted", "newly_converted").count()


@_register_command("attribute", "--store")
def _attribute(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Mark offers as converted where a stored purchase followed within a week."""
    return conversions.attribute(Store(spark, args.store)).selectExpr(
        "count(purchase_event_id) AS newly_converted"
    )


@_register_command("export", "--store", "--reports")
def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the four CSV reports."""
    folder = ReportFolder(spark, args.reports)
    reports.export_reports(Store(spark, args.store), folder, args.settings)
    return reports.summarize_reports(folder)


@_register_command("dashboard", "--store", "--reports", "--model")
def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the dashboard's JSON document."""
    store = Store(spark, args.store)
    folder = ReportFolder(spark, args.reports)
    document, _ = reports.publish_dashboard(
        store, folder, datetime.now(), args.settings, args.model
    )
    return document.select("kpis.*")


@_register_command("cycle", *CAMPAIGN_OPTIONS, "--source", "--at", "--steps")
def _cycle(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Execute the setup, run, writeback and export steps, or a subset of them, in that order."""
    source = TableFolder(spark, args.source)
    return run_cycle(
        Store(spark, args.store),
        source,
        _resolve_run_time(args),
        _build_campaign(spark, args),
        args.steps,
    )


@_register_command("audit", "--store")
def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the stored tables against their constraints and the business rules."""
    return audit(Store(spark, args.store))


@_register_command("summarise", "summary", "--store", "--batches")
def _summarise(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a stored summary with new events."""
    store = Store(spark, args.store)
    return SUMMARIES[args.summary](store, store.events, args.batches).groupBy().count()


@_register_command("archive", "--store", "--archive", "--first-day")
def _archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write stored events from the given date onward to the date-partitioned archive."""
    archive = EventArchive(spark, args.archive)
    archive.write_days(
        Store(spark, args.store).events.filter(
            f"event_ts >= TIMESTAMP_NTZ '{args.first_day}'"
        )
    )
    return archive.read(args.first_day).groupBy("event_date").count()


@_register_command("stream", "stream", "--store", "--source", "--every")
def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job that writes to a dedicated store."""
    (job, build_inputs), store = STREAMS[args.stream], Store(spark, args.store)
    options = {"settings": args.settings} if job is live_offers else {}
    trigger_interval = timedelta(seconds=args.every) if args.every else None
    job.start(
        *build_inputs(_open_stream_source(spark, args.source)),
        store,
        every=trigger_interval,
        **options,
    ).awaitTermination()
    return job.read(store)


@_register_command("query", "query", "--source", "--output")
def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query against a store or table folder without modifying the source."""
    query = resolve_name(f"winback.queries.{args.query}")
    options = (
        {"settings": args.settings}
        if "settings" in inspect.signature(query).parameters
        else {}
    )
    result = query(spark, args.source, **options)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.schema(result.schema).parquet(args.output)


def _open_stream_source(spark: SparkSession, path: str) -> TableFolder:
    source = open_shop(spark, path)
    if not isinstance(source, TableFolder):
        raise ValueError(
            "a lasting stream needs a folder that files are only added to, and a store rewrites its parts"
        )
    return source


def _resolve_run_time(args: argparse.Namespace) -> datetime:
    return args.at or datetime.combine(date.today(), args.settings.daily_run_time)


def _build_campaign(spark: SparkSession, args: argparse.Namespace) -> Campaign:
    return Campaign(
        args.settings, args.model, args.sender, ReportFolder(spark, args.reports)
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="winback", description="Cart-retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and print the first rows of its summary."""
    args = build_parser().parse_args(
        argv, argparse.Namespace(settings=Settings.from_environment())
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("winback").setLevel(logging.INFO)
    args.command(build_session(), args).show(50, truncate=120)
