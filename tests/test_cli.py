"""The command line, end to end on the smallest sample."""

from __future__ import annotations

import pytest

from tests.support import read_csv_records, collect_sorted
from winback import cli
from winback.jobs.dispatch import DISPATCH_LOG
from winback.plans.services import Service
from winback.sources.store import Store

BUSY_GATEWAY = Service(lambda: lambda **message: 1 / 0, tasks=1)


@pytest.fixture
def winback(spark, capsys):
    def run(*words):
        cli.main(list(map(str, words)))
        return capsys.readouterr().out

    return run


def test_a_shops_daily_routine(spark, winback, folders, tmp_path, monkeypatch):
    monkeypatch.setenv("WINBACK_COST_EMAIL", "1000")
    store = ("--store", tmp_path / "store")
    source = ("--source", folders["sample"])
    reports = (
        "--reports",
        tmp_path / "reports",
    )

    assert "loaded" in winback("setup", *store, *source)
    assert "user_events" in winback("import", *store, *source)
    assert "inserted" in winback("merge", "users", *store, *source)
    assert "completed" in winback(
        "run",
        *store,
        *reports,
        "--at",
        "2025-04-01T09:00",
        "--sender",
        f"{__name__}:BUSY_GATEWAY",
    )
    tags = (
        Store(spark, tmp_path / "store")
        .read(DISPATCH_LOG)
        .select("channel_tag")
        .distinct()
    )
    assert collect_sorted(tags) == [
        ("EMAIL-FAILED",),
        ("SMS-FAILED",),
        ("WHATSAPP-FAILED",),
    ]

    version = Store(spark, tmp_path / "store").version
    assert "2025-04-01 09:00:00" in winback(
        "daily",
        *store,
        *reports,
        "--first-day",
        "2025-04-01",
        "--last-day",
        "2025-04-01",
    )
    assert Store(spark, tmp_path / "store").version == version

    assert "resent" in winback("retry", *store)
    assert "WHATSAPP|" in winback("dispatch", *store, "--first-day", "2025-03-01")
    assert "newly_converted" in winback("writeback", *store, *source) + winback(
        "attribute", *store
    )
    assert "kpi,value" in winback("export", *store, *reports)
    kpis = dict(read_csv_records(tmp_path / "reports" / "kpi_summary"))
    assert float(kpis["Notification Cost"]) > 1000 * int(kpis["Emails Sent"]) > 0
    assert "revenue_at_risk" in winback("dashboard", *store, *reports)


def test_housekeeping_commands(winback, folders, tmp_path):
    store = ("--store", tmp_path / "store")
    assert "setup" in winback(
        "cycle",
        *store,
        "--source",
        folders["sample"],
        "--reports",
        tmp_path,
        "--steps",
        "setup",
    )
    findings = winback("audit", *store)
    assert "event_repeated" in findings
    from_query = winback(
        "query", "loading.constraint_violations", "--source", tmp_path / "store"
    )
    assert sorted(from_query.splitlines()) == sorted(findings.splitlines())
    assert "count" in winback("summarise", "pair-activity", *store)
    assert "2025-03-31" in winback(
        "archive",
        *store,
        "--archive",
        tmp_path / "archive",
        "--first-day",
        "2025-03-30",
    )
    assert "opened" in winback("refresh", *store, "--source", folders["sample"])
    (tmp_path / "sent.log").write_text(
        f"[2025-03-01T09:00:00] [SMS] To: nobody\nHello\n{'─' * 60}\n"
    )
    assert "SMS" in winback("import-log", *store, "--source", tmp_path / "sent.log")
    assert "rows_removed" in winback(
        "erase", "--source", tmp_path / "store", "--store", tmp_path / "erased"
    )
    (tmp_path / "sheet.csv").write_text("too,few\n")
    assert "bad_shape" in winback(
        "journeys", *store, "--source", tmp_path / "sheet.csv"
    )


def test_streams_and_queries(spark, winback, folders, tmp_path):
    assert "Low Intent" in winback(
        "stream",
        "live-offers",
        "--store",
        tmp_path / "live",
        "--source",
        folders["sample"],
    )
    assert "Baseline" in winback(
        "query",
        "funnels.funnel_analysis",
        "--source",
        folders["sample"],
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


def test_settings_reach_the_queries(winback, folders, monkeypatch):
    monkeypatch.setenv("WINBACK_COST_SMS", "0.777")
    monkeypatch.setenv("WINBACK_REVENUE_TARGET", "123456")
    assert "0.777|" in winback(
        "query", "offers.channel_costs", "--source", folders["sample"]
    )
    assert "123456.0|" in winback(
        "query", "dashboard.dashboard_kpis", "--source", folders["sample"]
    )


def test_a_missing_option_is_an_error(winback):
    with pytest.raises(SystemExit):
        winback("run")
