"""Tests for the store, event archive, CSV reports and database readers."""

from __future__ import annotations

import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import duckdb
import pytest
from pyspark import SparkFiles

from tests.awkward_shop import NAMES, CSV_EDGE_CASES
from tests.support import (
    NOON,
    read_csv_records,
    make_event,
    executed_plans,
    get_executed_plan,
    offer,
    collect_sorted,
    user,
)
from winback.domain import CART, VIEW
from winback.sources.csv_reports import KPI_SUMMARY, ReportFolder
from winback.sources.database import (
    Database,
    DatabaseDump,
    build_partition_predicates,
    to_database_schema,
)
from winback.sources.event_archive import EventArchive
from winback.sources.files import generate_scratch_path
from winback.sources.schemas import SENT_OFFERS, USER_EVENTS, USERS
from winback.sources.store import Store


def test_staged_rows_are_invisible_until_published(spark, make_shop, make_store):
    store = make_store(users=[user("old")])
    staged = store.stage(USERS, make_shop(users=[user("new")]).users)
    reader = Store(spark, store.path)
    store.publish(append=[staged], marks={"done": 1})

    assert collect_sorted(reader.users, "user_id") == [("old",)]
    reopened = Store(spark, store.path)
    assert (collect_sorted(reopened.users, "user_id"), reopened.marks) == (
        [("new",), ("old",)],
        {"done": 1},
    )


def test_store_opens_latest_version_by_default(spark, tmp_path):
    store = Store(spark, tmp_path)
    for version in range(1, 20):
        store.publish(marks={"version": version})
        assert Store(spark, tmp_path).marks == {"version": version}
    assert Store(spark, tmp_path, 7).marks == {"version": 7}


def test_copied_store_does_not_reference_original_files(spark, make_shop, tmp_path):
    store = Store(spark, tmp_path / "original")
    store.publish(append=[store.stage(USERS, make_shop(users=[user()]).users)])
    users = Store(
        spark, shutil.copytree(tmp_path / "original", tmp_path / "a copy")
    ).users
    assert users.count() == 1 and not any(
        "original" in file for file in users.inputFiles()
    )


def test_concurrent_writer_cannot_overwrite_published_version(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.publish(marks={"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.publish(marks={"by": "second"})
    assert Store(spark, tmp_path).marks == {"by": "first"}


def test_update_rewrites_only_affected_date_partitions(spark, make_store):
    store = make_store(
        sent_offers=[offer(i, NOON + timedelta(days=i // 2)) for i in range(1, 5)]
    )

    def convert_and_list_partitions(offer_id):
        changes = store.offers.filter(f"offer_id = {offer_id}").selectExpr(
            "offer_id", "sent_at", "true AS converted"
        )
        store.publish(replace=[store.stage_update(SENT_OFFERS, changes)])
        return set(store.folders(SENT_OFFERS))

    partitions = convert_and_list_partitions(1)
    (rewritten,) = partitions - convert_and_list_partitions(3)
    assert len(partitions) == 3 and rewritten.endswith("2025-03-21")
    assert collect_sorted(store.offers, "offer_id", "converted") == [
        (1, True),
        (2, False),
        (3, True),
        (4, False),
    ]


def test_highest_id_is_read_from_metadata(spark, make_shop, make_store):
    store = make_store(sent_offers=[offer(7)])
    assert store.highest_id(SENT_OFFERS) == 7
    store.publish(
        append=[store.stage(SENT_OFFERS, make_shop(sent_offers=[offer(9)]).offers)]
    )
    with executed_plans(spark) as plans:
        assert Store(spark, store.path).highest_id(SENT_OFFERS) == 9
    assert plans == []


def test_local_scratch_path_falls_back_to_spark_files_root(spark):
    no_checkpoint_dir = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    local_session = Mock(**no_checkpoint_dir, **{"sparkContext.master": "local[2]"})
    assert generate_scratch_path(local_session, "links").startswith(
        f"file:{SparkFiles.getRootDirectory()}/"
    )
    local_session.sparkContext.setCheckpointDir.assert_not_called()


def test_scratch_path_uses_shared_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": "hdfs://nodes/shared/",
            "sparkContext.applicationId": "app-1",
        }
    )
    assert generate_scratch_path(cluster_session, "links").startswith(
        "hdfs://nodes/shared/winback-app-1/links-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_scratch_path_requires_checkpoint_dir(master):
    no_checkpoint_dir = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        generate_scratch_path(
            Mock(**no_checkpoint_dir, **{"sparkContext.master": master}), "links"
        )


def test_archive_overwrites_individual_partitions_and_prunes_reads(
    spark, make_shop, tmp_path
):
    archive = EventArchive(spark, tmp_path / "archive")
    day = NOON.date()
    next_noon = NOON + timedelta(days=1)
    archive.write_days(
        make_shop(
            user_events=[
                make_event(VIEW),
                make_event(CART),
                make_event(CART, user_id="u2"),
                make_event(VIEW, next_noon),
            ]
        ).events
    )
    archive.write_days(
        make_shop(user_events=[make_event(CART, next_noon, "u3")]).events
    )
    assert collect_sorted(
        archive.read(first_day=next_noon.date()), "user_id", "event_date"
    ) == [("u3", date(2025, 3, 21))]

    # Corrupt the other partition's files to verify that a pruned read never opens them.
    for file in Path(archive.path).glob("event_date=2025-03-21/*.parquet"):
        file.write_bytes(b"damaged")
    filtered_events = archive.read(day, day, [CART], "u1")
    assert collect_sorted(filtered_events, "user_id", "event_type") == [("u1", CART)]
    assert "EqualTo(event_type,add_to_cart)" in get_executed_plan(filtered_events)


def test_csv_report_round_trips_edge_case_strings(spark, tmp_path):
    folder = ReportFolder(spark, tmp_path)
    rows = [(text, text[::-1]) for text in [*NAMES, *CSV_EDGE_CASES, '"', "kpi"]]
    folder.write(
        KPI_SUMMARY, spark.createDataFrame([("stale", "row")], KPI_SUMMARY.ddl)
    )
    folder.write(KPI_SUMMARY, spark.createDataFrame(rows, KPI_SUMMARY.ddl))
    assert collect_sorted(folder.read(KPI_SUMMARY)) == sorted(rows)
    assert sorted(
        map(tuple, read_csv_records(folder.location(KPI_SUMMARY))[1:])
    ) == sorted(rows)


def test_database_dump_is_cast_to_table_schema(spark, tmp_path):
    raw_rows = {
        USER_EVENTS: (
            1,
            "u",
            "",
            "p",
            VIEW,
            "2025-03-09T02:30:00.000001",
            99999999.99,
            "",
        ),
        SENT_OFFERS: (
            1,
            "u",
            "p",
            7.5,
            "nudge",
            "sms",
            None,
            "2025-03-20T12:00:00",
            1,
            None,
        ),
    }
    for table, row in raw_rows.items():
        spark.createDataFrame([row], to_database_schema(table).ddl).write.parquet(
            f"{tmp_path}/{table.name}.parquet"
        )
    dump = DatabaseDump(spark, tmp_path)
    assert collect_sorted(dump.events) == [
        (
            1,
            "u",
            "",
            "p",
            VIEW,
            datetime(2025, 3, 9, 2, 30, 0, 1),
            Decimal("99999999.99"),
            "",
        )
    ]
    assert collect_sorted(dump.offers) == [
        (1, "u", "p", 7.5, "nudge", "sms", None, NOON, True, None)
    ]
    assert dump.events.dtypes == USER_EVENTS.empty(spark).dtypes


@pytest.mark.parametrize(
    ("cuts", "values"),
    [
        ([], [1]),
        ([0, 0, 10], [-5, 0, 9, 10, 11]),
        (["4000", "8000"], ["", "4000", "7fff-a", "Guest", "zz"]),
    ],
)
def test_each_key_matches_exactly_one_partition_predicate(cuts, values):
    match_count_sql = " + ".join(
        f"({predicate})::INT" for predicate in build_partition_predicates("id", cuts)
    )
    assert duckdb.execute(
        f"SELECT {match_count_sql} FROM (SELECT unnest(?) AS id)", [values]
    ).fetchall() == [(1,)] * len(values)


def test_jdbc_read_is_partitioned_across_connections(spark):
    session = Mock()
    session.read.jdbc.side_effect = [
        spark.createDataFrame([(1, 100)]),
        to_database_schema(USER_EVENTS).empty(spark),
    ]
    events = Database(session, "jdbc:made-up:shop", connections=4).events
    assert events.dtypes == USER_EVENTS.empty(spark).dtypes
    assert session.read.jdbc.call_args.kwargs[
        "predicates"
    ] == build_partition_predicates("event_id", [26, 51, 76])


def test_database_credentials_load_from_environment(spark):
    session = Mock(**{"read.jdbc.return_value": USERS.empty(spark)})
    # Dummy credentials.
    Database.from_environment(
        session, "jdbc:made-up:shop", {"WINBACK_DB_USER": "reader"}
    ).read(USERS)
    jdbc_kwargs = session.read.jdbc.call_args.kwargs
    assert (
        jdbc_kwargs["properties"]["user"] == "reader"
        and "password" not in jdbc_kwargs["properties"]
    )
    assert jdbc_kwargs["predicates"][:2] == [
        "user_id < '0800'",
        "user_id >= '0800' AND user_id < '1000'",
    ]
