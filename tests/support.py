"""Builders for small tables, and comparisons of results. All people, contacts and products in the tests are made up."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from winback.domain import CART, CHECKOUT, PURCHASE, VIEW
from winback.plans import graphs, skew
from winback.sources import schemas
from winback.sources.schemas import Table
from winback.sources.store import Store

ALL_TABLES = [value for value in vars(schemas).values() if isinstance(value, Table)]
NOON = datetime(2025, 3, 20, 12)
TICK = timedelta(microseconds=1)

# Makes Spark treat small joins as it treats large ones.
LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    schemas.TIMESTAMP_TYPE: pa.timestamp("us"),
    schemas.PRICE_TYPE: pa.decimal128(10, 2),
}
_ids = count(1000)


def user(user_id: str = "u1", **changes: object) -> dict:
    return {
        "user_id": user_id,
        "name": f"Name {user_id}",
        "email": f"{user_id}@shop.test",
        "phone": "n/a",
        **changes,
    }


def product(
    product_id: str = "p1", cost: str = "50", price: str = "100", **changes: object
) -> dict:
    prices = {"cost_price": Decimal(cost), "selling_price": Decimal(price)}
    return {
        "product_id": product_id,
        "name": f"Item {product_id}",
        **prices,
        "category": "Tools",
        **changes,
    }


def make_event(
    event_type: str,
    at: datetime = NOON,
    user_id: str = "u1",
    product_id: str = "p1",
    **changes: object,
) -> dict:
    return {
        "event_id": next(_ids),
        "user_id": user_id,
        "session_id": "s1",
        "product_id": product_id,
        "event_type": event_type,
        "event_ts": at,
        "product_price": Decimal(100),
        "product_category": "Tools",
        **changes,
    }


def make_funnel_events(
    user_id: str,
    views: int = 0,
    carts: int = 0,
    checkouts: int = 0,
    purchases: int = 0,
    **changes,
) -> list[dict]:
    """That many events of each funnel stage for one user."""
    kinds = (
        [VIEW] * views
        + [CART] * carts
        + [CHECKOUT] * checkouts
        + [PURCHASE] * purchases
    )
    return [make_event(kind, user_id=user_id, **changes) for kind in kinds]


def offer(
    offer_id: int,
    at: datetime = NOON,
    user_id: str = "u1",
    product_id: str = "p1",
    **changes: object,
) -> dict:
    return {
        "offer_id": offer_id,
        "user_id": user_id,
        "product_id": product_id,
        "discount_applied": 10.0,
        "message_type": "discount",
        "channel": "email",
        "message_text": f"Message {offer_id}",
        "sent_at": at,
        "converted": False,
        "conversion_timestamp": None,
        **changes,
    }


def make_log_entry(
    tag: str,
    at: datetime = NOON,
    to: str = "u1@shop.test",
    text: str = "Message 1",
    error: str = "",
) -> dict:
    """An entry of the notification log, which failed if it has an error."""
    failure = (
        {"channel_tag": f"{tag}-FAILED", "message": f"{text}\nERROR: {error}"}
        if error
        else {}
    )
    return {
        "logged_at": at,
        "channel_tag": tag,
        "recipient": to,
        "message": text,
        **failure,
    }


def make_feed_row(row_id: int, row: Mapping[str, object], **changes: object) -> dict:
    """A typed row as the text of a raw delivery."""
    text = {
        name: value.isoformat() if isinstance(value, datetime) else str(value)
        for name, value in row.items()
    }
    return {"row_id": row_id, **text, **changes}


def add_parquet_file(folder: Path | str, table: Table, rows: Sequence[Mapping]) -> None:
    """Add one Parquet file to a table's folder."""
    location = Path(folder) / f"{table.name}.parquet"
    location.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), location / f"{uuid4().hex}.parquet"
    )


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    assert set(tables) <= {table.name for table in ALL_TABLES}
    for table in ALL_TABLES:
        add_parquet_file(folder, table, tables.get(table.name, []))
    return str(folder)


def run_sql(folder: Path | str, statement: str) -> tuple[list[str], list[tuple]]:
    """The columns and rows of a DuckDB statement over a folder of tables."""
    with duckdb.connect() as connection:
        for location in Path(folder).glob("*.parquet"):
            files = location / "*.parquet" if location.is_dir() else location
            connection.execute(
                f"CREATE VIEW {location.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def sql_rows(folder: Path | str, statement: str) -> list[tuple]:
    return run_sql(folder, statement)[1]


def collect_sorted(frame: DataFrame, *columns: str) -> list[tuple]:
    """A result as sorted tuples."""
    return _sort_rows((frame.select(*columns) if columns else frame).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Equal in any order; doubles may differ by what the order of addition explains."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(frame: DataFrame, folder: Path | str, statement: str) -> None:
    columns, rows = run_sql(folder, statement)
    assert frame.columns == columns, f"{frame.columns} != {columns}"
    assert_same_rows(frame.collect(), rows)


def read_csv_records(folder: Path | str) -> list[list[str]]:
    """The header and then all records of a report, as Python's CSV reader finds them."""
    parts = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return parts[0][:1] + [record for part in parts for record in part[1:]]


def get_executed_plan(frame: DataFrame) -> str:
    """Run a frame and return its physical plan as adaptive execution left it."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Fills a list with the final physical plans of all that the block runs, written tables included."""

    def executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        status = spark._jsparkSession.sharedState().statusStore()
        latest = status.executionsList(max(0, status.executionsCount() - 50), 50)
        return [latest.apply(number) for number in range(latest.size())]

    earlier = max((run.executionId() for run in executions()), default=-1)
    plans = []
    with session_settings(
        spark,
        {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        yield plans
    recent = (
        run.physicalPlanDescription()
        for run in executions()
        if run.executionId() > earlier
    )
    plans += [plan.partition("== Initial Plan ==")[0] for plan in recent]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def treating_small_keys_as_hot(spark: SparkSession) -> Iterator[None]:
    """Make small tables take the plans meant for huge ones: large keys are sliced, and no graph is broadcast."""
    with (
        patch.multiple(skew, SMALLEST_HOT_KEY=1, SAMPLED_SHARE=1.0),
        patch.object(graphs, "MOST_BROADCAST_EDGES", 0),
        session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
        ),
    ):
        yield


class SimulatedCrash(Exception):
    """Stands for a job being killed."""


@contextmanager
def stopping_at_publish(number: int = 1, after: bool = False) -> Iterator[None]:
    """Stop whatever runs in the block just before (or after) it publishes to a store for the ``number``-th time."""
    publish, calls = Store.publish, count(1)

    def publish_or_stop(store: Store, *args: object, **kwargs: object) -> None:
        stops = next(calls) == number
        if after or not stops:
            publish(store, *args, **kwargs)
        if stops:
            raise SimulatedCrash("killed")

    with patch.object(Store, "publish", publish_or_stop), pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="killed"
    ):
        yield


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def order(row: tuple) -> list:
        exact = [value for value in row if not isinstance(value, float)]
        inexact = [float(f"{value:.7g}") for value in row if isinstance(value, float)]
        return [
            (type(value).__name__, 0 if value is None else value)
            for value in exact + inexact
        ]

    return sorted(map(tuple, rows), key=order)


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
