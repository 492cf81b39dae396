from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_shop import generate_edge_case_tables
from tests.support import write_tables
from winback.session import build_session
from winback.sources.store import Store
from winback.sources.tables import TableFolder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # For thousands of tiny queries, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(
    sample_data: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Map dataset names to directories: the smallest and largest samples, an edge-case dataset and an empty one."""
    return {
        "sample": str(sample_data / "sf0.001"),
        "large": str(sample_data / "sf0.1"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def make_shop(spark: SparkSession, tmp_path: Path) -> Callable[..., TableFolder]:
    """Return a factory that builds a ``TableFolder`` from lists of rows; omitted tables are empty."""
    counter = count()
    return lambda **tables: TableFolder(
        spark, write_tables(tmp_path / f"shop-{next(counter)}", **tables)
    )


@pytest.fixture
def make_store(make_shop: Callable[..., TableFolder]) -> Callable[..., Store]:
    """Return a factory like ``make_shop`` that builds a ``Store`` seeded with the given rows."""
    return lambda **tables: Store.working_copy(make_shop(**tables))
