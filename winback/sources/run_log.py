"""Log job starts, completions and failures as one small JSON file per entry."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from winback.sources.files import HadoopFolder
from winback.sources.schemas import TIMESTAMP_TYPE, Table
from winback.sources.store import Store

STARTED = "started"
COMPLETED = "completed"
FAILED = "failed"

RUN_LOG = Table.of(
    "run_log",
    logged_at=TIMESTAMP_TYPE,
    job="string",
    run_at=TIMESTAMP_TYPE,
    status="string",
    elapsed_seconds="double",
    counts="map<string,bigint>",
    error="string",
)

_logger = logging.getLogger(__name__)


class RunLog:
    """A store's run log. It is written independently of store commits, so failed jobs are still recorded."""

    def __init__(self, store: Store) -> None:
        self._spark = store.spark
        self._files = HadoopFolder(store.spark, store.path)

    @contextmanager
    def attempt(self, job: str, run_at: datetime) -> Iterator[dict[str, int]]:
        """Log a job's start, then either its failure or its completion with the counts added to the yielded dict."""
        counts: dict[str, int] = {}
        start_time = time.monotonic()
        self._add(job, run_at, STARTED)
        try:
            yield counts
        except Exception as error:
            self._add(
                job,
                run_at,
                FAILED,
                elapsed_seconds=time.monotonic() - start_time,
                error=str(error),
            )
            raise
        self._add(
            job,
            run_at,
            COMPLETED,
            elapsed_seconds=time.monotonic() - start_time,
            counts=counts,
        )

    def read(self) -> DataFrame:
        if not self._files.exists(RUN_LOG.name):
            return RUN_LOG.empty(self._spark)
        return self._spark.read.schema(RUN_LOG.ddl).json(
            f"{self._files.path}/{RUN_LOG.name}"
        )

    def _add(self, job: str, run_at: datetime, status: str, **details: object) -> None:
        now = datetime.now()
        entry = {
            "logged_at": now.isoformat(),
            "job": job,
            "run_at": run_at.isoformat(),
            "status": status,
            **details,
        }
        _logger.info("%s for %s %s %s", job, run_at, status, details or "")
        self._files.create_text(
            f"{RUN_LOG.name}/{now:%Y%m%d-%H%M%S}-{uuid4().hex}.json", json.dumps(entry)
        )
