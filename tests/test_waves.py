"""Tests for adaptive sizing of the batches (waves) sent to an external service."""

from __future__ import annotations

from itertools import count
from unittest.mock import Mock, patch

from pyspark.sql.functions import collect_list

from winback.plans import services
from winback.plans.services import Service, waves


def wave_sizes_in_thousands(spark, num_rows, service, seconds_per_wave):
    with patch.object(
        services, "time", Mock(monotonic=count(step=seconds_per_wave).__next__)
    ):
        ids_by_batch = [
            batch.agg(collect_list("id")).first()[0]
            for batch in waves(spark.range(num_rows), service, ["id"])
        ]
    assert sorted(sum(ids_by_batch, [])) == list(range(num_rows))
    return [round(len(ids) / 1000) for ids in ids_by_batch]


def test_batch_size_grows_for_fast_service(spark):
    assert wave_sizes_in_thousands(
        spark, 24_000, Service(print, tasks=1), seconds_per_wave=1
    ) == [1, 4, 16, 3]


def test_batch_size_stays_small_for_slow_service(spark):
    assert (
        wave_sizes_in_thousands(
            spark, 4000, Service(print, tasks=1), seconds_per_wave=120
        )
        == [1] * 4
    )
