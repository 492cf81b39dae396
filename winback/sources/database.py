"""Readers for the shop's transactional database, over JDBC or from a dump that retains its storage types.

SQLite stores timestamps as ISO strings, prices as doubles and booleans as 0 or 1; PostgreSQL has native types. Both
name the event time column ``timestamp``. Tables are always converted to the store's column names and types.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from winback.sources.schemas import PRICE_TYPE, TIMESTAMP_TYPE, Table
from winback.sources.tables import Shop

DATABASE_COLUMN_NAMES = {"event_ts": "timestamp"}
DATABASE_TYPES = {TIMESTAMP_TYPE: "string", PRICE_TYPE: "double", "boolean": "int"}


def to_database_schema(table: Table) -> Table:
    """Return the table schema with the database's column names and storage types."""
    columns = {
        DATABASE_COLUMN_NAMES.get(f.name, f.name): DATABASE_TYPES.get(f.type, f.type)
        for f in table.fields
    }
    return Table.of(table.name, table.key, **columns)


def from_database_rows(df: DataFrame, table: Table) -> DataFrame:
    """Rename and cast database columns to match the store's schema."""
    return df.select(
        [
            col(DATABASE_COLUMN_NAMES.get(f.name, f.name)).cast(f.type).alias(f.name)
            for f in table.fields
        ]
    )


class DatabaseDump(Shop):
    """A directory with one ``<table>.parquet`` per table, using the database's storage schema."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark)
        self.path = str(path).rstrip("/")

    def read(self, table: Table) -> DataFrame:
        reader = self.spark.read.schema(to_database_schema(table).ddl)
        return from_database_rows(
            reader.parquet(f"{self.path}/{table.name}.parquet"), table
        )


class Database(Shop):
    """A live database whose tables are read over parallel JDBC connections, partitioned by primary key range.

    ``properties`` are JDBC connection properties, such as the user. The JDBC driver must be on Spark's classpath.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 32,
    ) -> None:
        super().__init__(spark)
        self.url = url
        self.properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **(properties or {}),
        }
        self.connections = connections

    @classmethod
    def from_environment(
        cls, spark: SparkSession, url: str, environ: Mapping[str, str] = os.environ
    ) -> Database:
        """Read credentials from ``WINBACK_DB_USER`` and ``WINBACK_DB_PASSWORD`` to keep them off the command line."""
        env_vars = {"user": "WINBACK_DB_USER", "password": "WINBACK_DB_PASSWORD"}
        return cls(
            spark,
            url,
            {
                name: environ[env_var]
                for name, env_var in env_vars.items()
                if env_var in environ
            },
        )

    def read(self, table: Table) -> DataFrame:
        key_field = table.fields[0]
        split_points = (
            self._serial_cuts(table)
            if key_field.type == "bigint"
            else self._uuid_cuts()
        )
        predicates = build_partition_predicates(key_field.name, split_points)
        df = self.spark.read.jdbc(
            self.url, table.name, predicates=predicates, properties=self.properties
        )
        return from_database_rows(df, table)

    def _serial_cuts(self, table: Table) -> list[int]:
        (key,) = table.key
        bounds_query = f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table.name}) bounds"
        min_key, max_key = self.spark.read.jdbc(
            self.url, bounds_query, properties=self.properties
        ).first()
        if min_key is None:
            return []
        span = int(max_key) - int(min_key) + 1
        return [
            int(min_key) + span * partition // self.connections
            for partition in range(1, self.connections)
        ]

    def _uuid_cuts(self) -> list[str]:
        return [
            f"{0x10000 * partition // self.connections:04x}"
            for partition in range(1, self.connections)
        ]


def build_partition_predicates(
    key: str, split_points: list[int] | list[str]
) -> list[str]:
    """Build SQL range predicates from ascending split points, so that each key value matches exactly one."""
    bounds = [None, *dict.fromkeys(split_points), None]
    predicates = []
    for lower, upper in zip(bounds, bounds[1:]):
        conditions = [
            f"{key} {op} {bound!r}"
            for op, bound in ((">=", lower), ("<", upper))
            if bound is not None
        ]
        predicates.append(" AND ".join(conditions) or "1 = 1")
    return predicates
