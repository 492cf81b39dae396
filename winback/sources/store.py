"""Versioned storage for mutable tables, using plain Parquet folders tracked by numbered manifests.

A job first *stages* its output in new folders with ordinary Spark writes, then *publishes* it in one atomic commit by
adding a small JSON manifest. Readers see the previous snapshot until then, so a job can fail at any point without
leaving tables inconsistent. *Marks* are key-value metadata committed with the data, which a restarted job uses to
skip completed work. Files are never overwritten or deleted.

Large tables are written with Spark's ``partitionBy`` (events and offers by date), so a job reads and replaces only
the affected partitions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    expr,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from winback.plans.execution import small_splits
from winback.sources.files import HadoopFolder, create_temp_folder
from winback.sources.schemas import (
    NOTIFICATION_LOG,
    SENT_OFFERS,
    SHOP_TABLES,
    USER_EVENTS,
    Table,
)
from winback.sources.tables import ParquetShop, TableFolder

_PARTITION_COLUMN = "part"

# Random hexadecimal ids make up much of every table and compress poorly with Spark's default codec.
_CODEC = "zstd"

# Jobs need the row count and maximum id of these tables, so both are collected during the write.
_TABLES_WITH_STATS = (USER_EVENTS, SENT_OFFERS)

MOST_BROADCAST_CHANGES = 250_000

# Shuffle copied rows only if they would produce many small files per partition, or a task has too many rows to sort.
_FILE_COUNT_THRESHOLD = 3
_SMALL_FILE_ROWS = 10_000
_MAX_ROWS_PER_TASK = 3_000_000

# Applies a join hint to a batch of changes: broadcast if the batch is known to be small.
Lookup = Callable[[DataFrame], DataFrame]


class RowStats(NamedTuple):
    """A row count and the id high-water mark, above which new ids can be assigned."""

    rows: int
    highest_id: int


@dataclass(frozen=True)
class StagedWrite:
    """Folders (relative to the store) ready to commit to a table, with their schema and row statistics if known."""

    table: Table
    folders: Sequence[str] = ()
    schema: StructType | None = None
    tally: RowStats | None = None


class Store(ParquetShop):
    """A snapshot of the store at a given version (the latest by default). It advances only on its own commits.

    A store supports one writer at a time. Publishing after another writer has committed raises ``FileExistsError``.
    """

    def __init__(
        self, spark: SparkSession, path: str, version: int | None = None
    ) -> None:
        super().__init__(spark)
        self._files = HadoopFolder(spark, path)
        self.path = self._files.path
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(self._files.read_text(_manifest_path(self.version)))
            if self.version
            else {}
        )
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._holding_back = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the session's checkpoint folder. It is deleted when the application exits."""
        return cls(spark, create_temp_folder(spark, "store"))

    @classmethod
    def working_copy(cls, source: ParquetShop, *extra_tables: Table) -> Store:
        """Create a temporary shallow clone of the source's four shop tables and any ``extra_tables``.

        The clone references the source files without modifying them. Cloning a store includes its notification log.
        """
        tables = [
            *SHOP_TABLES,
            *extra_tables,
            *([NOTIFICATION_LOG] if isinstance(source, Store) else []),
        ]
        store = cls.scratch(source.spark)
        store.publish(
            replace=[StagedWrite(table, source.locations(table)) for table in tables]
        )
        return store

    def folders(self, table: Table) -> list[str]:
        """Return a table's data folders, oldest first."""
        return self._folders.get(table.name, [])

    def locations(self, table: Table) -> list[str]:
        return list(map(self._files.resolve, self.folders(table)))

    def read(self, table: Table) -> DataFrame:
        return self.read_staged(StagedWrite(table, self.folders(table)))

    def read_parts(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions of a table without listing the files of other partitions."""
        folders = [
            folder
            for folder in self.folders(table)
            if _parse_partition_value(folder) in (None, *partitions)
        ]
        return self.read_staged(StagedWrite(table, folders)).filter(
            _partition_expr(table).isin(list(partitions))
        )

    def highest_id(self, table: Table) -> int:
        """Return the id high-water mark. It is computed at most once, then maintained in ``marks``."""
        return self._tally_mark(table, _max_id_key(table))

    def row_count(self, table: Table) -> int:
        """Return the row count of a table with ids. It is maintained in ``marks`` until the table is replaced."""
        return self._tally_mark(table, _row_count_key(table))

    def id_marks(self, *tables: Table) -> dict[str, int]:
        """Return the high-water marks that let another store continue this store's id sequences."""
        return {_max_id_key(table): self.highest_id(table) for table in tables}

    def bucketed(self, table: Table) -> Table:
        """Return the table hash-partitioned by key, with two buckets per core of the cluster that first writes it."""
        num_buckets = self.marks.setdefault(
            f"{table.name}/buckets", 2 * self.spark.sparkContext.defaultParallelism
        )
        return Table(
            table.name,
            table.fields,
            table.key,
            f"pmod(xxhash64({', '.join(table.key)}), {num_buckets})",
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read staged rows as written, including any audit columns outside the table's schema."""
        if staged.folders:
            reader = self.spark.read.schema(staged.schema or staged.table.ddl)
            return reader.parquet(*map(self._files.resolve, staged.folders))
        if staged.schema is None:
            return staged.table.empty(self.spark)
        return self.spark.createDataFrame([], staged.schema).limit(0)

    def stage(
        self, table: Table, df: DataFrame, partition: str | None = None
    ) -> StagedWrite:
        """Write rows without committing them. Undeclared columns are kept but visible only through ``read_staged``.

        If all rows belong to one partition, pass it as ``partition`` to avoid a sort on the partition column.
        """
        df = _cast_to_schema(df, table)
        observation = Observation()
        if table in _TABLES_WITH_STATS:
            df = df.observe(observation, *_row_stats_exprs(table))
        folder = self._new_folder(table)
        partition_col = lit(partition) if partition else _partition_expr(table)
        writer = (
            df.withColumn(_PARTITION_COLUMN, partition_col).write.partitionBy(
                _PARTITION_COLUMN
            )
            if table.divided_by
            else df.write
        )
        writer.parquet(self._files.resolve(folder), compression=_CODEC)
        stats = RowStats(**observation.get) if table in _TABLES_WITH_STATS else None
        return StagedWrite(
            table,
            self._files.subfolders(folder) if table.divided_by else [folder],
            df.schema,
            stats,
        )

    def stage_split(
        self,
        df: DataFrame,
        condition: Column,
        matched_table: Table,
        unmatched_table: Table,
    ) -> tuple[StagedWrite, StagedWrite]:
        """Stage rows that match ``condition`` for one table and the remaining rows for another, in a single pass."""
        df = _cast_to_schema(_cast_to_schema(df, matched_table), unmatched_table)
        folder = self._new_folder(matched_table)
        destination = when(condition, matched_table.name).otherwise(
            unmatched_table.name
        )
        partition_col = when(condition, _partition_expr(matched_table)).otherwise(
            _partition_expr(unmatched_table)
        )
        writer = df.withColumns(
            {"into": destination, _PARTITION_COLUMN: partition_col}
        ).write.partitionBy("into", _PARTITION_COLUMN)
        writer.parquet(self._files.resolve(folder), compression=_CODEC)

        def get_staged_write(table: Table) -> StagedWrite:
            return StagedWrite(
                table, self._files.subfolders(f"{folder}/into={table.name}"), df.schema
            )

        return get_staged_write(matched_table), get_staged_write(unmatched_table)

    def stage_parts(
        self, table: Table, partitions: Collection[str], df: DataFrame
    ) -> StagedWrite:
        """Stage an overwrite of ``partitions`` with ``df`` and return the full table to publish as a replacement.

        Other partitions keep their files. Unpartitioned data, which a working copy may start with, is partitioned too.
        """
        if not partitions:
            return StagedWrite(table, self.folders(table))
        if unpartitioned := [
            folder
            for folder in self.folders(table)
            if _parse_partition_value(folder) is None
        ]:
            unchanged_df = self.read_staged(StagedWrite(table, unpartitioned)).filter(
                ~_partition_expr(table).isin(list(partitions))
            )
            df = df.select(*table.columns).union(
                repartition_for_write(table, unchanged_df)
            )
        unchanged_folders = [
            folder
            for folder in self.folders(table)
            if _parse_partition_value(folder) not in (None, *partitions)
        ]
        return StagedWrite(
            table,
            [*unchanged_folders, *self.stage(table, df.select(*table.columns)).folders],
        )

    def stage_changed(
        self,
        table: Table,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame, Lookup], DataFrame],
    ) -> StagedWrite:
        """Rewrite affected partitions with ``merge_fn(existing, changes, join_hint)`` and return the full table.

        Partitions are rewritten in batches whose changes are small enough to broadcast, so existing rows are not
        shuffled. Only unpartitioned files and partitions over the broadcast limit need a shuffle join and repartition.
        """

        def merge_partitions(partitions: list[str], join_hint: Lookup) -> DataFrame:
            partition_changes = changes.filter(_partition_expr(table).isin(partitions))
            return merge_fn(
                self.read_parts(table, partitions), partition_changes, join_hint
            ).select(*table.columns)

        change_counts, folders = dict(
            changes.groupBy(_partition_expr(table)).count().collect()
        ), self.folders(table)
        is_partitioned = all(map(_parse_partition_value, folders))
        broadcast_counts = {
            partition: count
            for partition, count in change_counts.items()
            if is_partitioned and count <= MOST_BROADCAST_CHANGES
        }
        if shuffle_join_partitions := [
            partition
            for partition in change_counts
            if partition not in broadcast_counts
        ]:
            folders = self.stage_parts(
                table,
                shuffle_join_partitions,
                repartition_for_write(
                    table, merge_partitions(shuffle_join_partitions, lambda df: df)
                ),
            ).folders
        folders = [
            folder
            for folder in folders
            if _parse_partition_value(folder) not in broadcast_counts
        ]
        with small_splits(self.spark):
            for partitions in _batch_partitions(
                broadcast_counts, MOST_BROADCAST_CHANGES
            ):
                folders += self.stage(
                    table, merge_partitions(partitions, broadcast)
                ).folders
        return StagedWrite(table, folders)

    def stage_update(self, table: Table, changes: DataFrame) -> StagedWrite:
        """Update rows with the non-null values in ``changes`` and return the full table to publish as a replacement.

        ``changes`` must have one row per key and include the column the table is partitioned by, with unchanged values.
        """
        join_keys = list(table.key)
        new_values = {
            name: coalesce(f"new.{name}", name)
            for name in changes.columns
            if name not in join_keys
        }

        def apply_updates(
            existing: DataFrame, batch: DataFrame, join_hint: Lookup
        ) -> DataFrame:
            updates = batch.select(*join_keys, struct(*new_values).alias("new"))
            return existing.join(join_hint(updates), join_keys, "left").withColumns(
                new_values
            )

        return self.stage_changed(table, changes, apply_updates)

    def publish(
        self,
        append: Sequence[StagedWrite] = (),
        replace: Iterable[StagedWrite] = (),
        marks: Mapping[str, Any] | None = None,
        afresh: bool = False,
    ) -> None:
        """Atomically commit staged folders and marks. ``afresh`` drops all existing tables and marks first."""
        folders = {} if afresh else dict(self._folders)
        all_marks = {**({} if afresh else self.marks), **(marks or {})}
        for staged in replace:
            folders[staged.table.name] = list(staged.folders)
            all_marks.pop(_row_count_key(staged.table), None)
        for staged in append:
            existing_folders = folders.get(staged.table.name, [])
            folders[staged.table.name] = [*existing_folders, *staged.folders]
            max_id_key = _max_id_key(staged.table)
            row_count_key = _row_count_key(staged.table)
            if staged.tally and not existing_folders:
                all_marks = {max_id_key: 0, row_count_key: 0} | all_marks
            if max_id_key in all_marks:
                stats = self._tally_of(staged)
                all_marks[max_id_key] = max(all_marks[max_id_key], stats.highest_id)
                if row_count_key in all_marks:
                    all_marks[row_count_key] += stats.rows
        if not self._holding_back:
            manifest = json.dumps({"folders": folders, "marks": all_marks})
            self._files.create_text(_manifest_path(self.version + 1), manifest)
            self.version += 1
        self._folders, self.marks = folders, all_marks

    @contextmanager
    def publishing_once(self) -> Iterator[None]:
        """Run the block as one transaction: its jobs see each other's writes, and other readers see all or none."""
        previous_state, self._holding_back = (self._folders, dict(self.marks)), True
        try:
            yield
            self._holding_back = False
            self.publish()
        except BaseException:
            (self._folders, self.marks), self._holding_back = previous_state, False
            raise

    def _tally_mark(self, table: Table, stat_key: str) -> int:
        if stat_key not in self.marks:
            stats = self._tally_of(StagedWrite(table, self.folders(table)))
            self.marks.setdefault(_max_id_key(table), stats.highest_id)
            self.marks[_row_count_key(table)] = stats.rows
        return self.marks[stat_key]

    def _tally_of(self, staged: StagedWrite) -> RowStats:
        return staged.tally or RowStats(
            *self.read_staged(staged).agg(*_row_stats_exprs(staged.table)).first()
        )

    def _new_folder(self, table: Table) -> str:
        return f"{table.name}/{self.version + 1:08d}-{uuid4().hex}"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no file listing is needed."""
        version, stride = 0, 1
        while stride:
            if self._files.exists(_manifest_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


def open_shop(spark: SparkSession, path: str) -> ParquetShop:
    """Open ``path`` as a store if it has a manifest, otherwise as a plain folder of tables."""
    is_store = HadoopFolder(spark, path).exists(_manifest_path(1))
    return Store(spark, path) if is_store else TableFolder(spark, path)


def get_partition_values(table: Table, df: DataFrame) -> list[str]:
    """Collect the distinct partition values in ``df``. The result is small: one value per day or bucket."""
    return [
        partition
        for (partition,) in df.select(_partition_expr(table)).distinct().collect()
    ]


def repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance rows by partition value to write fewer files per partition. Spark still splits large partitions."""
    return (
        df.withColumn(_PARTITION_COLUMN, _partition_expr(table))
        .hint("rebalance", _PARTITION_COLUMN)
        .drop(_PARTITION_COLUMN)
        if table.divided_by
        else df
    )


def repartition_if_fragmented(table: Table, df: DataFrame) -> DataFrame:
    """Apply :func:`repartition_for_write` only if the write would produce many small files or an oversized task.

    The check scans the partitioning column once, but avoids a full shuffle for data roughly ordered by time.
    """
    if not table.divided_by:
        return df
    file_stats = (
        df.select(
            spark_partition_id().alias("task"),
            _partition_expr(table).alias(_PARTITION_COLUMN),
        )
        .groupBy("task", _PARTITION_COLUMN)
        .count()
    )
    has_many_files = F.count("*") > _FILE_COUNT_THRESHOLD * count_distinct(
        _PARTITION_COLUMN
    )
    has_small_files = avg("count") < _SMALL_FILE_ROWS
    has_large_task = F.max("task_rows") > _MAX_ROWS_PER_TASK
    file_stats = file_stats.withColumn(
        "task_rows", F.sum("count").over(Window.partitionBy("task"))
    )
    return (
        repartition_for_write(table, df)
        if file_stats.agg(has_many_files & has_small_files | has_large_task).first()[0]
        else df
    )


def _batch_partitions(sizes: Mapping[str, int], max_batch_size: int) -> list[list[str]]:
    """Group partitions into batches with a total size of at most ``max_batch_size``."""
    batches, remaining_capacity = [], 0
    for partition, size in sorted(sizes.items()):
        if size > remaining_capacity:
            batches.append([])
            remaining_capacity = max_batch_size
        batches[-1].append(partition)
        remaining_capacity -= size
    return batches


def _partition_expr(table: Table) -> Column:
    return coalesce(expr(table.divided_by or "NULL").cast("string"), lit("other"))


def _parse_partition_value(folder: str) -> str | None:
    name, _, value = folder.rpartition("/")[2].partition("=")
    return value if name == _PARTITION_COLUMN else None


def _row_stats_exprs(table: Table) -> list[Column]:
    return [
        F.count("*").alias("rows"),
        greatest(F.max(*table.key), lit(0)).alias("highest_id"),
    ]


def _max_id_key(table: Table) -> str:
    return f"{table.name}/highest_id"


def _row_count_key(table: Table) -> str:
    return f"{table.name}/rows"


def _manifest_path(version: int) -> str:
    return f"versions/{version:08d}.json"


def _cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    types = dict(df.dtypes)
    casts = {
        f.name: col(f.name).cast(f.type)
        for f in table.fields
        if types.get(f.name) != f.type
    }
    return df.withColumns(casts) if casts else df
