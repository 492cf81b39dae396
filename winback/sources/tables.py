"""Read the shop's tables with their declared schemas."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from winback.sources.files import HadoopFolder, create_temp_folder
from winback.sources.schemas import PRODUCTS, SENT_OFFERS, USER_EVENTS, USERS, Table


class Shop(ABC):
    """A data source for the shop's tables, such as a folder, the store or a database."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read a table with exactly its declared columns and types."""

    @property
    def users(self) -> DataFrame:
        return self.read(USERS)

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @property
    def events(self) -> DataFrame:
        return self.read(USER_EVENTS)

    @property
    def offers(self) -> DataFrame:
        return self.read(SENT_OFFERS)


class ParquetShop(Shop):
    """A shop data source backed by Parquet files, which can be shared and streamed."""

    @abstractmethod
    def locations(self, table: Table) -> list[str]:
        """Return the fully qualified paths of a table's files or folders."""

    def stream(self, table: Table, files_per_batch: int = 10_000) -> DataFrame:
        """Stream the files in a table's current locations, including files added to those locations later."""
        locations = self.locations(table) or [
            HadoopFolder(self.spark, create_temp_folder(self.spark, "empty")).path
        ]
        roots, paths = zip(
            *(
                re.fullmatch(r"(\w+:(?://[^/]*)?)/(.*)", location).groups()
                for location in locations
            )
        )
        if len(set(roots)) > 1:
            raise ValueError(
                f"{table.name} lies on several file systems and cannot be read as one stream"
            )
        reader = self.spark.readStream.schema(table.ddl).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # A file stream accepts only one folder or glob, so combine the locations into a brace glob.
        return reader.parquet(f"{roots[0]}/{{{','.join(paths)}}}")


class TableFolder(ParquetShop):
    """A folder with one ``<table>.parquet`` file or folder per table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark)
        self.path = str(path).rstrip("/")

    def locations(self, table: Table) -> list[str]:
        return [HadoopFolder(self.spark, self.path).resolve(f"{table.name}.parquet")]

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.path}/{table.name}.parquet"
        )
