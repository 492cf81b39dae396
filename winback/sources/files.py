"""Utilities for scratch folders and small metadata files on the cluster's shared file system."""

from __future__ import annotations

from urllib.parse import urlparse
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark import SparkFiles
from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, inside the shared folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting. It uses the working folder that Spark keeps for
    the application and removes when it stops.
    """
    context = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not base_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        base_dir = f"file:{SparkFiles.getRootDirectory()}"
    return (
        f"{base_dir.rstrip('/')}/winback-{context.applicationId}/{prefix}-{uuid4().hex}"
    )


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder that is deleted when the application exits."""
    folder = generate_scratch_path(spark, prefix)
    hadoop_path = _hadoop_path(spark, folder)
    file_system = _file_system(spark, hadoop_path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = _hadoop_path(spark, path)
        self._file_system = _file_system(spark, hadoop_path)
        self.path: str = self._file_system.makeQualified(hadoop_path).toString()

    def resolve(self, name: str) -> str:
        """Return the fully qualified path for ``name``. Already qualified paths are returned unchanged."""
        return name if urlparse(name).scheme else f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._locate(name))

    def subfolders(self, name: str) -> list[str]:
        """List the immediate subfolders of ``name``, or return an empty list if it does not exist."""
        entries = (
            self._file_system.listStatus(self._locate(name))
            if self.exists(name)
            else []
        )
        return sorted(
            f"{name}/{entry.getPath().getName()}"
            for entry in entries
            if entry.isDirectory()
        )

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        parent, slash, _ = name.rpartition("/")
        temp_path = self._locate(f"{parent}{slash}_draft-{uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._file_system.rename(
            temp_path, self._locate(name)
        ):
            raise FileExistsError(self.resolve(name))

    def _locate(self, name: str) -> JavaObject:
        return _hadoop_path(self._spark, self.resolve(name))


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))


def _file_system(spark: SparkSession, path: JavaObject) -> JavaObject:
    return path.getFileSystem(spark._jsc.hadoopConfiguration())
