"""Small-file I/O and folder listings on any Hadoop-compatible file system (HDFS, object store, local)."""

import json
import uuid
from collections.abc import Iterable
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._root).toString()

    def _child(self, name: str) -> Any:
        return self._hadoop_path(self._root, name)

    def subfolder(self, name: str) -> "Folder":
        """Return the subfolder with the given name."""
        return Folder(self._spark, f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._fs.isDirectory(self._root) and self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> bool:
        """Serialize ``content`` as JSON and write it with :meth:`create_file`."""
        return self.create_file(name, json.dumps(content, indent=1).encode())

    def create_file(self, name: str, content: bytes) -> bool:
        """Create a file atomically. Return ``False`` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        created = not self._fs.exists(target_path) and self._fs.rename(
            temp_path, target_path
        )
        if not created:
            self._fs.delete(temp_path, False)
        return created


class UniqueFolder(Folder):
    """A folder with a randomly generated name. It is the only kind of folder that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Recursively delete the folder."""
        self._fs.delete(self._root, True)


def count_parquet_rows(spark: SparkSession, files: Iterable[str]) -> int:
    """Sum the footer row counts of a small number of Parquet files, given as URIs from ``inputFiles``."""
    path_cls, input_file_cls, options_cls, reader_cls = (
        getattr(spark._jvm, f"org.apache.{name}")
        for name in (
            "hadoop.fs.Path",
            "parquet.hadoop.util.HadoopInputFile",
            "parquet.HadoopReadOptions",
            "parquet.hadoop.ParquetFileReader",
        )
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    row_count = 0
    read_options = options_cls.builder(hadoop_conf).build()
    for file in files:
        with closing(
            reader_cls(
                input_file_cls.fromPath(path_cls(unquote(file)), hadoop_conf),
                read_options,
            )
        ) as reader:
            row_count += reader.getRecordCount()
    return row_count
