"""Helpers for folders and small marker files on any file system Spark is configured for."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class StoragePath:
    """A path on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._path).getModificationTime()

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified URI, with special characters percent-encoded."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths under this folder, or an empty list if it does not exist."""
        matches = self._file_system.globStatus(self._path.suffix(f"/{pattern}")) or []
        return [match.getPath().toString() for match in matches]

    def make_folder(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self._file_system.create(self._path, True)) as stream:
            stream.write(bytearray(text.encode()))

    def read_json(self) -> Any:
        """Return the parsed JSON, or None if the file is missing or was only partially written."""
        try:
            return json.loads(self.read_text()) if self.exists() else None
        except json.JSONDecodeError:
            return None

    def write_json(self, value: Any) -> None:
        self.write_text(json.dumps(value))


class TemporaryFolder(StoragePath):
    """A new folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/wattledger-{uuid.uuid4().hex}")
        if self.exists():
            raise FileExistsError(self.location)
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def count_files(source_df: DataFrame) -> int:
    """Count a DataFrame's input files, including empty ones, without fetching their names."""
    return len(source_df._jdf.inputFiles())


def with_missing_files(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Add a row of nulls for each input file of ``source_df`` with no ``file_name`` in ``df``.

    Spark's readers silently skip empty files.
    """
    paths = [re.sub(r"^(\w+):///", r"\1:/", path) for path in source_df.inputFiles()]
    files_df = source_df.sparkSession.createDataFrame(
        pa.table({"file_name": pa.array(paths, "string")})
    )
    return files_df.join(df, "file_name", "full")


def read_partitions(
    spark: SparkSession,
    table_path: str,
    partition_paths: Sequence[str],
    schema: StructType | str,
) -> DataFrame:
    """Read the given partitions of a Parquet table. Return an empty DataFrame if there are none."""
    if not partition_paths:
        # limit(0) lets the optimizer prune unions and joins involving this DataFrame.
        return spark.createDataFrame([], schema).limit(0)
    return (
        spark.read.schema(schema)
        .option("basePath", table_path)
        .parquet(*partition_paths)
    )
