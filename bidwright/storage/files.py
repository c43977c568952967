"""File operations for table storage on any Hadoop-compatible file system."""

import re
from contextlib import closing
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([][*?{}\\])", r"\\\1", path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the entries in `folder` that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_parquet_columns(spark: SparkSession, pattern: str) -> set[str] | None:
    """Return the data and partition column names of the first Parquet file at or under `pattern`, or None."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    for status in fs.globStatus(hadoop_path) or []:
        path = status.getPath().toString()
        if status.isDirectory():
            if nested_columns := read_parquet_columns(spark, f"{literal(path)}/[!._]*"):
                return nested_columns
            continue
        parquet = getattr(spark._jvm, "org.apache.parquet.hadoop")
        input_file = parquet.util.HadoopInputFile.fromStatus(
            status, spark._jsc.hadoopConfiguration()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            columns = {
                field.getName()
                for field in reader.getFileMetaData().getSchema().getFields().toArray()
            }
        return columns | set(re.findall(r"/([^/=]+)=", path))
    return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if `target` already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"cannot commit {target}; is a second job writing there?")


class ManagedFolders:
    """Creates and tracks directories. This library can only delete tracked directories."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def temporary(self, parent: str, prefix: str = "bidwright") -> str:
        """Create a temporary directory in `parent` that is deleted on application exit at the latest."""
        path = f"{parent}/{prefix}-{uuid4().hex}"
        fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        self._made.add(path)
        return path

    def commit(self, staging_path: str, path: str) -> None:
        """Atomically rename a fully written staging directory to `path`."""
        rename(self._spark, staging_path, path)
        self._made.add(path)

    def discard(self, path: str) -> bool:
        """Delete `path` if this instance created it, and return whether it was deleted. Earlier runs are unaffected."""
        if path not in self._made:
            return False
        self._made.remove(path)
        fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
        return True

    def discard_all(self) -> None:
        """Delete every directory that this instance created."""
        for path in list(self._made):
            self.discard(path)


def make_staging_path(folder: str) -> str:
    """Return a unique staging path in `folder` that is hidden from Spark readers."""
    return f"{folder}/_draft-{uuid4().hex}"


def write_text_atomically(
    spark: SparkSession, folder: str, file_name: str, text: str
) -> None:
    """Atomically write a small text file in `folder`, unless it already exists."""
    if not exists(spark, f"{folder}/{file_name}"):
        staging_path = make_staging_path(folder)
        write_text(spark, staging_path, text)
        rename(spark, staging_path, f"{folder}/{file_name}")
