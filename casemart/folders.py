"""File and directory helpers for any Hadoop-compatible file system."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# Spark creates this file in the output directory when a write completes.
SUCCESS_MARKER = "_SUCCESS"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, for libraries unaware of Spark's default file system."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains Spark's success marker."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file, failing if it exists. It is empty, so readers see no partial write."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.create(hadoop_path, False).close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it doesn't exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def get_file_size(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def get_parquet_file_sizes(spark: SparkSession, directory: str) -> dict[str, int]:
    """List Parquet files recursively and return their sizes in bytes, keyed by relative path."""
    file_system, hadoop_path = _resolve_path(spark, directory)
    root = file_system.makeQualified(hadoop_path).toString()
    file_iterator = file_system.listFiles(hadoop_path, True)
    sizes = {}
    while file_iterator.hasNext():
        status = file_iterator.next()
        relative_path = status.getPath().toString().removeprefix(root)
        if relative_path.endswith(".parquet") and "/_" not in relative_path:
            sizes[relative_path[1:]] = status.getLen()
    return sizes


class TemporaryFolder:
    """A uniquely named temporary directory, deleted on application exit or by :meth:`remove`."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/casemart-{uuid4().hex}"
        self._file_system, self._target = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._target)
        self._file_system.deleteOnExit(self._target)

    def remove(self) -> None:
        self._file_system.delete(self._target, True)
        self._file_system.cancelDeleteOnExit(self._target)
