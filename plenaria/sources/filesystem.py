"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def build_glob(folder: str, pattern: str) -> str:
    """Join ``folder`` and ``pattern`` into a glob, escaping glob characters in ``folder``."""
    return re.sub(r"[][{}*?]", r"\\\g<0>", folder) + f"/{pattern}"


def glob(spark: SparkSession, folder: str, pattern: str) -> Sequence[str]:
    """Return the sorted paths under ``folder`` that match ``pattern`` (see ``build_glob``)."""
    fs, hadoop_path = _resolve_hadoop_path(spark, build_glob(folder, pattern))
    return _JvmPathListing(fs.globStatus(hadoop_path) or ())


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or directory in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file that does not exist yet."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory in ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/plenaria-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this application."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


class _JvmPathListing(Sequence[str]):
    """Lazy view of a JVM file listing, since fetching each path costs Py4J round trips."""

    def __init__(self, statuses) -> None:
        self._statuses = statuses
        self._length = len(statuses)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> str:
        return self._statuses[range(self._length)[index]].getPath().toString()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
