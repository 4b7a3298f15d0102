"""Read the file system inbox: ``<root>/<council_id>/<file>``, one flat directory per council.

Spark's ``binaryFile`` source skips empty files and names that start with "_" or ".", and it
collects the full listing on the driver. An audit has to account for every file, so directories
are listed and read on the executors instead, using PyArrow file systems. A file that cannot be
read, for any reason, produces a row with an error message.
"""

import datetime as dt
import itertools
import math
import os
import re
import stat
import time
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    split_part,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from plenaria.scale.scratch import materialize
from plenaria.sources import filesystem

TRANSCRIPT_SUFFIX = ".txt"

_BYTES_PER_TASK = 64 * 2**20
_BYTES_PER_BATCH = 2**20
_ENTRIES_PER_BATCH = 10_000
# Backoff delays, in seconds, before each retry of a failed read.
_RETRY_DELAYS = (0.1, 1.0)

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "name": pa.string(),
        "is_folder": pa.bool_(),
        "n_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "problem": pa.string(),
    }
)


def list_council_dirs(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``council_id`` and ``path`` of each inbox directory named after a council ID."""
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(f"the inbox folder {root} does not exist")
    uri = filesystem.qualify_path(spark, root)
    root_df = spark.range(1, numPartitions=1).select(
        lit(resolve_filesystem(uri)[1]).alias("path")
    )
    folders = _list_entries(root_df, uri).where("is_folder")
    council_dirs_df = folders.select(
        col("name").try_cast("bigint").alias("council_id"), "path"
    )
    return materialize(council_dirs_df.where(isnotnull("council_id")))


def read_files(
    spark: SparkSession, root: str, folders: DataFrame | None = None
) -> DataFrame:
    """Return one row per file directly in a council directory, with ``content`` for transcripts.

    ``folders`` holds the ``list_council_dirs`` rows to read and defaults to all of them. An
    unreadable file reports its error in the ``problem`` column instead of failing the job.
    """
    folders = list_council_dirs(spark, root) if folders is None else folders
    uri = filesystem.qualify_path(spark, root)
    parallelism = spark.sparkContext.defaultParallelism
    folder_name = split_part("path", lit("/"), lit(-2))
    # Materialize the listing so that a retried task sees the same files with the same IDs.
    listing_df = materialize(
        _list_entries(folders.repartition(parallelism), uri)
        .where("NOT is_folder")
        .select(
            monotonically_increasing_id().alias("file_id"),
            folder_name.cast("bigint").alias("council_id"),
            col("name").alias("file_name"),
            "modified_at",
            "n_bytes",
            "path",
            "problem",
        )
    )
    (n_bytes,) = listing_df.agg(zeroifnull(F.sum("n_bytes"))).first()
    # Repartition by file to avoid skew: a large council is spread across many tasks.
    partitioned_df = listing_df.repartition(
        max(parallelism, math.ceil(n_bytes / _BYTES_PER_TASK)), "file_id"
    )
    return _add_file_content(partitioned_df, uri).drop("path")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system for a Hadoop URI and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def list_dir(store: fs.FileSystem, folder: str) -> Iterator[pa.RecordBatch]:
    """Yield directory entries in bounded batches. Arrow still fetches a remote listing in full."""
    if isinstance(store, fs.LocalFileSystem):
        entries = map(_build_local_entry, os.scandir(os.fsencode(folder)))
    else:
        entries = map(_build_remote_entry, store.get_file_info(fs.FileSelector(folder)))
    while chunk := list(itertools.islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _LISTING_SCHEMA)


def read_file(store: fs.FileSystem, path: str) -> tuple[bytes | None, str | None]:
    """Return ``(content, None)`` or ``(None, error message)``, retrying transient errors."""
    retry_delays = list(_RETRY_DELAYS)
    while True:
        try:
            with store.open_input_stream(path, compression=None) as file:
                return file.read(), None
        except (OSError, pa.ArrowException) as error:
            if not retry_delays or isinstance(
                error, FileNotFoundError | PermissionError
            ):
                return None, _format_read_error(error)
            time.sleep(retry_delays.pop(0))


def read_listed_files(
    store: fs.FileSystem, listing: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the listed files with ``content``, in batches that exceed 1 MiB by at most one file."""
    metadata = listing.drop_columns("problem")
    results, n_bytes = [], 0
    for stop, (path, problem) in enumerate(
        zip(listing["path"], listing["problem"]), start=1
    ):
        should_read = path.as_py().endswith(TRANSCRIPT_SUFFIX) and not problem.as_py()
        content, error_message = (
            read_file(store, path.as_py()) if should_read else (None, problem.as_py())
        )
        results.append((content, error_message))
        n_bytes += len(content or b"")
        if n_bytes >= _BYTES_PER_BATCH or stop == len(listing):
            contents, problems = zip(*results)
            batch = metadata[stop - len(results) : stop]
            batch = batch.append_column("content", pa.array(contents, pa.binary()))
            yield batch.append_column("problem", pa.array(problems, pa.string()))
            results, n_bytes = [], 0


def _list_entries(folders: DataFrame, uri: str) -> DataFrame:
    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = resolve_filesystem(uri)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                yield from list_dir(store, folder)

    return folders.mapInArrow(list_folders, from_arrow_schema(_LISTING_SCHEMA))


def _build_local_entry(found: os.DirEntry) -> dict:
    entry = _build_path_fields(found.path)
    try:
        stat_result = found.stat()
        modified_at = dt.datetime.fromtimestamp(stat_result.st_mtime, dt.UTC)
    except (OSError, ValueError) as error:
        return entry | {"is_folder": False, "problem": _format_read_error(error)}
    is_folder = not stat.S_ISREG(stat_result.st_mode)
    return entry | {
        "is_folder": is_folder,
        "n_bytes": stat_result.st_size,
        "modified_at": modified_at,
    }


def _build_remote_entry(found: fs.FileInfo) -> dict:
    try:
        path = found.path.encode()
    except UnicodeDecodeError as error:
        path = error.object
    metadata = {
        "is_folder": not found.is_file,
        "n_bytes": found.size,
        "modified_at": found.mtime,
    }
    return _build_path_fields(path) | metadata


def _build_path_fields(path: bytes) -> dict:
    decoded_path = path.decode(errors="backslashreplace")
    problem = (
        None if decoded_path.encode() == path else "the file's name is not valid UTF-8"
    )
    return {
        "path": decoded_path,
        "name": decoded_path.rpartition("/")[2],
        "problem": problem,
    }


def _format_read_error(error: Exception) -> str:
    error_code = getattr(error, "errno", None)
    return f"the file could not be read: {os.strerror(error_code) if error_code else error}"


def _add_file_content(listing_df: DataFrame, uri: str) -> DataFrame:
    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = resolve_filesystem(uri)
        for batch in batches:
            yield from read_listed_files(store, batch)

    schema = listing_df.drop("problem").schema.toNullable()
    return listing_df.mapInArrow(
        read_batches, schema.add("content", "binary").add("problem", "string")
    )
