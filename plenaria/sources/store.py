"""Versioned tables and snapshots with atomic commits.

Every write goes to a new, numbered subdirectory, which becomes visible once its commit marker
exists. Readers therefore see the old version or the new one, never a mix, and a job that fails
midway leaves the old version active. Each output supports a single writer at a time. Nothing is
ever deleted. A "full" commit supersedes all earlier commits, and a "from<n>" commit supersedes
those numbered n and up; the storage owner may clean up superseded commits.
"""

import bisect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, split_part

from plenaria.scale.groups import first_per_key
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize
from plenaria.sources import filesystem

logger = logging.getLogger(__name__)

# For a keyed table, the key columns are appended to the marker name: "_COMMITTED.a.b".
_COMMIT_MARKER = "_COMMITTED"
# A delta commit adds rows. A merged commit supersedes commits from a given number on, and a full
# commit all earlier ones. Commits with the same number sort in this order; the last takes effect.
_DELTA_KIND = "delta"
_MERGED_KIND = "from"
_FULL_KIND = "full"
# In append-only tables, commits of at least this size are not compacted further.
_COMPACTION_THRESHOLD_BYTES = 256 * 2**20
_MAX_CONCURRENT_ACTIONS = 6

_Result = TypeVar("_Result")


class _Commit(NamedTuple):
    number: int
    folder: str
    key: list[str]


class StoredTable:
    """A Parquet table that supports atomic overwrite, append and upsert.

    If it is written with a ``key``, added rows replace existing rows with the same key.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()) -> None:
        self.spark = spark
        self.path = path
        self._key = key

    def last_commit(self) -> int:
        """The number of the latest commit, or 0 if nothing has been stored yet."""
        return _get_last_commit_number(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return self.last_commit() > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        commits = _require_commits(self.spark, self.path)
        key = commits[-1].key
        if not key or len(commits) == 1:
            return self._scan(commits)
        base_df = self._scan(commits[:1])
        changes_df = self._scan(commits[1:])
        # Materialized alone, the changed keys can usually be broadcast, avoiding a base shuffle.
        unchanged_df = lookup(
            base_df, materialize(changes_df.select(*key)), key, "left_anti"
        )
        return unchanged_df.unionByName(_get_latest_records(changes_df, key))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._write(rows, _FULL_KIND)

    def add(self, rows: DataFrame, number: int | None = None) -> None:
        """Append or upsert ``rows`` as a delta commit, without rewriting existing data.

        Only the last commit with a given ``number`` takes effect, so retries are idempotent.
        """
        self._write(rows, _DELTA_KIND, number)

    def compact(self) -> None:
        """Rewrite the table as one full commit, so that readers have no deltas to resolve."""
        self._write(self.read(), _FULL_KIND, self.last_commit())

    def merge_recent(self) -> None:
        """Compact the latest commits, adding older ones while no larger than the total so far.

        A row is thus rewritten only when its commit at least doubles, and few commits stay active.
        """
        commits = _require_commits(self.spark, self.path)
        to_merge, n_bytes = [], 0
        for commit in reversed(commits):
            size = filesystem.size(self.spark, commit.folder)
            is_fully_compacted = size >= _COMPACTION_THRESHOLD_BYTES and not self._key
            if is_fully_compacted or len(to_merge) > 1 and size > n_bytes:
                break
            to_merge = [commit, *to_merge]
            n_bytes = n_bytes + size
        if len(to_merge) > 1:
            merged_df = (
                _get_latest_records(self._scan(to_merge), self._key)
                if self._key
                else self._scan(to_merge)
            )
            kind = (
                _FULL_KIND
                if to_merge == commits
                else f"{_MERGED_KIND}{to_merge[0].number:010d}"
            )
            self._write(merged_df.hint("rebalance"), kind, commits[-1].number)

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        return self.spark.read.parquet(*(commit.folder for commit in commits))

    def _write(self, rows: DataFrame, kind: str, number: int | None = None) -> None:
        with _write_commit(self.spark, self.path, kind, number, self._key) as folder:
            rows.write.parquet(folder)


def write_snapshot(spark: SparkSession, path: str) -> AbstractContextManager[str]:
    """Provide a staging directory that replaces the output at ``path`` if the block succeeds."""
    return _write_commit(spark, path, _FULL_KIND)


def get_current_snapshot(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest snapshot published at ``path``."""
    return _require_commits(spark, path)[-1].folder


def publish_tables(
    spark: SparkSession, path: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Atomically replace the output at ``path`` with Parquet tables, and read them back."""
    with write_snapshot(spark, path) as folder:
        run_concurrently(spark, build_parquet_writes(folder, tables))
    return {
        name: spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in tables.items()
    }


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``StoredTable``, a published table given as ``<output>/<name>``, or plain Parquet."""
    if _get_last_commit_number(spark, path):
        return StoredTable(spark, path).read()
    if filesystem.exists(spark, path):
        return spark.read.parquet(path)
    output_dir, _, name = path.rstrip("/").rpartition("/")
    if published_dir := output_dir and find_published_dir(spark, output_dir, name):
        return spark.read.parquet(published_dir)
    raise FileNotFoundError(f"there is no table at {path}")


def find_published_dir(spark: SparkSession, output_dir: str, name: str) -> str | None:
    """Return the ``name`` subdirectory of the latest snapshot at ``output_dir``, if it exists."""
    latest_commit = next(_iter_active_commits(spark, output_dir), None)
    folder = latest_commit and f"{latest_commit.folder}/{name}"
    return folder if folder and filesystem.exists(spark, folder) else None


def write_parquet(rows: DataFrame, folder: str) -> None:
    """Write Parquet with Zstandard compression, unless the session configures a codec."""
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    rows.write.parquet(folder, compression=codec)


def build_parquet_writes(
    folder: str, tables: Mapping[str, DataFrame]
) -> list[Callable[[], None]]:
    """Build actions for ``run_concurrently`` that write each table to ``<folder>/<name>``."""
    return [
        partial(write_parquet, df, f"{folder}/{name}") for name, df in tables.items()
    ]


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], _Result]]
) -> list[_Result]:
    """Run independent Spark actions concurrently, so straggler tasks overlap with other work."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def _write_commit(
    spark: SparkSession,
    path: str,
    kind: str,
    number: int | None = None,
    key: Sequence[str] = (),
) -> Iterator[str]:
    number = _get_last_commit_number(spark, path) + 1 if number is None else number
    prefix = f"{number:010d}-{kind}"
    attempts = [
        int(name.rpartition("-")[2])
        for name in filesystem.glob(spark, path, f"{prefix}-*")
    ]
    folder = f"{path}/{prefix}-{max(attempts, default=0) + 1:04d}"
    yield folder
    filesystem.touch(spark, f"{folder}/{'.'.join([_COMMIT_MARKER, *key])}")
    logger.info("committed %s", folder)


def _iter_active_commits(spark: SparkSession, path: str) -> Iterator[_Commit]:
    """Yield the active commits, newest first, without listing superseded directories."""
    folders = filesystem.glob(spark, path, "[0-9]" * 10 + "-*-*")
    n_remaining = len(folders)
    while n_remaining:
        n_remaining -= 1
        parent, _, name = folders[n_remaining].rpartition("/")
        number, kind, _ = name.split("-", 2)
        if markers := filesystem.glob(spark, f"{parent}/{name}", f"{_COMMIT_MARKER}*"):
            key = markers[0].rpartition("/")[2].split(".")[1:]
            yield _Commit(int(number), f"{parent}/{name}", key)
            superseded_from = {_FULL_KIND: "", _DELTA_KIND: number}.get(
                kind, kind.removeprefix(_MERGED_KIND)
            )
            n_remaining = bisect.bisect_left(
                folders, f"{parent}/{superseded_from}", hi=n_remaining
            )


def _require_commits(spark: SparkSession, path: str) -> list[_Commit]:
    commits = list(_iter_active_commits(spark, path))
    if not commits:
        raise FileNotFoundError(f"nothing has been stored at {path}")
    return commits[::-1]


def _get_last_commit_number(spark: SparkSession, path: str) -> int:
    return next((commit.number for commit in _iter_active_commits(spark, path)), 0)


def _get_latest_records(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row from the latest commit."""
    commit_name = split_part(col("_metadata.file_path"), lit("/"), lit(-2))
    latest_df = first_per_key(
        changes_df.withColumn("_commit", commit_name), key, [desc("_commit")]
    )
    return latest_df.drop("_commit")
