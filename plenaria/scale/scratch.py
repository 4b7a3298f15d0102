"""Materialize intermediate tables in shared storage so they survive executor loss."""

import contextlib
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator, Sequence
from contextvars import ContextVar
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from plenaria.sources import filesystem

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_Stored = TypeVar("_Stored")

_app_scratch_dirs: dict[tuple[str, str], str] = {}
_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_step_tables: ContextVar[list[DataFrame]] = ContextVar("tables_of_step")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage that is deleted when the application exits."""
    scratch_root = _get_scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, scratch_root)
    if cache_key not in _app_scratch_dirs:
        _app_scratch_dirs[cache_key] = filesystem.create_temp_dir(spark, scratch_root)
    return f"{_app_scratch_dirs[cache_key]}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads them back.

    This truncates the lineage, enables column pruning for each consumer, and gives the planner
    accurate size statistics. Upstream shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    with _eager_shuffle_cleanup(spark):
        rows.write.parquet(path, compression="zstd")
    return _register_table(spark.read.schema(rows.schema).parquet(path), path)


def materialize_bucketed(
    rows: DataFrame, key: Sequence[str], n_buckets: int
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so aggregations and windows on it don't shuffle."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    table_name = f"plenaria_{uuid.uuid4().hex}"
    writer = rows.repartition(n_buckets, *key).write.bucketBy(n_buckets, *key)
    # Spark reads bucketing metadata only from the catalog. Dropping the table keeps its files.
    try:
        with _eager_shuffle_cleanup(spark):
            writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
        return _register_table(spark.table(table_name), path)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def materialize_step(
    step_fn: Callable[[], DataFrame],
    persist_fn: Callable[[DataFrame], _Stored] = materialize,
) -> _Stored:
    """Persist the result of ``step_fn``, then release the intermediate tables it materialized."""
    intermediate_tables = []
    token = _step_tables.set(intermediate_tables)
    try:
        rows = step_fn()
    finally:
        _step_tables.reset(token)
    result = persist_fn(rows)
    release_tables(*intermediate_tables)
    return result


def release_tables(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``. Other DataFrames are ignored."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            filesystem.remove_dir(table.sparkSession, path)


def _register_table(table: DataFrame, path: str) -> DataFrame:
    _materialized_paths[table] = path
    _step_tables.get([]).append(table)
    return table


@contextlib.contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files eagerly instead of on GC, unless the session already sets the option."""
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"
