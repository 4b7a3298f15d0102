"""Helpers for building small tables and for comparing results."""

import csv
import io
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from plenaria.scale import limits
from plenaria.session import build_session
from plenaria.sources.tables import SCHEMAS

# Force large-scale code paths on small tables: disable broadcasts and lower the group size limits.
# The time zone is far from UTC because no result may depend on the session time zone.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    limits.MAX_GROUP_ROWS.setting: "12",
    limits.MAX_PAIRED_MEMBERS.setting: "4",
    limits.MAX_TEXTS_PER_KEY.setting: "10",
    limits.MAX_ALIASES_PER_ROW.setting: "16",
    limits.MAX_BROADCAST_BYTES.setting: "0",
}

_DUCKDB_TO_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def build_local_session(checkpoint_dir: Path) -> SparkSession:
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            # Thousands of tiny jobs run faster without the optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn768m"
            ),
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(checkpoint_dir),
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def precompute_results(
    request: pytest.FixtureRequest, run_query: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``run_query(name)`` to a thread pool for each selected test in the class.

    Small queries leave most cores idle when run one at a time.
    """
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in names}
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_duckdb_sql(
    sql: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_csv_rows(directory: str) -> list[list[str]]:
    """Read local CSV part files without Spark, returning one header followed by the data rows."""
    rows: list[list[str]] = []
    for part_file in sorted(Path(directory.removeprefix("file:")).glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += list(csv.reader(file))[bool(rows) :]
    return rows


def get_executed_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def recorded_shuffles() -> Iterator[list[set[str]]]:
    """Record the input columns of each shuffle in the plans of Parquet writes within the block."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(
        writer: DataFrameWriter, *args: object, **options: object
    ) -> None:
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", get_executed_plan(writer._df)
        )
        shuffles.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
        )
        original_write(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield shuffles


def find_connected_components(edges: Iterable[tuple]) -> list[set]:
    """Return the connected components as sets of nodes, merging one edge at a time."""
    components: list[set] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return components


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to 12 significant digits."""

    def to_multiset(rows: Iterable[tuple]) -> Counter:
        return Counter(
            tuple(
                f"{value:.12g}" if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {sorted(extra, key=str)[:3]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=str)[:3]}"
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    expected_dtypes, expected_rows = run_duckdb_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)
    return len(expected_rows)
