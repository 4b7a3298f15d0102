"""SparkSession factory with defaults tuned for these jobs. The settings do not affect results."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Static settings that cannot be changed after the application starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Micro-batches and the dashboard's many tables generate more classes than the default
    # codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression can take longer than the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied unless already set by the cluster or the caller.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # One council can account for a third of a table, so skew handling is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These tables compress about 10x, so even a small partition is worth its own task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM lowercases Portuguese the same way as ICU, which takes seconds to load.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.parquet.compression.codec": "zstd",
    # Streaming state is kept per bill and per event key, and grows too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``overrides`` take precedence over this module's defaults."""
    builder_conf = {**_STARTUP_SETTINGS, **(overrides or {})}
    spark = (
        SparkSession.builder.appName("plenaria").config(map=builder_conf).getOrCreate()
    )
    submit_conf = SparkConf()
    for key, value in _SQL_DEFAULTS.items():
        if key not in builder_conf and not submit_conf.contains(key):
            spark.conf.set(key, value)
    return spark
