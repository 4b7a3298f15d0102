"""Skew-resistant joins that spread hot keys across the cluster."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from plenaria.scale import limits

# Only the N most frequent keys are salted; any other key holds less than 1/N of the rows.
_MAX_SALTED_KEYS = 10_000


def lookup(
    rows: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``side`` using null-safe equality.

    Spark broadcasts ``side`` if it is under the broadcast threshold. Otherwise adaptive query
    execution (AQE) splits the skewed partitions of ``rows``, but only if both inputs come directly
    from a shuffle. A plain join to a table just aggregated by the same keys does not meet that
    condition. A null-safe comparison hashes the keys differently, which forces both shuffles.
    """
    key_aliases = {key: f"_side_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(side.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(side: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``side`` if its measured size ``n_bytes`` is within the limit."""
    return (
        broadcast(side)
        if n_bytes <= limits.MAX_BROADCAST_BYTES.of(side.sparkSession)
        else side
    )


def salted_lookup(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    row_id: str,
    rows_per_key: int,
) -> DataFrame:
    """Run a left ``lookup``, salting each hot key into buckets of about ``rows_per_key`` rows.

    AQE detects skew by partition size in bytes, so use this for rows that are small but expensive
    to process after the join. Only the ``side`` rows of hot keys are replicated, and the
    replication factor is capped at the number of shuffle partitions.
    """
    n_partitions = limits.get_shuffle_partitions(rows.sparkSession)
    hot_key_counts = rows.groupBy(*keys).count().filter(col("count") > rows_per_key)
    hot_keys = broadcast(
        hot_key_counts.orderBy(desc("count"), *keys)
        .limit(_MAX_SALTED_KEYS)
        .select(*keys, ceil(col("count") / rows_per_key).alias("_n_salts"))
    )
    n_salts = least(coalesce("_n_salts", lit(1)), lit(n_partitions))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return lookup(df, hot_keys, keys).withColumn("_salt", salt).drop("_n_salts")

    salted_rows = add_salt(rows, pmod(xxhash64(row_id), n_salts))
    replicated_side = add_salt(side, explode(sequence(lit(0), n_salts - 1)))
    return lookup(salted_rows, replicated_side, [*keys, "_salt"]).drop("_salt")
