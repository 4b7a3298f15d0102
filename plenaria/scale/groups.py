"""Skew-aware window and grouping operations, for groups that may be too large for one task.

A window function sends each group to a single task. That is the fastest plan for ordinary groups,
so these functions check group sizes first and use a separate, exact code path for oversized ones.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lag,
    lit,
    octet_length,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from plenaria.scale import limits
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize, materialize_bucketed, release_tables

SortOrder = Sequence[Column | str]

# Each Bloom filter block has 64 bits, and each key sets three. The byte size is the broadcast cost.
_BLOOM_KEYS_PER_BLOCK = 4
_BLOOM_BYTES_PER_BLOCK = 32

# Bounds on how far partitions may shrink (to use all cores) or grow (to avoid spills).
_MAX_SHRINK_FACTOR = 16
_MAX_GROWTH_FACTOR = 4


class GroupSizeSplit(NamedTuple):
    """Rows split by whether their group exceeds a size limit, with the row count of each part."""

    ordinary: DataFrame
    n_ordinary: int
    oversized: DataFrame
    n_oversized: int


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` to the default parallelism if it has fewer partitions than that."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores) if rows.rdd.getNumPartitions() < n_cores else rows


def estimate_num_partitions(rows: DataFrame) -> int:
    """Scan ``rows`` and estimate how many shuffle partitions of about ``pieceBytes`` it needs.

    Adaptive query execution (AQE) uses compressed sizes and never exceeds the session's shuffle
    partition count, so its partitions grow with the table.
    """
    sc = rows.sparkSession.sparkContext
    string_sizes = (
        zeroifnull(octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    (n_bytes,) = rows.agg(
        F.sum(sum(string_sizes, lit(8 * len(rows.columns)).cast("bigint")))
    ).first()
    n_target = (n_bytes or 1) / limits.TARGET_PARTITION_BYTES.of(rows.sparkSession)
    # Up to this many partitions, a task writes its shuffle files without buffering or spilling.
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    min_parallelism = min(sc.defaultParallelism, n_target * _MAX_SHRINK_FACTOR)
    return math.ceil(
        max(
            min(n_target, bypass_threshold),
            n_target / _MAX_GROWTH_FACTOR,
            min_parallelism,
        )
    )


def split_by_group_size(
    rows: DataFrame,
    group: Sequence[str],
    limit: limits.ConfigLimit = limits.MAX_GROUP_ROWS,
) -> GroupSizeSplit:
    """Split ``rows`` by whether their group has more than ``limit`` rows."""
    is_oversized = col("count") > limit.of(rows.sparkSession)
    group_sizes = rows.groupBy(*group).count()
    n_rows, n_oversized = group_sizes.agg(
        F.sum("count"), F.sum(when(is_oversized, col("count")))
    ).first()
    if not n_oversized:
        return GroupSizeSplit(rows, n_rows or 0, rows.limit(0), 0)
    oversized_keys = materialize(group_sizes.filter(is_oversized).select(*group))
    return GroupSizeSplit(
        lookup(rows, oversized_keys, group, "left_anti"),
        n_rows - n_oversized,
        lookup(rows, oversized_keys, group, "left_semi"),
        n_oversized,
    )


def materialize_groups(rows: DataFrame, group: Sequence[str]) -> list[DataFrame]:
    """Materialize ``rows`` for repeated per-group jobs, as one or two tables of complete groups.

    Ordinary groups are bucketed, so they are shuffled once instead of once per job. Oversized
    groups go to a second, unbucketed table so they stay spread across partitions.
    """
    split = split_by_group_size(rows, group)
    bucketed = materialize_bucketed(
        split.ordinary, group, estimate_num_partitions(split.ordinary)
    )
    return [bucketed, materialize(split.oversized)] if split.n_oversized else [bucketed]


def split_by_key_uniqueness(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into rows with a unique key and possible duplicates, keeping keys together.

    Only key hashes are shuffled. Duplicate hashes populate a Bloom filter of bounded size, where a
    false positive just puts a unique row with the possible duplicates. ``rows`` should be
    materialized.
    """
    key_hash = xxhash64(*key)
    duplicate_hashes = materialize(
        rows.groupBy(key_hash.alias("digest")).count().filter("count > 1")
    )
    split = _split_by_bloom_filter(rows, key_hash, duplicate_hashes)
    release_tables(duplicate_hashes)
    return split


def sparse_lookup(rows: DataFrame, side: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run a left ``lookup`` optimized for wide rows with a low match rate.

    Rows rejected by a Bloom filter on the keys of ``side`` skip the shuffle. Both inputs should be
    materialized.
    """
    key_hash = xxhash64(*key)
    unmatched, candidates = _split_by_bloom_filter(
        rows, key_hash, side.select(key_hash.alias("digest"))
    )
    return lookup(candidates, side, key).unionByName(
        unmatched, allowMissingColumns=True
    )


def top_k_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``output_col``.

    Spark also pushes the limit down to each map task, so a hot group shrinks before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(output_col, row_number).filter(col(output_col) <= k)


def first_per_key(rows: DataFrame, key: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order``."""
    return top_k_per_group(rows, key, order, 1, "_rank").drop("_rank")


def with_row_number(
    rows: DataFrame, group: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must not have ties."""
    split = split_by_group_size(rows, group)
    result = split.ordinary.withColumn(output_col, _row_number(group, order))
    if split.n_oversized:
        result = result.unionByName(
            _number_oversized_groups(split, group, order, output_col)
        )
    return result


def with_previous_row(
    rows: DataFrame, group: Sequence[str], order: SortOrder, fields: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``fields`` from the group's preceding row, or null if none."""
    split = split_by_group_size(rows, group)
    previous = lag(struct(*fields)).over(Window.partitionBy(*group).orderBy(*order))
    result = split.ordinary.withColumn("previous", previous)
    if split.n_oversized:
        numbered = _number_oversized_groups(split, group, order, "_step")
        lagged = numbered.select(
            *group, (col("_step") + 1).alias("_step"), struct(*fields).alias("previous")
        )
        result = result.unionByName(
            lookup(numbered, lagged, [*group, "_step"]).drop("_step")
        )
    return result


def with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    amounts: Mapping[str, Column],
    n_partitions: int | None = None,
) -> DataFrame:
    """Add a cumulative sum per group, including the current row, for each of ``amounts``.

    Rows are range-partitioned, summed within each partition and then offset by the totals of the
    preceding partitions, so no task has to process all of a large group.
    """
    partitioning = [n_partitions, *group, *order] if n_partitions else [*group, *order]
    # Range boundaries are sampled. Materialize so that both reads see the same partitioning.
    partitioned = materialize(
        rows.repartitionByRange(*partitioning).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_key = [*group, "_range"]
    start = Window.unboundedPreceding
    offset_window = Window.partitionBy(*group).orderBy("_range").rowsBetween(start, -1)
    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order)
        .rowsBetween(start, Window.currentRow)
    )
    offset_cols = [
        F.sum(F.sum(amount)).over(offset_window).alias(name)
        for name, amount in amounts.items()
    ]
    offsets = partitioned.groupBy(*range_key).agg(struct(*offset_cols).alias("_before"))
    totals = {
        name: coalesce(col("_before")[name], lit(0))
        + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        lookup(partitioned, offsets, range_key)
        .withColumns(totals)
        .drop("_range", "_before")
    )


def _split_by_bloom_filter(
    rows: DataFrame, key_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by whether ``key_hash`` is definitely not in ``hashes`` or possibly in it."""
    max_blocks = (
        limits.MAX_BROADCAST_BYTES.of(rows.sparkSession) // _BLOOM_BYTES_PER_BLOCK
    )
    n_blocks = max(min(hashes.count() // _BLOOM_KEYS_PER_BLOCK, max_blocks), 1)
    block, mask = _bloom_bits(col("digest"), n_blocks)
    bloom_filter = materialize(
        hashes.groupBy(block.alias("_cell")).agg(bit_or(mask).alias("_bits"))
    )
    block, mask = _bloom_bits(key_hash, n_blocks)
    probed = rows.join(broadcast(bloom_filter), block == col("_cell"), "left")
    might_contain = zeroifnull("_bits").bitwiseAND(mask) == mask
    return tuple(
        probed.filter(condition).drop(*bloom_filter.columns)
        for condition in (~might_contain, might_contain)
    )


def _bloom_bits(key_hash: Column, n_blocks: int) -> tuple[Column, Column]:
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return pmod(shiftright(key_hash, 18), n_blocks), reduce(
        lambda a, b: a.bitwiseOR(b), masks
    )


def _row_number(group: Sequence[str], order: SortOrder) -> Column:
    return (
        F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("bigint")
    )


def _number_oversized_groups(
    split: GroupSizeSplit, group: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    n_partitions = math.ceil(
        split.n_oversized / limits.MAX_GROUP_ROWS.of(split.oversized.sparkSession)
    )
    return with_running_totals(
        split.oversized, group, order, {output_col: lit(1)}, n_partitions
    )
