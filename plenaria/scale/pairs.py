"""Pair generation within groups. The pairs of a large group are spread across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from plenaria.scale import limits
from plenaria.scale.groups import split_by_group_size
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize


def generate_ordered_pairs(
    members: DataFrame, group: Sequence[str], member_col: str, order: str
) -> DataFrame:
    """Return all member pairs within each group as ``<member_col>_1`` and ``<member_col>_2``.

    The member with the lower ``order`` comes first. ``members`` is scanned several times, so it
    should be materialized.
    """
    split = split_by_group_size(members, group, limits.MAX_PAIRED_MEMBERS)
    pairs = generate_small_group_pairs(split.ordinary, group, member_col, order)
    if not split.n_oversized:
        return pairs
    oversized = materialize(split.oversized)
    return pairs.unionByName(
        generate_pairs_between(oversized, oversized, group, member_col, order)
    )


def generate_small_group_pairs(
    members: DataFrame, group: Sequence[str], member_col: str, order: str
) -> DataFrame:
    """Generate ordered pairs for groups that are known to be within ``maxPairedMembers``."""
    entry = struct(col(order).alias("order"), col(member_col).alias("member"))
    member_lists = members.groupBy(*group).agg(
        sort_array(collect_list(entry))["member"].alias("all")
    )
    successors = F.slice("all", col("place") + 2, size("all"))
    return member_lists.select(
        "*", posexplode("all").alias("place", f"{member_col}_1")
    ).select(*group, f"{member_col}_1", explode(successors).alias(f"{member_col}_2"))


def generate_pairs_between(
    left: DataFrame, right: DataFrame, group: Sequence[str], member_col: str, order: str
) -> DataFrame:
    """Generate ordered pairs with the first member from ``left`` and the second from ``right``."""
    sides = (
        side.select(*group, member_col, order).toDF(
            *group, f"{member_col}_{suffix}", f"_order_{suffix}"
        )
        for suffix, side in enumerate((left, right), start=1)
    )
    pairs = tiled_join(*sides, group).filter("_order_1 < _order_2")
    return pairs.select(*group, f"{member_col}_1", f"{member_col}_2")


def tiled_join(left: DataFrame, right: DataFrame, group: Sequence[str]) -> DataFrame:
    """Inner join on ``group`` when both sides may be skewed. Each input is scanned twice.

    Each side of a group is hashed into buckets, and every combination of a left and a right
    bucket (a tile) gets its own join key.
    """
    limit = limits.MAX_PAIRED_MEMBERS.of(left.sparkSession)

    def count_buckets(side: DataFrame, axis: str) -> DataFrame:
        return side.groupBy(*group).agg(ceil(count("*") / limit).alias(f"_n{axis}"))

    def replicate_to_tiles(
        side: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        return (
            lookup(side, grid_sizes, group, "inner")
            .withColumn(hash_axis, pmod(xxhash64(*side.columns), f"_n{hash_axis}"))
            # Repartition before exploding, or a single task would replicate the entire group.
            .repartition(
                limits.get_shuffle_partitions(side.sparkSession), *group, hash_axis
            )
            .withColumn(
                replica_axis, explode(sequence(lit(0), col(f"_n{replica_axis}") - 1))
            )
            .select(*side.columns, hash_axis, replica_axis)
        )

    grid_sizes = materialize(
        count_buckets(left, "_row").join(count_buckets(right, "_column"), list(group))
    )
    tile_key = [*group, "_row", "_column"]
    right_tiles = replicate_to_tiles(right, "_column", "_row").hint("merge")
    return (
        replicate_to_tiles(left, "_row", "_column")
        .join(right_tiles, tile_key)
        .drop("_row", "_column")
    )
