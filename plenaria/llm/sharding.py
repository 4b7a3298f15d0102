"""Size-bounded sharding with extendible hashing.

A bucket holds the keys whose hash starts with its prefix. Only a bucket over the byte limit splits,
on the next bit, so when a corpus grows every other shard keeps its name and its documents.

The directory maps the leading bits of a hash to its bucket. It is a table of the occupied slots,
computed from row sizes alone. Slots that are still too large get another directory level, which
prevents a few deep buckets from doubling the whole directory.

See Fagin et al., "Extendible Hashing", ACM TODS 1979.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from plenaria.scale.groups import with_row_number
from plenaria.scale.joins import broadcast_if_small, lookup
from plenaria.scale.scratch import materialize

MAX_SHARD_BYTES = 32 * 2**20

_HASH_BITS = 62
# The first level uses this many more bits than an even split needs; later levels add twice as many.
_EXTRA_SLOT_BITS = 4
_SLOT_BYTES = 80
_TEXT_BYTES_PER_TASK = 128 * 2**20


class DirectoryLevel(NamedTuple):
    """A map from each ``n_bits``-bit ``slot`` to its ``bucket``, null if a deeper level has it."""

    n_bits: int
    slots: DataFrame
    overflows: bool


class ShardDirectory(NamedTuple):
    """The directory levels, shallowest first, and the total text size in bytes."""

    levels: list[DirectoryLevel]
    n_bytes: int


def assign_shards(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Add a ``shard`` column: "b" followed by the hash prefix of ``key``, e.g. "b0110".

    A row's size is the UTF-8 length of its ``text``, or 0 if null. Rows with the same key,
    including null, cannot be split by hash; if they exceed the limit they go to overflow shards
    "b0110-0", "b0110-1" and so on. A shard therefore exceeds the limit only if it holds a single
    oversized row. An existing ``shard`` column is replaced. Empty input produces no shards.
    """
    return _assign_from_directory(docs, key, build_directory(docs, max_bytes, key))


def write_shards(
    docs: DataFrame,
    output_dir: str,
    max_bytes: int = MAX_SHARD_BYTES,
    key: str = "doc_id",
) -> DataFrame:
    """Write one Parquet file per shard to a new ``output_dir`` and return the written data.

    The number of write tasks scales with corpus size, regardless of the session's shuffle settings.
    """
    spark = docs.sparkSession
    directory = build_directory(docs, max_bytes, key)
    n_tasks = max(
        directory.n_bytes // _TEXT_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    sharded = _assign_from_directory(docs, key, directory).repartition(n_tasks, "shard")
    sharded.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return spark.read.schema(sharded.schema).parquet(output_dir)


def build_directory(docs: DataFrame, max_bytes: int, key: str) -> ShardDirectory:
    """Build a directory for ``docs`` in which every splittable bucket fits in ``max_bytes``."""
    if max_bytes < 1:
        raise ValueError("a shard must be allowed at least one byte")
    row_sizes = materialize(docs.select(*_hash_and_size_columns(key)))
    total_bytes = row_sizes.agg(F.sum("n_bytes")).first()[0] or 0
    min_depth = 0
    n_bits = (total_bytes // max_bytes).bit_length() + _EXTRA_SLOT_BITS
    levels = []
    while True:
        n_bits = min(n_bits, _HASH_BITS)
        slots = materialize(_split_buckets(row_sizes, min_depth, n_bits, max_bytes))
        n_slots, n_assigned, n_overflowing = slots.agg(
            count("*"), count("bucket"), count("bucket.rows_per_page")
        ).first()
        slots = broadcast_if_small(slots, n_slots * _SLOT_BYTES)
        levels.append(DirectoryLevel(n_bits, slots, n_overflowing > 0))
        if n_assigned == n_slots:
            return ShardDirectory(levels, total_bytes)
        row_sizes = row_sizes.join(
            slots.filter("bucket IS NULL"), _hash_prefix(n_bits) == col("slot"), "semi"
        )
        min_depth = n_bits + 1
        n_bits = n_bits + 2 * _EXTRA_SLOT_BITS


def _hash_and_size_columns(key: str) -> list[Column]:
    return [
        shiftrightunsigned(xxhash64(key), 64 - _HASH_BITS).alias("hash"),
        coalesce(octet_length("text"), lit(0)).alias("n_bytes"),
    ]


def _assign_from_directory(
    docs: DataFrame, key: str, directory: ShardDirectory
) -> DataFrame:
    rows = docs.select(
        struct("*").alias("row"), *_hash_and_size_columns(key), lit(None).alias("home")
    )
    for level in directory.levels:
        rows = rows.withColumn("slot", _hash_prefix(level.n_bits)).join(
            level.slots, "slot", "left"
        )
        rows = rows.select(
            "row", "hash", "n_bytes", coalesce("home", "bucket").alias("home")
        )

    shard_name = concat(
        lit("b"), lpad(F.bin("home.prefix"), col("home.depth"), lit("0"))
    )
    sharded = rows.withColumn("shard", shard_name)
    if any(level.overflows for level in directory.levels):
        overflow_rows = _assign_overflow_pages(
            sharded.filter("home.rows_per_page IS NOT NULL")
        )
        sharded = sharded.filter("home.rows_per_page IS NULL").unionByName(
            overflow_rows
        )
    columns = [
        col("row")[column].alias(column) for column in docs.drop("shard").columns
    ]
    return sharded.select(*columns, "shard")


def _hash_prefix(n_bits: int) -> Column:
    return shiftright("hash", _HASH_BITS - n_bits)


def _split_buckets(
    row_sizes: DataFrame, min_depth: int, n_bits: int, max_bytes: int
) -> DataFrame:
    """Assign each slot to the bucket of its shortest prefix that needs no further split."""
    slots = row_sizes.groupBy(_hash_prefix(n_bits).alias("slot")).agg(
        count("*").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("n_bytes").alias("largest"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    prefixes = slots.withColumn("depth", explode(sequence(lit(min_depth), lit(n_bits))))
    prefixes = prefixes.withColumn(
        "prefix", expr(f"shiftright(slot, {n_bits} - depth)")
    )
    within_limit = F.sum("n_bytes") <= max_bytes
    rows_per_page = greatest(
        floor(try_divide(lit(max_bytes), F.max("largest"))), lit(1)
    )
    buckets = prefixes.groupBy("depth", "prefix").agg(
        (within_limit | (F.min("lowest") == F.max("highest"))).alias("is_final"),
        when(~within_limit & (F.sum("n_rows") > 1), rows_per_page).alias(
            "rows_per_page"
        ),
    )
    final_bucket = when(col("is_final"), struct("depth", "prefix", "rows_per_page"))
    return (
        lookup(prefixes, buckets, ["depth", "prefix"])
        .groupBy("slot")
        .agg(F.min(final_bucket).alias("bucket"))
    )


def _assign_overflow_pages(rows: DataFrame) -> DataFrame:
    # The generated id only breaks ties between rows with the same key and text.
    rows = materialize(
        rows.withColumns(
            {"check": xxhash64("row.text"), "copy": monotonically_increasing_id()}
        )
    )
    page = expr("(position - 1) DIV home.rows_per_page")
    return (
        with_row_number(rows, ["hash"], ["check", "copy"], "position")
        .withColumn("shard", concat_ws("-", "shard", page))
        .drop("check", "copy", "position")
    )
