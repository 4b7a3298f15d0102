"""A distributed count matrix that does not have to fit on a single machine.

Rows are partitioned into buckets by row id. Each block of work sends or fetches one packed shard
of rows per bucket, since the overhead of one record per row would far exceed the counts themselves.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from plenaria.llm import batches
from plenaria.llm.chains import sum_by_code

_ROW, _COUNT = np.dtype("<u4"), np.dtype("<f4")
_COUNT_SHARD_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "rows": pa.binary(),
        "counts": pa.binary(),
    }
)
COUNT_SHARD_SCHEMA = from_arrow_schema(_COUNT_SHARD_ARROW_SCHEMA)


class CountTable(NamedTuple):
    """A materialized count matrix with one shard per bucket and ``width`` counts per row."""

    buckets: DataFrame
    n_buckets: int
    width: int

    def head(self, n_rows: int) -> np.ndarray:
        """Collect the first ``n_rows`` rows, plus a final row holding the sum of all the others."""
        width = self.width

        def collapse_tail(batch: pa.RecordBatch) -> pa.RecordBatch:
            row_ids, counts = unpack_count_shards(pa.table(batch), width)
            return pack_count_shards(
                0, *_sum_by_row(np.minimum(row_ids, n_rows), counts), 1
            ).to_batches()[0]

        collapsed_df = self.buckets.mapInArrow(
            lambda batch_iter: map(
                collapse_tail, batches.split_batches_by_size(batch_iter, "counts")
            ),
            COUNT_SHARD_SCHEMA,
        )
        return sum_by_code(
            *unpack_count_shards(collapsed_df.toArrow(), width), n_rows + 1
        )

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Fill in the counts for each requested shard. Rows missing from the table get zeros."""
        width = self.width

        def lookup_counts(requests: pa.Table, bucket: pa.Table) -> pa.Table:
            row_ids, counts = unpack_count_shards(bucket, width)
            requested_ids, offsets = batches.flatten_bytes(
                requests["rows"].combine_chunks()
            )
            requested_ids = requested_ids.view(_ROW)
            result = np.zeros((len(requested_ids), width), _COUNT)
            is_present = np.isin(requested_ids, row_ids)
            result[is_present] = counts[
                np.searchsorted(row_ids, requested_ids[is_present])
            ]
            packed = batches.to_binary_array(
                result.ravel(), offsets // _ROW.itemsize * width
            )
            return pa.table(
                [*requests.drop_columns("counts").columns, packed],
                schema=_COUNT_SHARD_ARROW_SCHEMA,
            )

        grouped_requests = requests_df.groupBy("bucket")
        grouped_shards = self.buckets.groupBy("bucket")
        return grouped_requests.cogroup(grouped_shards).applyInArrow(
            lookup_counts, COUNT_SHARD_SCHEMA
        )


def aggregate_count_shards(
    shards_df: DataFrame, n_buckets: int, width: int
) -> DataFrame:
    """Sum the counts of all shards by row id, producing one shard per bucket."""

    def sum_bucket(bucket: pa.Table) -> pa.Table:
        return pack_count_shards(
            0, *_sum_by_row(*unpack_count_shards(bucket, width)), n_buckets
        )

    return shards_df.groupBy("bucket").applyInArrow(sum_bucket, COUNT_SHARD_SCHEMA)


def pack_count_shards(
    block: int, row_ids: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.Table:
    """Pack a block's row ids and counts into one shard per non-empty bucket."""
    buckets = (row_ids % n_buckets).astype(np.int64)
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    order = np.argsort(buckets, kind="stable")
    offsets = batches.lengths_to_offsets(sizes)
    packed = [
        batches.to_binary_array(row_ids[order].astype(_ROW), offsets),
        batches.to_binary_array(
            counts.astype(_COUNT)[order].ravel(), offsets * counts.shape[1]
        ),
    ]
    return pa.table(
        [np.full(len(bucket_ids), block), bucket_ids, *packed],
        schema=_COUNT_SHARD_ARROW_SCHEMA,
    )


def unpack_count_shards(shards: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated row ids and counts of all shards."""
    row_ids, counts = (
        batches.flatten_bytes(shards[name].combine_chunks())[0]
        for name in ("rows", "counts")
    )
    return row_ids.view(_ROW), counts.view(_COUNT).reshape(-1, width)


def _sum_by_row(
    row_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct_ids, codes = np.unique(row_ids, return_inverse=True)
    return distinct_ids, sum_by_code(codes, counts, len(distinct_ids))
