"""Word shingle sets and their MinHash signatures."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from plenaria.llm import batches
from plenaria.llm.batches import Words


def compute_signatures(
    docs: DataFrame, shingle_size: int, n_trees: int, root_depth: int, seed: int
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``n_shingles``, 128-bit ``digest`` and signature.

    The signature has ``n_trees * root_depth`` MinHash values. ``labels`` holds a one-byte hash of
    each value, and ``roots`` holds one hash per LSH band of ``root_depth`` consecutive values.
    """
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=n_trees * root_depth) | 1
    )

    def compute_batch(texts: pa.Array) -> batches.Columns:
        shingles, offsets = _hash_shingles(texts, shingle_size)
        minhashes = _compute_minhashes(shingles, offsets, multipliers.astype(np.uint32))
        roots = np.tile(np.arange(n_trees, dtype=np.uint64) << 32, (len(texts), 1))
        for level in range(root_depth):
            roots = _mix_hashes(roots + minhashes[:, level::root_depth])
        labels = (minhashes * batches.GOLDEN_RATIO_64 >> 56).astype(np.uint8)
        return {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:stop])
                for start, stop in pairwise(offsets)
            ],
            "roots": list(roots.view(np.int64)),
            "labels": [row.tobytes() for row in labels],
        }

    added_schema = (
        "n_shingles BIGINT, digest BINARY, roots ARRAY<BIGINT>, labels BINARY"
    )
    return batches.map_column(docs, "text", compute_batch, added_schema)


def compute_shingle_sets(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Replace ``text`` with ``shingles``, the sorted 64-bit hashes of its distinct shingles."""

    def compute_batch(texts: pa.Array) -> batches.Columns:
        shingles, offsets = _hash_shingles(texts, shingle_size)
        shingle_sets = pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )
        return {"shingles": shingle_sets}

    return batches.map_column(docs, "text", compute_batch, "shingles ARRAY<BIGINT>")


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(pc.ascii_lower(texts))
    # Zero-pad each text so that a non-empty text shorter than a shingle still yields one shingle.
    padded = np.zeros(len(words.codes) + len(texts) * (shingle_size - 1), np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * (shingle_size - 1)] = (
        words.hashes()
    )
    starts = batches.lengths_to_offsets(words.lengths + shingle_size - 1)[:-1]
    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    shingles = batches.hash_windows(padded, shingle_size)[
        batches.concat_ranges(starts, counts)
    ]
    offsets = batches.lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_indices = np.flatnonzero(
        batches.is_run_start(shingles, batches.lengths_to_parent_indices(counts))
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return each set's MinHash values, using each odd multiplier to permute the 32-bit hashes."""
    hashes = (_mix_hashes(shingles) >> 32).astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    permuted = np.empty_like(hashes)
    minhashes = np.zeros((len(offsets) - 1, len(multipliers)), np.uint64)
    for column, multiplier in enumerate(multipliers):
        np.multiply(hashes, multiplier, out=permuted)
        minhashes[non_empty, column] = np.minimum.reduceat(permuted, starts)
    return minhashes


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 32) * batches.GOLDEN_RATIO_64
