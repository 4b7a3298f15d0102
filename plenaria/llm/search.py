"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are split into blocks of bounded size, and each pair of blocks (a tile) is
one unit of work. Within a tile, an inverted index is built over the candidates. Each query adds the
weighted postings of its non-zero terms to a dense score array, and ``np.partition`` selects the top
scores. Spark merges the per-tile results. Nothing is broadcast or collected.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from plenaria.llm import batches
from plenaria.scale.groups import top_k_per_group

BLOCK_COMPONENTS = 2**21

# Batch sizes are chosen so that the score matrix fits in a core's cache.
_QUERY_BATCH_SIZE = 32
_CANDIDATE_BATCH_SIZE = 4096
_HIT_COLUMNS = ("query_id", "vec_id", "score")
_INT64_INFO = np.iinfo(np.int64)


class _Postings(NamedTuple):
    """A term's posting list: its non-zero rows (a full slice if dense) and their weights."""

    rows: np.ndarray | slice
    weights: np.ndarray


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``; return null if any is null, infinite or NaN."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite, quantized)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; rows with a null in either are ignored.
    Ranks start at 1, self-matches by id are excluded, and ties go to the smaller id. Short or empty
    vectors are treated as zero-padded. Scores are clipped to the int64 range. Duplicate candidates
    are all ranked, while queries are deduplicated by id, keeping the greatest vector. If either
    input is empty, so is the result. A block holds about ``block_components`` vector components.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    n_rows = _count_blocks(queries, block_components)
    min_columns = math.ceil(
        candidates.sparkSession.sparkContext.defaultParallelism / n_rows
    )
    n_columns = max(_count_blocks(candidates, block_components), min_columns)
    n_partitions = min(n_rows * n_columns, 100_000)

    def group_by_tile(
        vectors: DataFrame,
        block_col: str,
        n_blocks: int,
        replica_col: str,
        n_replicas: int,
    ):
        return (
            vectors.withColumn(
                block_col, pmod(xxhash64("vec_id", "vector"), lit(n_blocks))
            )
            .withColumn(
                replica_col,
                explode(sequence(lit(0).cast("bigint"), lit(n_replicas - 1))),
            )
            .repartition(n_partitions, "row", "column")
            .groupBy("row", "column")
        )

    hits = (
        group_by_tile(queries, "row", n_rows, "column", n_columns)
        .cogroup(
            group_by_tile(
                _rankable_copies(candidates, k), "column", n_columns, "row", n_rows
            )
        )
        .applyInArrow(
            lambda query_block, candidate_block: _search_tile(
                query_block, candidate_block, k
            ),
            ", ".join(f"{name} BIGINT" for name in _HIT_COLUMNS),
        )
    )
    top_hits = top_k_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return typed.filter(isnotnull("vec_id") & forall("vector", isnotnull))


def _rankable_copies(candidates: DataFrame, k: int) -> DataFrame:
    """Cap duplicate rows at ``k`` copies: they hash to one block, and at most ``k`` can rank."""
    copies = explode(sequence(lit(1), least("count", lit(k)))).alias("copy")
    counts = candidates.groupBy("vec_id", "vector").count()
    return counts.select("vec_id", "vector", copies).drop("copy")


def _count_blocks(vectors: DataFrame, block_components: int) -> int:
    n_components = vectors.agg(F.sum(size("vector") + 1)).first()[0] or 1
    return math.ceil(n_components / block_components)


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    hits = np.empty((3, 0), np.int64)
    if not queries.num_rows or not candidates.num_rows:
        return pa.table(list(hits), names=_HIT_COLUMNS)
    dtype = _choose_score_dtype(queries["vector"], candidates["vector"])
    candidates = candidates.sort_by("vec_id").combine_chunks()
    query_batches = [
        (batch["vec_id"].to_numpy(), _build_inverted_index(batch["vector"], dtype))
        for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE)
    ]
    for segment in candidates.to_batches(_CANDIDATE_BATCH_SIZE):
        ids = segment["vec_id"].to_numpy()
        index = _build_inverted_index(segment["vector"], dtype)
        partial_hits = [hits]
        for query_ids, query_index in query_batches:
            scores = np.zeros((len(query_ids), len(ids)), dtype)
            for term in query_index.keys() & index.keys():
                _accumulate_scores(scores, query_index[term], index[term])
            partial_hits.append(_select_top_k(scores, query_ids, ids, k))
        hits = _merge_top_k(np.concatenate(partial_hits, axis=1), k)
    return pa.table(list(hits), names=_HIT_COLUMNS)


def _choose_score_dtype(queries: pa.ChunkedArray, candidates: pa.ChunkedArray) -> type:
    """Return the narrowest dtype in which no score can overflow."""
    bound = max(pc.max(pc.list_value_length(queries)).as_py(), 1)
    for vectors in (queries, candidates):
        extremes = pc.min_max(pc.list_flatten(vectors)).as_py().values()
        bound *= max(abs(value or 1) for value in extremes)
    return np.int32 if bound < 2**31 else np.int64 if bound < 2**63 else object


def _build_inverted_index(vectors: pa.Array, dtype: type) -> dict[int, _Postings]:
    """Map each term to its postings, stored densely if over a quarter of the rows have the term."""
    lengths = pc.list_value_length(vectors).to_numpy()
    weights = vectors.flatten().to_numpy()
    terms = batches.concat_ranges(0, lengths)
    entries = np.flatnonzero(weights)
    entries = entries[np.argsort(terms[entries], kind="stable")]
    row_indices = batches.lengths_to_parent_indices(lengths)
    index = {}
    for term_entries in np.split(
        entries, np.flatnonzero(batches.is_run_start(terms[entries]))
    )[1:]:
        postings = _Postings(
            row_indices[term_entries], weights[term_entries].astype(dtype)
        )
        if 4 * len(term_entries) > len(vectors):
            dense = np.zeros(len(vectors), dtype)
            dense[postings.rows] = postings.weights
            postings = _Postings(slice(None), dense)
        index[int(terms[term_entries[0]])] = postings
    return index


def _accumulate_scores(
    scores: np.ndarray, query_postings: _Postings, candidate_postings: _Postings
) -> None:
    indexer = (query_postings.rows, candidate_postings.rows)
    if not any(isinstance(axis, slice) for axis in indexer):
        indexer = np.ix_(*indexer)
    scores[indexer] += query_postings.weights[:, None] * candidate_postings.weights


def _select_top_k(
    scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the hits above each row's k-th highest score, plus the first ``k`` tied with it."""
    if scores.dtype == object:
        scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
    is_not_self = query_ids[:, None] != ids
    scores = np.where(is_not_self, scores, np.iinfo(scores.dtype).min)
    kth = max(len(ids) - k, 0)
    thresholds = np.partition(scores, kth, axis=1)[:, kth]
    rows, columns = np.nonzero((scores >= thresholds[:, None]) & is_not_self)
    is_tie = scores[rows, columns] == thresholds[rows]
    is_selected = ~is_tie
    is_selected[is_tie] = batches.concat_ranges(0, np.bincount(rows[is_tie])) < k
    rows = rows[is_selected]
    columns = columns[is_selected]
    return np.stack([query_ids[rows], ids[columns], scores[rows, columns]])


def _merge_top_k(hits: np.ndarray, k: int) -> np.ndarray:
    query_ids, ids, scores = hits
    hits = hits[:, np.lexsort((ids, ~scores, query_ids))]
    return hits[
        :, batches.concat_ranges(0, np.unique(hits[0], return_counts=True)[1]) < k
    ]
