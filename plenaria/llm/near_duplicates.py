"""Cluster near-duplicate documents using an LSH forest over MinHash signatures.

Each tree sorts the signatures by a different rotation of their labels (the *path*). Documents whose
paths share the first few labels fall into the same LSH *bucket*. A document's candidates are its
neighbours with the longest common prefix: the whole of a small bucket or, in an oversized bucket,
the subtree at the depth where few enough remain. Every edge is verified on the full shingle sets.

Clusters of duplicates take linear work. Identical sets are indexed once, and in oversized buckets a
document is compared only with its best neighbour and the most central member (the *hub*). An exact
prefix-filtering join then finds any edges in those buckets between still unconnected documents.

See Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search", WWW 2005.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    least,
    max_by,
    posexplode,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from plenaria.functions.text import bind_once
from plenaria.llm import batches, minhash
from plenaria.scale.graphs import with_connected_component
from plenaria.scale.groups import first_per_key
from plenaria.scale.joins import broadcast_if_small, lookup
from plenaria.scale.scratch import materialize, release_tables

# Candidates are keyed by text and edges by document, so duplicate doc_ids cause no join fan-out.
_TEXT_PAIR_KEY = ("text_id_1", "text_id_2")
_EDGE_KEY = ("doc_id_1", "doc_id_2")
# A true match's signature agreement falls this far below its mean with probability about 1e-7.
_MAX_STD_DEVIATIONS = 5.5
_BYTES_PER_ID = 16


class LshForestConfig(NamedTuple):
    """Similarity threshold and index parameters for the LSH forest.

    Two sets with Jaccard similarity s share no bucket with probability
    ``(1 - s**root_depth)**n_trees``: by default 5 in a million at the threshold, and far less
    above it. The search descends into a bucket as long as a document still has ``n_neighbours``
    in its subtree. That setting affects the cost but not the result.
    """

    shingle_words: int = 5
    min_similarity_pct: int = 75
    n_trees: int = 32
    root_depth: int = 4
    n_neighbours: int = 16
    seed: int = 0

    @property
    def min_equal_labels(self) -> float:
        """Minimum number of matching signature labels for a pair to be worth verifying."""
        threshold = self.min_similarity_pct / 100
        mean = self.n_trees * self.root_depth * threshold
        return mean - _MAX_STD_DEVIATIONS * math.sqrt(mean * (1 - threshold))

    def is_enough(self, n_shared: Column, total_size: Column) -> Column:
        """Check the Jaccard threshold, given two sets' intersection size and summed sizes."""
        return 100 * n_shared >= self.min_similarity_pct * (total_size - n_shared)


def find_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each (``doc_id``, ``text``) row.

    Texts are compared as sets of word shingles after ASCII lowercasing; a text with too few words
    is a single shingle. ``component_id`` is the smallest id in the connected component, and that
    document is kept. A null or wordless text matches nothing. Neither does a row with a null id,
    which is kept with a null component. Rows that share an id are treated as one document with the
    edges of all its texts. Empty input gives an empty result.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    texts = texts.withColumn("text_id", xxhash64("doc_id", "text"))
    minhash_params = (
        forest.shingle_words,
        forest.n_trees,
        forest.root_depth,
        forest.seed,
    )
    signatures = materialize(minhash.compute_signatures(texts, *minhash_params))
    eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = materialize(
        first_per_key(eligible, ["digest"], ["doc_id", "text_id"])
    )
    exact_matches = lookup(
        eligible.select("digest", col("doc_id").alias("doc_id_1")),
        representatives.select("digest", col("doc_id").alias("doc_id_2")),
        ["digest"],
    )
    edges = exact_matches.select(*_EDGE_KEY).union(
        _find_similarity_edges(representatives, texts, forest)
    )
    sizes = signatures.select("doc_id", "n_shingles")
    clustered = with_connected_component(sizes, edges, [], "doc_id", "component_id")
    release_tables(representatives)
    return clustered.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return one full row for each document that ``find_near_duplicates`` keeps."""
    duplicate_ids = (
        find_near_duplicates(docs, forest)
        .filter("NOT kept")
        .select("doc_id")
        .distinct()
    )
    rows = docs.filter("doc_id IS NOT NULL").select("doc_id", struct("*").alias("row"))
    unique_rows = first_per_key(rows, ["doc_id"], [xxhash64("row.text")])
    deduplicated = unique_rows.join(duplicate_ids, "doc_id", "left_anti").select(
        "row.*"
    )
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def _find_similarity_edges(
    representatives: DataFrame, texts: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Return enough verified edges to connect all similar, distinct sets that share a bucket."""
    members = materialize(_find_region_members(representatives, forest))
    sets = _materialize_shingle_sets(members, texts, forest)
    bucket_entries = members.select("*", inline("regions")).drop("regions")
    oversized_entries = bucket_entries.filter("is_crowded")
    edges = _confirm(
        _find_neighbour_candidates(bucket_entries, forest).union(
            _pair_with_hubs(oversized_entries)
        ),
        sets,
        forest,
    )

    oversized_entries = with_connected_component(
        oversized_entries.select("doc_id", "text_id", "root"),
        edges,
        [],
        "doc_id",
        "part",
    )
    bucket_status = oversized_entries.groupBy("root").agg(
        (F.min("part") < F.max("part")).alias("is_divided")
    )
    unresolved = lookup(
        oversized_entries, bucket_status.filter("is_divided"), ["root"], "left_semi"
    )
    unresolved = materialize(
        sets.join(unresolved.select("text_id", "part").distinct(), "text_id")
    )
    if not unresolved.isEmpty():
        edges = edges.union(
            _confirm(
                _find_cross_component_candidates(unresolved, forest), unresolved, forest
            )
        )
    release_tables(members, sets, unresolved)
    return edges


def _find_region_members(
    representatives: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Return sets that share buckets (``regions``); ``centrality`` sums those buckets' sizes."""
    bucket_entries = representatives.select(
        "text_id", posexplode("roots").alias("tree", "root")
    )
    shared_buckets = bucket_entries.groupBy("root").count().filter("count > 1")
    is_crowded = (col("count") > forest.n_neighbours + 1).alias("is_crowded")
    return (
        lookup(bucket_entries, shared_buckets, ["root"], "inner")
        .groupBy("text_id")
        .agg(
            collect_list(struct("tree", "root", is_crowded)).alias("regions"),
            F.sum("count").alias("centrality"),
        )
        .join(
            representatives.select("text_id", "doc_id", "n_shingles", "labels"),
            "text_id",
        )
    )


def _materialize_shingle_sets(
    members: DataFrame, texts: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Materialize the members' ``shingles``, dropping duplicate rows."""
    n_members = members.count()
    member_ids = broadcast_if_small(
        members.select("text_id"), n_members * _BYTES_PER_ID
    )
    member_texts = texts.join(member_ids, "text_id", "left_semi")
    sets = materialize(minhash.compute_shingle_sets(member_texts, forest.shingle_words))
    if sets.count() == n_members:
        return sets
    # Deduplicate, or a pair would be verified once per combination of its duplicate rows.
    distinct_sets = materialize(sets.distinct())
    release_tables(sets)
    return distinct_sets


def _pair_with_hubs(oversized_entries: DataFrame) -> DataFrame:
    """Pair each text with the most central member of its oversized buckets, often the original."""
    sort_key = struct(-col("centrality"), "n_shingles", "text_id")
    hubs = oversized_entries.groupBy("root").agg(F.min(sort_key).alias("leader"))
    # A much larger hub cannot match, and the join would replicate its set for every candidate.
    with_hubs = lookup(oversized_entries, hubs, ["root"]).filter(
        "leader.n_shingles <= 2 * n_shingles"
    )
    return (
        with_hubs.groupBy("text_id")
        .agg(F.min("leader")["text_id"])
        .toDF(*_TEXT_PAIR_KEY)
    )


def _find_neighbour_candidates(
    bucket_entries: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Sort each tree and scan it for candidates. Only oversized buckets may span partitions."""

    def scan_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        overlap = []
        for batch in record_batches:
            rows = pa.concat_batches([*overlap, batch])
            overlap = [rows[-forest.n_neighbours :]]
            yield _scan_sorted_neighbours(rows, forest)

    start = col("tree") * forest.root_depth + 1
    n_labels = forest.n_trees * forest.root_depth
    path = substring(concat("labels", "labels"), start, n_labels).alias("path")
    neighbours = (
        bucket_entries.select("root", path, "text_id", "n_shingles", "is_crowded")
        .repartitionByRange("root", when(col("is_crowded"), struct("path", "text_id")))
        .sortWithinPartitions("root", "path", "text_id")
        .mapInArrow(
            scan_partition,
            "text_id BIGINT, other BIGINT, n_equal BIGINT, is_crowded BOOLEAN",
        )
    )
    # Keep every neighbour from small buckets, but only the best one from oversized buckets.
    neighbour_key = when(~col("is_crowded"), col("other"))
    best = F.max(struct("n_equal", "other"))["other"].alias("best")
    return (
        neighbours.groupBy("text_id", neighbour_key)
        .agg(best)
        .select("text_id", "best")
        .toDF(*_TEXT_PAIR_KEY)
    )


def _scan_sorted_neighbours(
    rows: pa.RecordBatch, forest: LshForestConfig
) -> pa.RecordBatch:
    """Return the neighbours in each row's subtree that pass the size and signature filters."""
    ids, sizes, roots, is_crowded = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("text_id", "n_shingles", "root", "is_crowded")
    )
    paths = batches.flatten_bytes(rows["path"])[0].reshape(len(ids), -1)
    offsets, prefix_lengths = _compute_common_prefix_lengths(
        roots, paths, forest.n_neighbours
    )
    depths = np.maximum(
        np.sort(prefix_lengths, axis=0)[-forest.n_neighbours], forest.root_depth
    )

    matches = []
    for offset, prefix_length in zip(offsets, prefix_lengths):
        row_idx = np.flatnonzero(prefix_length >= depths)
        smaller, larger = np.sort([sizes[row_idx], sizes[row_idx + offset]], axis=0)
        row_idx = row_idx[100 * smaller >= forest.min_similarity_pct * larger]
        n_equal = (paths[row_idx] == paths[row_idx + offset]).sum(axis=1)
        matches.append(
            np.stack([row_idx, row_idx + offset, n_equal])[
                :, n_equal >= forest.min_equal_labels
            ]
        )
    matches = np.concatenate(matches, axis=1)
    row_idx, neighbour_idx, n_equal = matches[:, np.lexsort((-matches[2], matches[0]))]
    keep_mask = np.where(
        is_crowded[row_idx],
        batches.is_run_start(row_idx),
        ids[row_idx] > ids[neighbour_idx],
    )
    pairs = {"text_id": ids[row_idx], "other": ids[neighbour_idx], "n_equal": n_equal}
    return pa.record_batch({**pairs, "is_crowded": is_crowded[row_idx]}).filter(
        keep_mask
    )


def _compute_common_prefix_lengths(
    roots: np.ndarray, paths: np.ndarray, max_distance: int
) -> tuple[list[int], np.ndarray]:
    """Return row offsets within +/- ``max_distance`` and the common prefix lengths at each one."""
    prefix_matches = np.logical_and.accumulate(paths[:-1] == paths[1:], axis=1)
    lcp = prefix_matches.sum(axis=1) * (roots[:-1] == roots[1:])
    prefix_lengths = np.zeros((2, max_distance, len(roots)), np.int32)
    for distance in range(min(max_distance, len(roots) - 1)):
        prefix_lengths[0, distance, : len(lcp)] = prefix_lengths[
            1, distance, -len(lcp) :
        ] = lcp
        lcp = np.minimum(lcp[:-1], lcp[1:])
    offsets = [
        sign * distance for sign in (1, -1) for distance in range(1, max_distance + 1)
    ]
    return offsets, prefix_lengths.reshape(2 * max_distance, -1)


def _find_cross_component_candidates(
    sets: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Find candidate pairs across components (``part``) by prefix and positional filtering.

    With shingles ordered from rare to common, the overlap of two sets is bounded by the number of
    shingles either has remaining from the first one they share. Only a set's prefix, its rarest
    quarter, can therefore generate a candidate, and a text that merely quotes a common passage
    has only its own shingles in that prefix. See Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", WWW 2008.
    """
    sized_sets = sets.withColumn("size", F.size("shingles"))
    postings = sized_sets.select(
        "text_id", "part", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    by_frequency_desc = Window.partitionBy("text_id").orderBy(
        desc("count"), desc("shingle")
    )
    n_remaining = col("n_left").cast("bigint")
    size = col("size").cast("bigint")
    prefix_postings = materialize(
        lookup(postings, shared_shingles, ["shingle"], "inner")
        .select(*postings.columns, row_number().over(by_frequency_desc).alias("n_left"))
        .filter(100 * n_remaining >= forest.min_similarity_pct * size)
    )

    # Probe only with sets outside a shingle's largest component, to avoid self-joining it.
    component_stats = prefix_postings.groupBy("shingle", "part").agg(
        count("*").alias("n"), F.min(size).alias("size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        max_by("part", struct("n", "part")).alias("main_part"),
        F.min(size).alias("least"),
    )
    # Materialized because Spark cannot split a skewed key in two joins that share a shuffle.
    probes = materialize(
        lookup(prefix_postings, shingle_stats, ["shingle"])
        .filter("part != main_part")
        .filter(forest.is_enough(n_remaining, size + col("least")))
        .select("shingle", struct("text_id", "part", "size", "n_left").alias("seeker"))
    )
    can_match = forest.is_enough(
        least(n_remaining, "seeker.n_left"), size + col("seeker.size")
    )
    return (
        lookup(prefix_postings, probes, ["shingle"], "inner")
        .filter((col("part") != col("seeker.part")) & can_match)
        .select("text_id", "seeker.text_id")
        .toDF(*_TEXT_PAIR_KEY)
        .distinct()
    )


def _confirm(
    candidates: DataFrame, sets: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Return an edge for each candidate pair whose exact Jaccard similarity meets the threshold."""
    n_shared = F.size(array_intersect("shingles_1", "shingles_2")).cast("bigint")
    total_size = F.size("shingles_1") + F.size("shingles_2")
    is_match = bind_once(n_shared, lambda n: forest.is_enough(n, total_size))
    return materialize(_with_sets(candidates, sets).filter(is_match).select(*_EDGE_KEY))


def _with_sets(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each side's ``doc_id`` and shingles. The second side may be skewed, so it joins last."""
    pairs = candidates.filter("text_id_1 != text_id_2")
    columns = ("text_id", "doc_id", "shingles")
    for side in (1, 2):
        side_sets = sets.select(
            *(col(name).alias(f"{name}_{side}") for name in columns)
        )
        pairs = lookup(pairs, side_sets, [f"text_id_{side}"], "inner")
    return pairs
