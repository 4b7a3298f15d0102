"""K-means on sparse unit vectors, deterministic regardless of partitioning.

Each point has ``features`` and their ``values``. Values are fixed-point integers (millionths), so
sums are exact in any order. Centroids are initialised from the points with the lowest ``draw``.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

N_FEATURES = 2**18
FIXED_POINT_SCALE = 10**6

_START_POINTS = 4000
_INIT_MAX_FEATURES = 200
_INIT_OVERSAMPLING_FACTOR = 4


class Centroids(NamedTuple):
    """Sorted indices of the features used by any centroid, and one row of values per centroid."""

    features: np.ndarray
    values: np.ndarray


class _Points(NamedTuple):
    n_points: int
    owners: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, features: pa.Array, values: pa.Array) -> "_Points":
        point_indices = np.repeat(
            np.arange(len(features)), pc.list_value_length(features)
        )
        flattened = (pc.list_flatten(lists).to_numpy() for lists in (features, values))
        return cls(len(features), point_indices, *flattened)

    def closeness(self, centroids: Centroids) -> np.ndarray:
        """Return a centroid-by-point matrix of the point's squared norm minus squared distance."""
        columns = np.full(N_FEATURES, len(centroids.features))
        columns[centroids.features] = np.arange(len(centroids.features))
        columns, values = columns[self.features], 2 * self.values / FIXED_POINT_SCALE
        return np.array(
            [
                np.bincount(self.owners, centroid[columns] * values, self.n_points)
                - centroid @ centroid
                for centroid in np.pad(centroids.values, [(0, 0), (0, 1)])
            ]
        )

    def totals(self, clusters: np.ndarray) -> pa.Table:
        """Sum values by ``cluster`` and ``feature``; feature -1 holds the scaled point count."""
        entries = {
            "cluster": np.append(clusters[self.owners], clusters),
            "feature": np.append(self.features, np.full(self.n_points, -1)),
            "total": np.append(self.values, np.full(self.n_points, FIXED_POINT_SCALE)),
        }
        grouped = pa.table(entries).group_by(["cluster", "feature"], use_threads=False)
        return grouped.aggregate([("total", "sum")]).rename_columns(list(entries))


def fit(points: DataFrame, k: int, seed: int, tolerance: float = 1e-4) -> Centroids:
    """Fit up to ``k`` centroids, iterating until the mean squared distance converges."""
    centroids = _init_centroids(points, k, seed)
    objective = -np.inf
    while len(centroids.features):
        prev_objective = objective
        centroids, sizes = _compute_centroids(
            _collect_cluster_totals(points, centroids)
        )
        objective = np.average(np.square(centroids.values).sum(axis=1), weights=sizes)
        if objective - prev_objective < tolerance:
            break
    return centroids


def assign_cluster(centroids: Centroids) -> Column:
    """Return a column with the index of each point's nearest centroid."""

    @arrow_udf("bigint")
    def find_nearest_centroid(features: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            _Points.of(features, values).closeness(centroids).argmax(axis=0)
        )

    return find_nearest_centroid("features", "values")


def _collect_cluster_totals(points: DataFrame, centroids: Centroids) -> pa.Table:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_points = _Points.of(*batch.columns)
            yield from batch_points.totals(
                batch_points.closeness(centroids).argmax(axis=0)
            ).to_batches()

    schema = "cluster BIGINT, feature BIGINT, total BIGINT"
    partial_sums = points.select("features", "values").mapInArrow(
        compute_partial_sums, schema
    )
    return partial_sums.groupBy("cluster", "feature").sum("total").toArrow()


def _compute_centroids(totals: pa.Table) -> tuple[Centroids, np.ndarray]:
    """Return the centroids and sizes of the non-empty clusters."""
    (clusters, rows), (features, columns) = (
        np.unique(column.to_numpy(), return_inverse=True)
        for column in totals.columns[:2]
    )
    sums = np.zeros((len(clusters), len(features)))
    sums[rows, columns] = totals.column(2).to_numpy()
    return (
        Centroids(features[1:], sums[:, 1:] / sums[:, :1]),
        sums[:, 0] / FIXED_POINT_SCALE,
    )


def _init_centroids(points: DataFrame, k: int, seed: int) -> Centroids:
    """Over-cluster a bounded sample, truncated to its top features, then merge down to ``k``.

    With only ``k`` initial centroids, k-means often merges two true clusters and splits a third.
    """
    top_features = [
        F.slice(name, 1, _INIT_MAX_FEATURES).alias(name)
        for name in ("features", "values")
    ]
    # Find the cutoff from the draw column alone; otherwise every task would send a full sample.
    (max_draw,) = (
        points.select("draw")
        .orderBy("draw")
        .limit(_START_POINTS)
        .agg(F.max("draw"))
        .first()
    )
    candidates = points.filter(col("draw") <= max_draw).select("draw", *top_features)
    sample_table = candidates.orderBy("draw").limit(_START_POINTS).toArrow()
    if not sample_table.num_rows:
        return Centroids(np.zeros(0, int), np.zeros((1, 0)))
    sample = _Points.of(sample_table["features"], sample_table["values"])
    n_clusters = min(k * _INIT_OVERSAMPLING_FACTOR, sample.n_points)
    clusters = np.random.default_rng(seed).permutation(sample.n_points) % n_clusters
    prev_objective = -np.inf
    while True:
        centroids, sizes = _compute_centroids(sample.totals(clusters))
        similarity = sample.closeness(centroids)
        clusters = similarity.argmax(axis=0)
        objective = similarity.max(axis=0).mean()
        if objective - prev_objective < 1e-4:
            return centroids._replace(
                values=_merge_clusters(centroids.values, sizes, k)
            )
        prev_objective = objective


def _merge_clusters(centroids: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """Merge clusters using Ward's criterion until at most ``k`` remain.

    Each group is a vector holding the sizes of its member clusters and 0 elsewhere.
    """
    gram_matrix = centroids @ centroids.T
    groups = list(np.diag(sizes))

    def ward_cost(pair: tuple[int, int]) -> float:
        a, b = (groups[index] for index in pair)
        difference = a / a.sum() - b / b.sum()
        return difference @ gram_matrix @ difference / (1 / a.sum() + 1 / b.sum())

    while len(groups) > k:
        first, second = min(combinations(range(len(groups)), 2), key=ward_cost)
        groups[first] = groups[first] + groups.pop(second)
    return np.array([group / group.sum() @ centroids for group in groups])
