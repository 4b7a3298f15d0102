"""Connected components and PageRank over many independent graphs, one per ``graph_key`` value.

Most graphs are small, and an iterative join would reshuffle all of them on every iteration.
Graphs within ``spark.plenaria.maxGroupRows`` are therefore shuffled once into bounded batches and
solved in memory with NumPy. Only larger graphs use iterative joins. Both code paths are exact.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from plenaria.scale import limits
from plenaria.scale.groups import GroupSizeSplit, split_by_group_size
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize, release_tables


def with_connected_component(
    rows: DataFrame,
    raw_edges: DataFrame,
    graph_key: Sequence[str],
    node_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` to ``rows``, holding the smallest node in each row's connected component.

    ``raw_edges`` has the ``graph_key`` columns and two endpoints, ``<node_col>_1`` and
    ``<node_col>_2``. Edges with a null endpoint are ignored. Paths may be of any length, and an
    isolated node is its own component.
    """
    if not graph_key:
        rows, raw_edges = (df.withColumn("_graph", lit(0)) for df in (rows, raw_edges))
        return with_connected_component(
            rows, raw_edges, ["_graph"], node_col, output_col
        ).drop("_graph")
    endpoints = (f"{node_col}_1", f"{node_col}_2")
    edges = raw_edges.select(
        *graph_key, greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = materialize(edges.filter("high != low"))
    split = split_by_group_size(edges, graph_key)
    star_edges = _apply_in_batches(
        split,
        graph_key,
        lambda batch: _connected_components_local(batch, graph_key),
        edges.schema,
    )
    if split.n_oversized:
        star_edges = star_edges.unionByName(
            _connected_components_distributed(split.oversized, graph_key)
        )
    roots = star_edges.select(
        *graph_key, col("high").alias(node_col), col("low").alias(output_col)
    )
    return lookup(rows, roots, [*graph_key, node_col]).withColumn(
        output_col, coalesce(output_col, node_col)
    )


def co_membership_pagerank(
    members: DataFrame,
    graph_key: Sequence[str],
    group_col: str,
    node_col: str,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Compute each node's PageRank ``score``, weighting edges by the number of shared groups.

    ``members`` has one row per group and node. Nodes that never share a group get no score. The
    edge list is never built: from each group, a node receives the sum of all contributions minus
    its own, so the cost is linear in the number of rows.
    """
    peer_counts = members.groupBy(*graph_key, group_col).agg(
        (count("*") - 1).alias("n_others")
    )
    shared_groups = peer_counts.filter("n_others > 0")
    memberships = materialize(
        lookup(
            members.select(*graph_key, group_col, node_col),
            shared_groups,
            [*graph_key, group_col],
            "inner",
        )
    )
    split = split_by_group_size(memberships, graph_key)
    pagerank_args = (graph_key, group_col, node_col, iterations, damping)
    schema = memberships.select(*graph_key, node_col).schema.add("score", "double")
    scores = _apply_in_batches(
        split, graph_key, lambda batch: _pagerank_local(batch, *pagerank_args), schema
    )
    if split.n_oversized:
        scores = scores.unionByName(
            _pagerank_distributed(materialize(split.oversized), *pagerank_args)
        )
    return scores


def _apply_in_batches(
    split: GroupSizeSplit,
    graph_key: Sequence[str],
    batch_fn: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    spark = split.ordinary.sparkSession
    n_full_batches = math.ceil(split.n_ordinary / limits.MAX_GROUP_ROWS.of(spark))
    n_batches = max(n_full_batches, spark.sparkContext.defaultParallelism)
    batched = split.ordinary.withColumn(
        "_batch", pmod(xxhash64(*graph_key), lit(n_batches))
    )
    return batched.groupBy("_batch").applyInArrow(batch_fn, schema)


def _dictionary_encode(
    table: pa.Table, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the distinct values of ``columns`` as integer codes in sort order.

    Return the code of each row and the index of the first row with each code.
    """
    codes = np.zeros(table.num_rows, dtype=np.int64)
    for column in columns:
        ranks = pc.rank(table[column], tiebreaker="dense").to_numpy().astype(np.int64)
        combined = codes * (table.num_rows + 1) + ranks
        _, first_indices, codes = np.unique(
            combined, return_index=True, return_inverse=True
        )
    return codes, first_indices


def _connected_components_local(edges: pa.Table, graph_key: Sequence[str]) -> pa.Table:
    """Map each node to the smallest node in its component, using hooking and pointer jumping."""
    columns = [*graph_key, "high"]
    endpoints = pa.concat_tables(
        edges.select([*graph_key, endpoint]).rename_columns(columns)
        for endpoint in ("high", "low")
    )
    codes, first_indices = _dictionary_encode(endpoints, columns)
    edge_roots = codes.reshape(2, -1)
    root = np.arange(len(first_indices))
    while (edge_roots[0] != edge_roots[1]).any():
        np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edge_roots = root[edge_roots]
    nodes = endpoints.take(first_indices)
    return nodes.append_column("low", nodes["high"].take(root))


def _connected_components_distributed(
    edges: DataFrame, graph_key: Sequence[str]
) -> DataFrame:
    """Map nodes to the smallest node in their component, using large-star and small-star steps.

    The number of iterations is polylogarithmic in the number of nodes.
    See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014.
    """

    def find_min_neighbors(current_edges: DataFrame) -> DataFrame:
        return current_edges.groupBy(*graph_key, "high").agg(
            F.min("low").alias("smallest")
        )

    while not _is_star_forest(edges, graph_key):
        parents = find_min_neighbors(edges).withColumnRenamed("high", "low")
        large_star_edges = materialize(
            lookup(edges, parents, [*graph_key, "low"])
            .select(*graph_key, "high", coalesce("smallest", "low").alias("low"))
            .distinct()
        )
        release_tables(edges)
        leaf = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
        edges = materialize(
            lookup(
                large_star_edges,
                find_min_neighbors(large_star_edges),
                [*graph_key, "high"],
            )
            .select(*graph_key, leaf.alias("high"), col("smallest").alias("low"))
            .distinct()
        )
        release_tables(large_star_edges)
    return edges


def _is_star_forest(edges: DataFrame, graph_key: Sequence[str]) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(
        *graph_key, posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy(*graph_key, "node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n_edges")
    )
    return degrees.filter("is_high = 1 AND n_edges > 1").isEmpty()


def _pagerank_local(
    memberships: pa.Table,
    graph_key: Sequence[str],
    group_col: str,
    node_col: str,
    iterations: int,
    damping: float,
) -> pa.Table:
    node_ids, first_indices = _dictionary_encode(memberships, [*graph_key, node_col])
    group_ids, _ = _dictionary_encode(memberships, [*graph_key, group_col])
    nodes = memberships.select([*graph_key, node_col]).take(first_indices)
    graph_ids, _ = _dictionary_encode(nodes, graph_key)
    weight = np.bincount(node_ids, memberships["n_others"].to_numpy())
    score = uniform = 1.0 / np.bincount(graph_ids)[graph_ids]
    for _ in range(iterations):
        contribution = (score / weight)[node_ids]
        incoming = np.bincount(group_ids, contribution)[group_ids] - contribution
        score = (1 - damping) * uniform + damping * np.bincount(node_ids, incoming)
    return nodes.append_column("score", pa.array(score))


def _pagerank_distributed(
    memberships: DataFrame,
    graph_key: Sequence[str],
    group_col: str,
    node_col: str,
    iterations: int,
    damping: float,
) -> DataFrame:
    weights = memberships.groupBy(*graph_key, node_col).agg(
        F.sum("n_others").alias("weight")
    )
    uniform = weights.groupBy(*graph_key).agg((1.0 / count("*")).alias("uniform"))
    nodes = lookup(weights, uniform, graph_key).withColumn("score", col("uniform"))
    contribution = col("score") / col("weight")
    next_score = (1 - damping) * col("uniform") + damping * F.sum(
        col("pooled") - contribution
    )
    checkpoint = nodes
    for _ in range(iterations):
        previous_checkpoint = checkpoint
        checkpoint = materialize(nodes)
        release_tables(previous_checkpoint)
        scored_memberships = lookup(memberships, checkpoint, [*graph_key, node_col])
        group_totals = scored_memberships.groupBy(*graph_key, group_col).agg(
            F.sum(contribution).alias("pooled")
        )
        nodes = (
            lookup(scored_memberships, group_totals, [*graph_key, group_col])
            .groupBy(*graph_key, node_col, "weight", "uniform")
            .agg(next_score.alias("score"))
        )
    return nodes.select(*graph_key, node_col, "score")
