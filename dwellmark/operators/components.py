"""Connected components using the alternating large-star/small-star algorithm.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is polylogarithmic in the longest path length, and the edge count never grows. Between
iterations each task also collapses the edges in its own partition, so most small components
converge immediately. Converged components are excluded from later iterations.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dwellmark.functions.sql import named_columns
from dwellmark.operators.cleaning import drop_missing_rows
from dwellmark.operators.joins import materialize_lookup
from dwellmark.operators.reshape import union_by_name
from dwellmark.storage.workspace import checkpoint

# Bounds memory per task: about two million edges at Spark's default Arrow batch size.
BATCHES_PER_COLLAPSE = 200


def edges_by_key(
    df: DataFrame, node_expr: str, key_columns: Sequence[str]
) -> DataFrame:
    """Build ``(node, root)`` edges between nodes that share a key, ignoring keys that contain a null.

    Each node links only to the key's minimum node, so a key with n nodes produces n - 1 edges.
    """
    nodes_df = drop_missing_rows(df.selectExpr(*key_columns, f"{node_expr} AS node"))
    bounds_df = nodes_df.groupBy(*key_columns).agg(
        *named_columns(root="min(node)", highest="max(node)")
    )
    shared_keys_df = materialize_lookup(
        bounds_df.filter("root < highest").drop("highest")
    )
    return (
        nodes_df.join(shared_keys_df, list(key_columns))
        .filter("node > root")
        .selectExpr("node", "root")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its ``root``, the minimum node in its component, given bigint ``(node, root)`` edges.

    The root itself has no row in the output.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    edges = _collapse_within_partitions(oriented_edges)
    converged_edges = []
    while not (non_star_nodes := _non_star_nodes(edges)).isEmpty():
        non_star_endpoints = _edge_endpoints(edges).join(
            non_star_nodes, "member", "left_semi"
        )
        active_roots = materialize_lookup(non_star_endpoints.select("root").distinct())
        converged_edges.append(edges.join(active_roots, "root", "left_anti"))
        edges = _collapse_within_partitions(
            _small_star(_large_star(edges.join(active_roots, "root", "left_semi")))
        )
    return union_by_name([edges, *converged_edges])


def local_component_roots(n_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Compute in memory the root of each node in ``0..n_nodes - 1`` from a (2, n_edges) array of endpoints."""
    parent = np.arange(n_nodes)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return parent


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy(*named_columns(via="node")).agg(
        *named_columns(lowest="min(root)")
    )
    joined_edges = edges.withColumnRenamed("root", "via").join(
        materialize_lookup(min_neighbours), "via", "left"
    )
    return checkpoint(
        joined_edges.selectExpr("node", "coalesce(lowest, via) AS root").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = materialize_lookup(
        edges.groupBy("node").agg(*named_columns(lowest="min(root)"))
    )
    return edges.join(min_neighbours, "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return one row per edge endpoint, as a ``member`` of the star centred on the edge's root."""
    return edges.selectExpr(
        "root", "stack(2, node, true, root, false) AS (member, has_root)"
    )


def _non_star_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes that have multiple roots or are both child and root. A star with no such nodes has converged."""
    flags = (
        _edge_endpoints(edges)
        .groupBy("member")
        .agg(*named_columns(is_joint="bool_or(has_root) AND count(*) > 1"))
    )
    return materialize_lookup(flags.filter("is_joint").select("member"))


def _collapse_within_partitions(edges: DataFrame) -> DataFrame:
    """Replace each chunk of a partition's edges with star graphs that preserve connectivity."""

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_COLLAPSE)):
            endpoints = np.concatenate(pa.Table.from_batches(chunk).columns)
            nodes, endpoint_indexes = np.unique(endpoints, return_inverse=True)
            roots = nodes[
                local_component_roots(len(nodes), endpoint_indexes.reshape(2, -1))
            ]
            yield pa.record_batch(
                {"node": nodes[roots < nodes], "root": roots[roots < nodes]}
            )

    return checkpoint(
        edges.distinct().mapInArrow(collapse_batches, "node bigint, root bigint")
    )
