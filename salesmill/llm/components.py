"""Connected components via alternating large-star/small-star (Kiveris et al., 2014), run entirely on the executors."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmill.llm.arrays import Batches, columns
from salesmill.llm.corpus import checkpoint_and_cleanup

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given ``(node, root)`` edges, return each node with the smallest node in its component as its ``root``.

    The smallest node of a component has no row of its own. Before each iteration, every task contracts its edges
    locally, which eliminates most iterations.
    """
    edges = checkpoint_and_cleanup(edges)
    while True:
        num_tasks = max(math.ceil(edges.count() / links_per_task), 1)
        edges = checkpoint_and_cleanup(
            edges.coalesce(num_tasks).mapInArrow(
                partial(_contract_edges, links_per_task), EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star_step(_large_star_step(edges))


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    roots = np.arange(len(nodes))
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _contract_edges(flush_threshold: int, batches: Batches) -> Batches:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) > flush_threshold:
            yield build_star_edges(
                *columns(pa.concat_batches(buffered), "node", "root")
            )
            buffered = []
    if buffered:
        yield build_star_edges(*columns(pa.concat_batches(buffered), "node", "root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    violations = (
        endpoints.groupBy("id")
        .agg(F.expr("any(has_root) AND count(*) > 1").alias("tangled"))
        .filter("tangled")
    )
    return violations.count() == 0


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return checkpoint_and_cleanup(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return checkpoint_and_cleanup(
        edges.join(min_roots, "root", "left").selectExpr(
            "node", "nvl(lowest, root) AS root"
        )
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_roots = _min_root_per_node(edges)
    rewired_edges = (
        edges.join(min_roots, "node")
        .filter("root != lowest")
        .selectExpr("root AS node", "lowest AS root")
    )
    return checkpoint_and_cleanup(rewired_edges.union(min_roots).distinct())
