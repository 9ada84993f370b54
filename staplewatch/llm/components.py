"""Distributed connected components over an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplewatch.llm.staging import Scratch

EDGES_PER_TASK = 1_000_000


def connected_components(
    input_edges: DataFrame, scratch: Scratch, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component.

    ``input_edges`` has two id columns. Each task contracts a bounded partition of the edges into
    stars. Large-star and small-star steps then merge these until they form a star forest. The
    number of iterations is roughly logarithmic in the size of the largest component.
    """
    endpoints = F.greatest(*input_edges.columns).alias("node"), F.least(
        *input_edges.columns
    ).alias("root")
    edges = scratch.store(input_edges.select(*endpoints).filter("node != root"))
    while True:
        num_tasks = edges.count() // links_per_task + 1
        contracted = edges.repartition(num_tasks).mapInArrow(
            _contract_edges, "node long, root long"
        )
        edges = scratch.store(contracted)
        if num_tasks == 1 or _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges, scratch), scratch)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges so each node points to the smallest id in its component."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    ids, edges = np.unique(np.hstack(endpoints).astype(np.int64), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(ids))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = ids != ids[root]
    yield pa.record_batch({"node": ids[is_non_root], "root": ids[root][is_non_root]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and never appears as a ``root``."""
    roles = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_node)")
    conflicts = roles.groupBy("id").agg(
        F.expr("any(is_node) AND count(*) > 1 AS tangled")
    )
    return conflicts.filter("tangled").isEmpty()


def _compute_min_roots(edges: DataFrame, scratch: Scratch) -> DataFrame:
    return scratch.store(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Redirect each edge from its root to that root's own minimum root, if it has one."""
    min_roots = _compute_min_roots(edges, scratch).withColumnRenamed("node", "root")
    rewired = edges.join(min_roots, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )
    return scratch.store(rewired)


def _small_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Attach each node and all its other roots to its minimum root."""
    joined = edges.join(_compute_min_roots(edges, scratch), "node")
    rewired = joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
    return scratch.store(rewired.distinct())
