"""Distributed connected components for graphs too large for a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.support.tables import join_lookup
from martwright.llm.support.tasks import map_partitions
from martwright.storage.scratch import ScratchDir

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to `n_nodes` - 1."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def connected_components(
    edges: DataFrame, scratch: ScratchDir, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Roots themselves have no row.

    `edges` has two node columns. Each iteration reduces every task's edges to star graphs, then
    rewires edges to the smallest node known at either endpoint, until the stars are disjoint.
    Path lengths halve per iteration, and the edges of a large star stay spread over many tasks.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _reduce_to_star_edges(buffer)
                buffer = []
        if buffer:
            yield _reduce_to_star_edges(buffer)

    edges = scratch.materialize(edges.toDF("node", "root"))
    while True:
        n_tasks = max(1, math.ceil(edges.count() / links_per_task))
        stars = scratch.materialize(
            map_partitions(edges.repartition(n_tasks), reduce_partition, EDGE_SCHEMA)
        )
        if _are_stars_disjoint(stars):
            return stars
        edges = scratch.materialize(_propagate_min_roots(stars, scratch))


def _reduce_to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.concat_batches(batches).columns]
    )
    nodes, inverse = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *inverse.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Check that no node has multiple roots or is both a leaf and a root."""
    endpoints = stars.selectExpr("stack(2, node, true, root, false) AS (end, is_leaf)")
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("uses")
    )
    return degrees.filter("is_leaf AND uses > 1").count() == 0


def _propagate_min_roots(stars: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Connect each node's other roots to its minimum root, and apply one pointer-jumping step."""
    min_roots = scratch.materialize(
        stars.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    edges = join_lookup(stars, F.col("node"), min_roots, "node")
    edges = join_lookup(edges, F.col("root"), min_roots.toDF("node", "above"), "node")
    src = F.expr("if(root = lowest, node, lowest)")
    dst = F.coalesce("above", "root")
    rewired = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return rewired.filter("node != root").distinct()
