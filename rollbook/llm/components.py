"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode

from rollbook.llm.batches import rebatch_by_key
from rollbook.operators.joins import SideTable
from rollbook.outputs.scratch import materialize

EDGES_SCHEMA = "node bigint, parent bigint"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return every non-root ``node`` with the smallest node of its component as ``parent``.

    Each of the ``edges`` must point from a ``node`` to a smaller ``parent``. Two steps alternate until the
    graph is a star forest: pointer jumping to each parent's smallest parent, and contraction of the edges
    within each partition. Edges are partitioned by their larger endpoint, so a huge star causes no skew.
    """
    forest = materialize(edges)
    while not _is_star_forest(forest):
        num_edges = forest.count()
        partitioned_df = (
            _jump_pointers(forest, num_edges)
            .repartition(math.ceil(num_edges / links_per_task), "node")
            .sortWithinPartitions("node")
        )
        forest = materialize(
            partitioned_df.mapInArrow(
                lambda batches: _contract_edges(batches, links_per_task), EDGES_SCHEMA
            )
        )
    return forest.distinct()


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find over index pairs. ``roots`` maps each index to the smallest index in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_star_edges(ends: np.ndarray) -> pa.RecordBatch:
    """Return a minimal set of star edges with the same connectivity as ``ends``, which has one edge per column."""
    nodes, indices = np.unique(ends.ravel(), return_inverse=True)
    parents = nodes[union_sets(np.arange(len(nodes)), *np.split(indices, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
    )


def _contract_edges(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    return map(build_star_edges, rebatch_by_key(batches, batch_size))


def _jump_pointers(forest: DataFrame, num_edges: int) -> DataFrame:
    grandparents = (
        forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined_df = SideTable.of_numbers(grandparents, num_edges).join_to(
        forest, ["parent"], spread_by="node"
    )
    return joined_df.select("node", coalesce("grandparent", "parent").alias("parent"))


def _is_star_forest(forest: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = forest.select(explode(array("node", "parent")).alias("end"), "parent")
    return (
        endpoints.groupBy("end")
        .agg((F.min("parent") != F.max("parent")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )
