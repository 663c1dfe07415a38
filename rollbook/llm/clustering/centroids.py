"""Lloyd's algorithm in integer arithmetic, so results are independent of partitioning and task retries.

In each iteration, a block's bounding box is used to prune the candidate centroids. With a single candidate, the
whole block is summed at once; otherwise its vectors are compared with the candidates. Each task emits one partial
sum per cluster, and only the aggregates for the new centroids are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    forall,
    greatest,
    least,
    lit,
    sha2,
    transform,
    when,
)

from rollbook.llm.clustering.zones import VECTORS_PER_BLOCK, build_blocks, read_blocks
from rollbook.operators.columns import with_pushdown_barrier
from rollbook.outputs.scratch import materialize, staging_scope
from rollbook.session import create_local_df

_SUMS_SCHEMA = "cluster bigint, position bigint, value decimal(38, 0)"
_MEMBERS_SCHEMA = "id bigint, cluster int, distance bigint"
_CLUSTERS_SCHEMA = "cluster int, centroid array<bigint>, size bigint, cluster_inertia bigint, inertia bigint"
_BLOCKS_PER_BATCH = 64


class ClusteringResult(NamedTuple):
    """Cluster assignments and per-cluster statistics.

    ``members`` has each vector's ``id``, ``cluster`` and squared ``distance``. ``clusters`` has one row per
    ``cluster``, including empty ones, with its ``centroid``, its ``size``, and the sum of squared distances within
    the cluster (``cluster_inertia``) and across all clusters (``inertia``). Values that overflow 64 bits are null.
    """

    members: DataFrame
    clusters: DataFrame


def quantize_dense_vector(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, clamped to 64 bits; null or non-finite ones become null."""
    limit = float(2**63)

    def quantize(component: Column) -> Column:
        clamped = greatest(
            least(component.cast("double") * scale, lit(limit)), lit(-limit)
        )
        return when(F.abs(component) < math.inf, floor(clamped))

    return transform(vector, quantize)


def cluster_vectors(
    vectors_df: DataFrame,
    dimensions: int,
    k: int,
    rounds: int,
    seed: int = 0,
    block_vectors: int = VECTORS_PER_BLOCK,
) -> ClusteringResult:
    """Run k-means on rows with an integer ``id`` and an integer array ``vector``.

    Centroids 0 to ``k - 1`` are initialized to the vectors with the smallest SHA-256 of ``<seed>:<id>``; fewer
    than ``k`` vectors give fewer centroids. Each iteration assigns every vector to the nearest centroid, breaking
    ties by lowest index, and updates each non-empty cluster's centroid to the floor of its mean. A final
    assignment step follows.

    Vectors that are null, contain a null or have a length other than ``dimensions`` are excluded. Rows are not
    deduplicated. Ids need not be unique, and null ids sort last during initialization. Other columns are ignored.
    If there are no valid vectors, both results are empty.
    """
    if min(dimensions, k, block_vectors) < 1 or rounds < 0:
        raise ValueError(
            "dimensions, k and block_vectors must be at least 1, and rounds at least 0"
        )
    spark = vectors_df.sparkSession
    typed_df = vectors_df.select(
        col("id").cast("bigint"),
        with_pushdown_barrier(vector=col("vector").cast("array<bigint>")),
    )
    is_valid = (F.size("vector") == dimensions) & forall(
        "vector", lambda component: component.isNotNull()
    )
    with staging_scope(spark) as persist_result:
        valid_df = materialize(typed_df.filter(is_valid))
        blocks_df = build_blocks(valid_df, dimensions, block_vectors)
        centroids = refine_centroids(
            blocks_df, _init_centroids(valid_df, k, seed), rounds
        )
        members_df = persist_result(assign(blocks_df, centroids))
    return ClusteringResult(
        members_df,
        create_local_df(
            spark, _summarize_clusters(members_df, centroids), _CLUSTERS_SCHEMA
        ),
    )


def refine_centroids(
    blocks_df: DataFrame, centroids: np.ndarray, rounds: int
) -> np.ndarray:
    """Return the centroids after ``rounds`` iterations, stopping early once they converge."""
    for _ in range(rounds):
        partial_sums_df = blocks_df.mapInArrow(
            partial(_sum_clusters, centroids), _SUMS_SCHEMA
        )
        sums = {
            row[:2]: int(row[2])
            for row in partial_sums_df.groupBy("cluster", "position")
            .sum("value")
            .collect()
        }
        new_centroids = centroids.copy()
        for cluster, position in np.ndindex(centroids.shape):
            if size := sums.get((cluster, centroids.shape[1])):
                new_centroids[cluster, position] = sums[cluster, position] // size
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids


def assign(blocks_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign each vector to its nearest centroid and return the ``members`` rows.

    The centroids may have been fitted on another table.
    """
    return blocks_df.mapInArrow(partial(_assign_clusters, centroids), _MEMBERS_SCHEMA)


def _init_centroids(vectors_df: DataFrame, k: int, seed: int) -> np.ndarray:
    sample_key = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
    sampled_vectors = [
        row.vector
        for row in vectors_df.orderBy(sample_key.asc_nulls_last(), "vector")
        .limit(k)
        .collect()
    ]
    return (
        np.array(sampled_vectors, np.int64)
        if sampled_vectors
        else np.empty((0, 0), np.int64)
    )


def _sum_clusters(
    centroids: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's component sums per cluster, with the vector count in one extra trailing position."""
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for block in read_blocks(batches):
        candidates = block.candidates(centroids)
        if len(candidates) == 1:
            sums[candidates[0]] += block.total()
            continue
        clusters, _ = block.nearest(centroids, candidates)
        for cluster in np.unique(clusters):
            sums[cluster] += block.total(clusters == cluster)
    clusters, positions = np.indices(sums.shape).reshape(2, -1)
    values = pa.array(map(int, sums.ravel()), pa.decimal128(38, 0))
    yield pa.record_batch({"cluster": clusters, "position": positions, "value": values})


def _assign_clusters(
    centroids: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for blocks in batched(read_blocks(batches), _BLOCKS_PER_BATCH):
        assignments = [
            block.nearest(centroids, block.candidates(centroids)) for block in blocks
        ]
        clusters, distances = map(np.concatenate, zip(*assignments, strict=True))
        overflow_mask = distances > np.iinfo(np.int64).max
        yield pa.record_batch(
            {
                "id": pa.concat_arrays([block.ids for block in blocks]),
                "cluster": clusters.astype(np.int32),
                "distance": pa.array(
                    np.where(overflow_mask, 0, distances).astype(np.int64),
                    mask=overflow_mask,
                ),
            }
        )


def _summarize_clusters(
    members_df: DataFrame, centroids: np.ndarray
) -> Iterator[tuple]:
    """Yield the rows of ``ClusteringResult.clusters``."""
    distance = coalesce(col("distance").cast("decimal(28, 0)"), expr(f"{2**63}BD"))
    totals = members_df.groupBy("cluster").agg(count("*"), F.sum(distance)).collect()
    stats_by_cluster = {
        cluster: (size, int(inertia)) for cluster, size, inertia in totals
    }
    total_inertia = sum(inertia for _, inertia in stats_by_cluster.values())
    for cluster, centroid in enumerate(centroids.tolist()):
        size, inertia = stats_by_cluster.get(cluster, (0, 0))
        yield cluster, centroid, size, *(
            total if total < 2**63 else None for total in (inertia, total_inertia)
        )
