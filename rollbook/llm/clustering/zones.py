"""Group vectors into blocks along a Hilbert curve, with a bounding box (zone map) per block.

Blocks are materialized once to shared storage and read back on every later pass, which avoids shuffling
vectors or relying on a cache that executor loss would evict. Components are stored as offsets from the
bounding box's lower corner, in the narrowest integer type that fits, and pass through the JVM as opaque binary.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, posexplode, stddev_pop

from rollbook.llm.batches import map_text_batches
from rollbook.llm.clustering.hilbert import hilbert_keys
from rollbook.llm.words import to_binary_array
from rollbook.outputs.scratch import materialize

VECTORS_PER_BLOCK = 256

_BLOCKS_SCHEMA = (
    "ids array<bigint>, offsets binary, low array<bigint>, high array<bigint>"
)
_KEY_BITS = 128
_GRID_STDDEVS = 4
_COMPONENTS_PER_TASK = 2**23
_MIN_VECTORS_PER_TASK = 4096


@dataclass(frozen=True)
class VectorBlock:
    """A block of nearby ``vectors``, one per row, with per-dimension minimum and maximum bounds."""

    ids: pa.Array
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def candidates(self, centroids: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the centroids that could be nearest to a point in the bounding box.

        The *anchor* is the centroid with the smallest maximum distance to the box. Another centroid is pruned
        if its minimum distance to the box exceeds that, or if even its most favourable corner is
        closer to the anchor. Both tests are strict, so centroids that could tie are never pruned.
        """
        low, high, centroids = self._exact(centroids, self.low, self.high, centroids)
        min_distances = _squares(
            centroids - np.minimum(np.maximum(centroids, low), high)
        )
        max_distances = _squares(np.maximum(centroids - low, high - centroids))
        anchor = centroids[max_distances.argmin()]
        corners = np.where(centroids > anchor, high, low)
        not_dominated = _squares(corners - centroids) <= _squares(corners - anchor)
        return np.flatnonzero((min_distances <= max_distances.min()) & not_dominated)

    def nearest(
        self, centroids: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest candidate and its squared distance. Ties go to the first candidate."""
        if self._distance_bound(centroids) < 2**53:
            # float64 represents all these integers and their partial sums exactly, and multiplies much faster.
            vectors, selected = self.vectors.astype(float), centroids[
                candidates
            ].astype(float)
            partial_dists = _squares(selected)[:, None] - 2 * selected @ vectors.T
            return candidates[partial_dists.argmin(axis=0)], (
                _squares(vectors) + partial_dists.min(axis=0)
            ).astype(np.int64)
        vectors, centroids = self._exact(centroids, self.vectors, centroids)
        distances = np.stack(
            [_squares(vectors - centroids[index]) for index in candidates]
        )
        return candidates[distances.argmin(axis=0)], distances.min(axis=0)

    def total(self, members: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the sum of the selected vectors with their count appended, as Python integers."""
        (vectors,) = self._exact(self.low, self.vectors[members])
        return np.append(vectors.sum(axis=0), len(vectors)).astype(object)

    def _exact(self, points: np.ndarray, *arrays: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cast the arrays to Python integers if a squared distance from the box to ``points`` could overflow int64."""
        return (
            arrays
            if self._distance_bound(points) < 2**63
            else tuple(array.astype(object) for array in arrays)
        )

    def _distance_bound(self, points: np.ndarray) -> int:
        max_abs = max(
            int(self.high.max()),
            int(points.max()),
            -int(self.low.min()),
            -int(points.min()),
        )
        return (2 * max_abs) ** 2 * len(self.low)


def build_blocks(
    vectors: DataFrame, dimensions: int, block_vectors: int = VECTORS_PER_BLOCK
) -> DataFrame:
    """Sort (``id``, ``vector``) rows by Hilbert key and materialize them as blocks. Scans the input three times.

    The grid is standardized by each dimension's mean and standard deviation, so an outlier cannot force all
    other vectors into one cell. Range partitioning on both key and id avoids skew from duplicate vectors.
    """
    components = vectors.select(posexplode("vector").alias("position", "value"))
    moments = (
        components.groupBy("position")
        .agg(avg("value"), stddev_pop("value"), F.count("*"))
        .collect()
    )
    _, means, stddevs, counts = np.array(sorted(moments) or [(0, 0, 0, 0)]).T
    bits = min(8, math.ceil(_KEY_BITS / dimensions))
    sort_key = arrow_udf(
        lambda list_array: _compute_sort_keys(list_array, means, stddevs, bits),
        "binary",
    )("vector")

    num_rows = int(counts[0])
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        math.ceil(num_rows * dimensions / _COMPONENTS_PER_TASK),
        min(parallelism, num_rows // _MIN_VECTORS_PER_TASK),
    )
    keyed_df = vectors.select(sort_key.alias("key"), "id", "vector")
    sorted_df = (
        keyed_df.repartitionByRange(num_partitions, "key", "id")
        .sortWithinPartitions("key", "id")
        .drop("key")
    )
    return materialize(
        map_text_batches(
            sorted_df, partial(_split_into_blocks, block_vectors), _BLOCKS_SCHEMA
        )
    )


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[VectorBlock]:
    """Decode one partition of ``build_blocks`` output into ``VectorBlock`` objects."""
    for batch in batches:
        for ids, offsets, *corners in zip(*batch.columns, strict=True):
            low, high = (corner.values.to_numpy() for corner in corners)
            yield VectorBlock(
                ids.values,
                _unpack_vectors(offsets.as_buffer(), len(ids), low),
                low,
                high,
            )


def _compute_sort_keys(
    list_array: pa.Array, means: np.ndarray, stddevs: np.ndarray, bits: int
) -> pa.Array:
    normalized = (_to_matrix(list_array) - means) / (
        _GRID_STDDEVS * np.maximum(stddevs, 1)
    ) + 0.5
    keys = hilbert_keys(np.clip(normalized * 2**bits, 0, 2**bits - 1), bits)
    return to_binary_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])


def _split_into_blocks(
    block_vectors: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_matrix(batch["vector"])
        starts = np.arange(0, len(vectors), block_vectors)
        id_offsets = np.append(starts, len(vectors))
        corner_offsets = np.arange(len(starts) + 1)
        yield pa.record_batch(
            {
                "ids": pa.ListArray.from_arrays(
                    pa.array(id_offsets, pa.int32()), batch["id"]
                ),
                "offsets": pa.array(
                    map(_pack_vectors, np.split(vectors, starts[1:])), pa.binary()
                ),
                "low": _to_list_array(
                    np.minimum.reduceat(vectors, starts), corner_offsets
                ),
                "high": _to_list_array(
                    np.maximum.reduceat(vectors, starts), corner_offsets
                ),
            }
        )


def _pack_vectors(vectors: np.ndarray) -> bytes:
    """Encode vectors as offsets from their minimum. Offsets over 63 bits wrap, which ``_unpack_vectors`` reverses."""
    offsets = (vectors - vectors.min(axis=0)).astype(np.uint64)
    return offsets.astype(np.min_scalar_type(offsets.max()).newbyteorder("<")).tobytes()


def _unpack_vectors(packed: pa.Buffer, count: int, low: np.ndarray) -> np.ndarray:
    offsets = np.frombuffer(packed, f"<u{packed.size // (count * len(low))}")
    return low + offsets.reshape(count, -1).astype(np.int64)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray, row_offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(row_offsets * matrix.shape[1], pa.int32()), matrix.ravel()
    )


def _squares(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)
