"""Helpers for running NumPy code over a task's Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

CHUNK_BYTES = 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = "4m"


def iter_chunk_slices(
    values: pa.Array, size: int = CHUNK_BYTES, row_bytes: int = 256
) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary array, each about ``size`` bytes plus at most one value.

    Each value adds ``row_bytes`` of overhead to its length, which also bounds the row count of a slice.
    For list arrays, each element counts as one byte.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    chunk_ids = (np.cumsum(lengths) - lengths) // size
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    of: str = "text",
    **chunk_options: int,
) -> Column:
    """Apply ``func`` to a text or id column in chunks, as an Arrow UDF. Only that column is sent to Python."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[chunk_slice])
                for chunk_slice in iter_chunk_slices(texts, **chunk_options)
            ]
        )

    _limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not copy it into a pushed-down filter and run it twice.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(col(of))


def map_text_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a limited batch size, for rows that contain full texts or are similarly wide."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[np.ndarray]:
    """Rebatch integer batches, sorted by their first column, so rows with the same key stay together.

    Each yielded matrix has one row per input column. All but the last are emitted after reading at least
    ``min_rows`` more input rows.
    """
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        row_count += batch.num_rows
        if row_count >= min_rows:
            matrix = np.hstack(buffer)
            last_key_start = np.searchsorted(matrix[0], matrix[0, -1])
            yield matrix[:, :last_key_start]
            buffer = [matrix[:, last_key_start:]]
            row_count = 0
    if buffer:
        yield np.hstack(buffer)


def sum_vectors(df: DataFrame, *keys: str) -> DataFrame:
    """Sum the ``vector`` column element-wise per key. The shuffle distributes the elements across all tasks."""
    elements_df = df.select(*keys, posexplode("vector").alias("position", "value"))
    totals_df = elements_df.groupBy(*keys, "position").agg(
        F.sum("value").alias("value")
    )
    sorted_elements = sort_array(collect_list(struct("position", "value")))
    return totals_df.groupBy(*keys).agg(sorted_elements["value"].alias("vector"))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, unless a limit is already configured.

    By default, a batch of texts takes tens of megabytes. It is copied several times, in JVM off-heap memory
    and in the Python worker, and neither process releases that memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)
