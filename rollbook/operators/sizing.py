"""DataFrame size estimation and partition count tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from rollbook.operators.columns import quote_identifier

ROW_OVERHEAD_BYTES = 32

_SMALL_INPUT_BYTES_PER_CORE = 3 * 2**20
_MIN_BYTES_PER_TASK = 192 * 2**10


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate without running a job. For file sources this is the compressed size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_memory_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that estimates the uncompressed in-memory size of the rows."""
    row_json = f"to_json(struct({', '.join(map(quote_identifier, columns))}), map('ignoreNullFields', 'false'))"
    return expr(f"coalesce(sum(octet_length({row_json}) + {ROW_OVERHEAD_BYTES}), 0)")


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_plan_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_task_count(df: DataFrame, share: float = 1.0) -> int:
    """Estimate the task count for a fraction ``share`` of a small input: at least one, at most one per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1, min(num_cores, int(estimate_plan_bytes(df) * share) // _MIN_BYTES_PER_TASK)
    )


def repartition_if_small(df: DataFrame, *by: str, share: float = 1.0) -> DataFrame:
    """Repartition an input with too few file splits to use all cores, ahead of expensive per-row work.

    Large inputs are returned unchanged. ``share`` is the fraction of the source files' rows that ``df`` contains.
    """
    num_partitions = estimate_task_count(df, share) if _is_small(df) else 1
    return df.repartition(num_partitions, *by) if num_partitions > 1 else df


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small input spread over many files into few partitions. Large inputs are returned unchanged."""
    return df.coalesce(estimate_task_count(df)) if _is_small(df) else df


def _is_small(df: DataFrame) -> bool:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        not df.isStreaming
        and estimate_plan_bytes(df) < num_cores * _SMALL_INPUT_BYTES_PER_CORE
    )
