"""Global row numbers and running totals without a single-partition sort.

The rows are range-partitioned and materialized. Each partition then counts from its own offset, and only
one subtotal per partition is collected to compute those offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from rollbook.outputs.scratch import materialize

# ``monotonically_increasing_id`` stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


def add_sequential_ids(
    df: DataFrame, order_by: Sequence[str], name: str = "id", after: int = 0
) -> DataFrame:
    """Prepend a column of consecutive ids starting at ``after + 1``. ``order_by`` must be a unique key."""
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partitioned_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"__range": spark_partition_id(), "__position": position}
        )
    )
    row_id = (
        _partition_offset(partitioned_df, count("*")) + col("__position") + (after + 1)
    )
    return partitioned_df.select(row_id.alias(name), *df.columns)


def add_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], weight_col: str, name: str
) -> DataFrame:
    """Add the sum of the integer ``weight_col`` over all preceding rows. ``order_by`` must be a unique key."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("__range", spark_partition_id())
    )
    running_window = (
        Window.partitionBy("__range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sum = F.sum(weight_col).over(running_window) - col(weight_col)
    return partitioned_df.withColumn(
        name, _partition_offset(partitioned_df, F.sum(weight_col)) + local_sum
    ).drop("__range")


def get_max_or_zero(df: DataFrame, column: str = "id") -> int:
    """Return the maximum of an integer column, or 0 if it has no values."""
    return df.agg(F.max(column)).collect()[0][0] or 0


def _partition_offset(partitioned_df: DataFrame, subtotal_expr: Column) -> Column:
    if len(partitioned_df.inputFiles()) <= 1:
        return lit(0)
    subtotals = dict(partitioned_df.groupBy("__range").agg(subtotal_expr).collect())
    offsets = accumulate(
        (subtotals.get(partition_id, 0) for partition_id in range(max(subtotals))),
        initial=0,
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[__range]")
