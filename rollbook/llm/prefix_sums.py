"""Compute global prefix sums from per-partition totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from rollbook.outputs.scratch import materialize
from rollbook.session import create_local_df


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **weights: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum column per integer weight, named by its keyword, and also return the grand totals.

    The input is range-partitioned and materialized so that retried tasks see the same partition boundaries. Only
    one row of totals per partition is collected and broadcast. The column name ``range_no`` is reserved.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id())
    )
    subtotals_df = partitioned_df.groupBy("range_no").agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )

    totals, offsets = dict.fromkeys(weights, 0), []
    for subtotal in sorted(subtotals_df.collect()):
        offsets.append((subtotal.range_no, *totals.values()))
        totals = {name: total + subtotal[name] for name, total in totals.items()}
    schema = ", ".join(["range_no int", *(f"{name} bigint" for name in weights)])

    num_partitions = offsets[-1][0] + 1 if offsets else 1
    with_offsets_df = partitioned_df.repartitionById(num_partitions, "range_no").join(
        broadcast(create_local_df(df.sparkSession, offsets, schema)), "range_no"
    )
    cumulative_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = {
        name: col(name) + F.sum(weight).over(cumulative_window) - weight
        for name, weight in weights.items()
    }
    return with_offsets_df.withColumns(prefix_sums).drop("range_no"), totals
