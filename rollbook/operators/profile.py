"""Column profiling for wide tables. Each profile covers all columns and groups in a single query plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    length,
    posexplode,
    sort_array,
    struct,
    when,
)

from rollbook.functions.literals import string_array_literal
from rollbook.functions.text import is_blank
from rollbook.operators.columns import build_array
from rollbook.operators.rows import top_n_per_group

# A HyperLogLog sketch with 2**14 registers has a relative standard error of 0.8%.
SKETCH_BITS = 14


def count_nulls(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``non_null_count`` and ``null_count`` per group and ``column_name`` in one pass.

    Rows from the same kind of file populate the same columns, so they are pre-aggregated by null pattern.
    """
    non_null_mask = (
        build_array(columns, "isnotnull({})").cast("array<boolean>").alias("pattern")
    )
    pattern_counts_df = df.select(*by, non_null_mask).groupBy(*by, "pattern").count()
    return (
        pattern_counts_df.select(
            *by, "count", _explode_column_stats(columns, filled=col("pattern"))
        )
        .groupBy(*by, "column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(filled, count, 0)) AS non_null_count"),
            expr("sum(if(filled, 0, count)) AS null_count"),
        )
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each distinct non-null ``value`` per group and ``column_name``.

    The columns must have the same type. Apply expensive expressions to this result so they run once per value.
    """
    unpivoted_df = df.select(
        *by, posexplode(build_array(columns)).alias("position", "value")
    ).filter("value IS NOT NULL")
    counts_df = unpivoted_df.groupBy(*by, "position", "value").agg(
        count("*").alias("occurrences")
    )
    return counts_df.select(
        *by,
        string_array_literal(columns)[col("position")].alias("column_name"),
        "value",
        "occurrences",
    )


def profile_text_columns(
    counts_df: DataFrame, by: Sequence[str], top_n: int
) -> DataFrame:
    """Summarize ``value_counts`` output: distinct count, lengths, and the ``top_n`` most frequent values with counts."""
    group_cols = [*by, "column_name"]
    stats_df = counts_df.groupBy(*group_cols).agg(
        F.sum("occurrences").alias("non_null_count"),
        count("*").alias("unique_count"),
        F.min(length("value")).alias("min_length"),
        F.max(length("value")).alias("max_length"),
    )
    ranked_values = sort_array(collect_list(struct("ranking", "value", "occurrences")))
    top_values_df = (
        top_n_per_group(counts_df, group_cols, [desc("occurrences"), "value"], top_n)
        .groupBy(*group_cols)
        .agg(
            ranked_values["value"].alias("top_values"),
            ranked_values["occurrences"].alias("top_counts"),
        )
    )
    return stats_df.join(top_values_df, group_cols)


def sample_values(
    counts_df: DataFrame, by: Sequence[str], sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` smallest non-blank values from ``value_counts`` output as a deterministic sample."""
    group_cols = [*by, "column_name"]
    smallest_df = top_n_per_group(
        counts_df, group_cols, [is_blank(col("value")), "value"], sample_size
    )
    non_blank_values = collect_list(when(~is_blank(col("value")), col("value")))
    return smallest_df.groupBy(*group_cols).agg(
        sort_array(non_blank_values).alias("sample_values")
    )


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``non_null_count`` and ``approx_distinct`` per group and column. Only sketches are shuffled.

    Values are hashed first because the sketch ignores empty strings.
    """
    estimate_template = f"hll_sketch_estimate(hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {SKETCH_BITS}))"
    estimates_df = df.groupBy(*by).agg(
        build_array(columns, "count({})").alias("filled"),
        build_array(columns, estimate_template).alias("estimates"),
    )
    return estimates_df.select(
        *by,
        _explode_column_stats(
            columns, non_null_count=col("filled"), approx_distinct=col("estimates")
        ),
    )


def _explode_column_stats(columns: Sequence[str], **arrays: Column) -> Column:
    return inline(
        arrays_zip(
            string_array_literal(columns).alias("column_name"),
            *(array.alias(name) for name, array in arrays.items()),
        )
    )
