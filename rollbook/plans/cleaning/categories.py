"""Conversion between the unioned DataFrame that jobs process and the per-category tables they write."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr

from rollbook.model.raw import METADATA_COLUMNS, get_data_columns
from rollbook.operators.columns import quote_identifier
from rollbook.operators.profile import count_nulls, value_counts
from rollbook.operators.rows import union_by_name
from rollbook.operators.sizing import coalesce_if_small
from rollbook.outputs.scratch import materialize
from rollbook.outputs.store import Layer
from rollbook.session import map_concurrently, create_local_df

# Pseudo-column name under which ``count_category_values`` reports each category's row count.
ROW_COUNT_KEY = "(rows)"

_BASE_SCHEMA = "id bigint, tabla string, source int, category string, file_id bigint"


def profile_category_columns(df: DataFrame) -> DataFrame:
    """Return per-category null counts for the data columns with at least one non-null value in that category."""
    return count_nulls(df, get_data_columns(df.columns), ["category"]).filter(
        "non_null_count > 0"
    )


def count_category_values(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return per-category value counts of the data columns, plus row counts under ``ROW_COUNT_KEY``, in one scan."""
    columns = get_data_columns(df.columns) if columns is None else columns
    return value_counts(
        df.withColumn(ROW_COUNT_KEY, lit("row")),
        [ROW_COUNT_KEY, *columns],
        ["category"],
    )


def list_categories(df: DataFrame) -> list[str]:
    return sorted(row.category for row in df.select("category").distinct().collect())


def get_metadata_columns(df: DataFrame) -> list[str]:
    """Return the metadata columns that a per-category table keeps from the unioned DataFrame."""
    return [
        column
        for column in df.columns
        if column in METADATA_COLUMNS and column != "category"
    ]


def stage_by_category(
    df: DataFrame, materialize_fn: Callable[..., DataFrame] = materialize
) -> DataFrame:
    """Materialize ``df`` partitioned by ``category``, so that filters on it benefit from partition pruning."""
    # Add a prefix because an empty partition value would be read back as null.
    staged_df = materialize_fn(
        df.withColumn("category", concat(lit("-"), "category")), "category"
    )
    return staged_df.withColumn("category", substr("category", lit(2)))


def select_category(
    staged_df: DataFrame, category: str, columns: Sequence[str]
) -> DataFrame:
    return coalesce_if_small(
        staged_df.filter(col("category") == category).selectExpr(
            *map(quote_identifier, columns)
        )
    )


def overwrite_category_tables(
    staged_df: DataFrame,
    columns_by_category: Mapping[str, Sequence[str]],
    layer: Layer,
    suffix: str = "",
) -> None:
    """Overwrite one table per category with that category's columns, and archive the layer's other tables."""

    def overwrite_table(category: str) -> None:
        layer.table(category + suffix).replace(
            select_category(staged_df, category, columns_by_category[category])
        )

    map_concurrently(layer.spark, overwrite_table, columns_by_category)
    layer.retire_all(but=[category + suffix for category in columns_by_category])


def union_categories(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables, adding each name as ``category``. Filtering on it prunes the other tables from the plan."""
    tagged_dfs = (
        df.withColumn("category", lit(category)) for category, df in tables.items()
    )
    return coalesce_if_small(
        union_by_name([create_local_df(spark, [], _BASE_SCHEMA), *tagged_dfs])
    )
