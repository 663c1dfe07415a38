"""Table inventory and schema comparison across categories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from rollbook.functions.literals import string_array_literal
from rollbook.model.raw import CATEGORY_GROUPS, Source
from rollbook.operators.rows import union_by_name
from rollbook.plans.cleaning.categories import profile_category_columns
from rollbook.session import map_concurrently, create_local_df
from rollbook.sources.inputs import (
    FILE_TABLES,
    WAREHOUSE_TABLES,
    read_with_inferred_schema,
    read_raw,
)

INPUT_LAYERS = {
    "files": FILE_TABLES,
    "raw": tuple(source.table for source in Source),
    "warehouse": tuple(WAREHOUSE_TABLES.values()),
}


def compute_column_usage(rows: DataFrame) -> DataFrame:
    """Return the ``categories`` in which each column has non-null values, and their count as ``frequency``."""
    return (
        profile_category_columns(rows)
        .groupBy("column_name")
        .agg(
            sort_array(collect_list("category")).alias("categories"),
            count("*").cast("int").alias("frequency"),
        )
    )


def compare_group_schemas(
    rows: DataFrame, groups: Mapping[str, Sequence[str]] = CATEGORY_GROUPS
) -> DataFrame:
    """Classify each column as ``common`` to all categories in a group, ``unique`` to one, or ``partial``.

    Empty categories are ignored, and groups with fewer than two non-empty categories are skipped.
    """
    group_members = create_local_df(
        rows.sparkSession,
        [
            (group, category)
            for group, categories in groups.items()
            for category in categories
        ],
        "group_name string, category string",
    )
    group_sizes = (
        rows.select("category")
        .distinct()
        .join(group_members, "category")
        .groupBy("group_name")
        .count()
    )
    column_usage = compute_column_usage(rows).select(
        "column_name", "frequency", explode("categories").alias("category")
    )
    category_count = size("categories")
    presence = (
        when(category_count == col("count"), "common")
        .when(category_count == 1, "unique")
        .otherwise("partial")
    )
    return (
        column_usage.join(group_members, "category")
        .groupBy("group_name", "column_name", "frequency")
        .agg(sort_array(collect_list("category")).alias("categories"))
        .join(group_sizes.filter("count >= 2"), "group_name")
        .select(
            "group_name",
            "column_name",
            "categories",
            presence.alias("presence"),
            "frequency",
        )
    )


def build_table_inventory(layers: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """List each layer's tables with their row counts and columns. Parquet row counts come from the file footers."""
    return union_by_name(
        table.agg(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
            string_array_literal(sorted(table.columns)).alias("column_names"),
        )
        for layer, tables in layers.items()
        for name, table in tables.items()
    )


def column_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw categories in which each column occurs."""
    return compute_column_usage(read_raw(spark, data_dir))


def schema_group_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare columns across the student categories and across the staff categories."""
    return compare_group_schemas(read_raw(spark, data_dir))


def layer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every input table with its row and column counts."""
    table_names = [name for names in INPUT_LAYERS.values() for name in names]
    tables = map_concurrently(
        spark,
        lambda name: read_with_inferred_schema(spark, data_dir, name),
        table_names,
    )
    return build_table_inventory(
        {
            layer: {name: tables[name] for name in names}
            for layer, names in INPUT_LAYERS.items()
        }
    )
