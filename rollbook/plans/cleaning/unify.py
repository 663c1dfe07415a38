"""Merge each category's yearly tables into one deduplicated table with an integer year column."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    expr,
    first,
    lit,
    posexplode_outer,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from rollbook.functions.numbers import to_integer
from rollbook.functions.periods import extract_year_suffix
from rollbook.functions.text import clean_text_array, clean_text, has_content
from rollbook.model.raw import UNIFIED_SUFFIX, Source, get_data_columns
from rollbook.operators.columns import (
    with_pushdown_barrier,
    coalesce_existing,
    has_non_null,
    quote_identifier,
    build_string_array,
    unpack_array,
)
from rollbook.operators.probing import split_repeats
from rollbook.operators.rows import fingerprint
from rollbook.operators.sizing import repartition_if_small
from rollbook.outputs.scratch import staging_scope
from rollbook.outputs.workspace import Workspace
from rollbook.plans.cleaning.categories import (
    overwrite_category_tables,
    union_categories,
    stage_by_category,
)
from rollbook.session import create_local_df
from rollbook.sources.inputs import read_raw

# Control table of row digests, used to deduplicate incremental loads into the unified layer.
UNIFIED_DIGESTS = "unified_digests"

_UNIFY_STATS_SCHEMA = "category string, rows_in bigint, empty_rows bigint, duplicates bigint, rows_out bigint, years array<bigint>"


def exclude_legacy_unified(df: DataFrame) -> DataFrame:
    """Filter out rows from tables that are themselves the output of a legacy unification."""
    return df.filter(~col("tabla").endswith(UNIFIED_SUFFIX))


def with_year(df: DataFrame) -> DataFrame:
    """Parse ``ano`` as an integer, falling back to the year suffix of ``tabla``."""
    cleaned_df = df.withColumn("ano", clean_text(coalesce_existing(df, ["ano"])))
    return cleaned_df.withColumn(
        "ano", coalesce(to_integer(col("ano")), extract_year_suffix(col("tabla")))
    )


def conform(df: DataFrame, keep: Collection[str] | None = None) -> DataFrame:
    """Clean the data, parse the year, and drop empty and legacy unified rows. Supports streaming DataFrames.

    ``keep`` lists the data columns to clean and return in addition to ``ano``; it defaults to all of them.
    """
    selected_columns, other_columns = _split_columns(df, keep)
    has_other_content = array(
        when(exists(build_string_array(other_columns), has_content), True)
    )
    packed_df = _conform_packed(
        df, clean_text_array(build_string_array(selected_columns)), has_other_content
    )
    return unpack_array(
        packed_df.filter("__filled").drop("others", "__filled"),
        "cells",
        selected_columns,
    )


def compute_row_digest(conformed_df: DataFrame) -> Column:
    """Hash a conformed row's category and data columns. Duplicates still match after the schema gains columns."""
    return fingerprint(
        expr(
            f"struct(category, {', '.join(map(quote_identifier, sorted(get_data_columns(conformed_df.columns))))})"
        )
    )


def unify(df: DataFrame, keep: Collection[str]) -> DataFrame:
    """Conform and deduplicate rows within each category, keeping the row with the lowest id.

    Rows are compared on all data columns, but those not in ``keep`` are shuffled only as a fingerprint.
    """
    selected_columns, other_columns = _split_columns(df, keep)
    packed_df = _conform_packed(
        df,
        clean_text_array(build_string_array(selected_columns)),
        clean_text_array(build_string_array(other_columns)),
    )
    hashed_df = (
        packed_df.filter("__filled")
        .drop("__filled")
        .withColumn("others", fingerprint(col("others")))
    )
    return unpack_array(
        _collapse_copies(hashed_df).drop("others"), "cells", selected_columns
    )


def stage_deduplicated(
    conformed_df: DataFrame, text_columns: Sequence[str], key: str
) -> DataFrame:
    """Stage conformed rows by category and deduplicate them, keeping the lowest id and a ``copies`` count.

    Duplicates must have the same value in the ``key`` column. Only rows that may share a key are shuffled and
    compared on the full ``text_columns``. All other rows stay in the files they were first staged to.
    """
    candidates_df, unique_df = split_repeats(stage_by_category(conformed_df), [key])
    packed_df = candidates_df.withColumn(
        "__texts", build_string_array(text_columns)
    ).drop(*text_columns)
    deduped_df = stage_by_category(
        unpack_array(_collapse_copies(packed_df), "__texts", text_columns)
    )
    return unique_df.withColumn("copies", lit(1).cast("bigint")).unionByName(deduped_df)


def write_unified(
    df: DataFrame, workspace: Workspace, is_clean: bool = False
) -> DataFrame:
    """Overwrite the unified layer in a single pass over ``df``, and return per-category reconciliation counts.

    Set ``is_clean`` to skip text cleaning for rows that come from the cleaned layer.
    """
    columns, _ = _split_columns(df, None)
    cells = (
        build_string_array(columns)
        if is_clean
        else clean_text_array(build_string_array(columns))
    )
    packed_df = _conform_packed(df, cells, build_string_array([])).drop("others")
    non_null_mask = expr(
        "concat_ws('', transform(cells, cell -> if(cell IS NULL, '0', '1')))"
    )
    hashed_df = packed_df.withColumns(
        {"__pattern": non_null_mask, "__hash": xxhash64("category", "ano", "cells")}
    )
    with staging_scope(workspace.spark):
        staged_df = stage_deduplicated(
            unpack_array(hashed_df, "cells", columns), columns, "__hash"
        )
        category_stats = _compute_category_stats(staged_df).collect()
        columns_by_category = {
            row.category: [
                "id",
                "source",
                "copies",
                "ano",
                *compress(columns, row.used),
            ]
            for row in category_stats
        }
        workspace.control.table(UNIFIED_DIGESTS).retire()
        overwrite_category_tables(
            staged_df.filter("__filled"),
            columns_by_category,
            workspace.unified,
            UNIFIED_SUFFIX,
        )
    return create_local_df(
        workspace.spark,
        [(row.category, *row.counts) for row in category_stats],
        _UNIFY_STATS_SCHEMA,
    )


def read_unified(
    workspace: Workspace, table_names: Sequence[str] | None = None
) -> DataFrame:
    """Read the unified tables into one DataFrame with a ``category`` column."""
    tables = workspace.unified.read(table_names)
    return union_categories(
        workspace.spark,
        {name.removesuffix(UNIFIED_SUFFIX): df for name, df in tables.items()},
    )


def _split_columns(
    df: DataFrame, keep: Collection[str] | None
) -> tuple[list[str], list[str]]:
    text_columns = [
        column for column in get_data_columns(df.columns) if column != "ano"
    ]
    selected_columns = [
        column for column in text_columns if keep is None or column in keep
    ]
    return selected_columns, [
        column for column in text_columns if column not in selected_columns
    ]


def _conform_packed(df: DataFrame, cells: Column, others: Column) -> DataFrame:
    """Parse the year, pack the data into the ``cells`` and ``others`` arrays, and flag non-empty rows as ``__filled``."""
    year = coalesce_existing(df, ["ano"]).alias("ano")
    filtered_df = repartition_if_small(exclude_legacy_unified(df), "id")
    cleaned_df = filtered_df.select(
        "id",
        "source",
        "category",
        "tabla",
        year,
        with_pushdown_barrier(cells=cells, others=others),
    )
    is_non_empty = (
        has_non_null("cells")
        | has_non_null("others")
        | has_content(col("ano")).eqNullSafe(True)
    )
    return with_year(cleaned_df.withColumn("__filled", is_non_empty)).drop("tabla")


def _collapse_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows across raw tables, keeping the lowest id and counting occurrences in ``copies``."""
    min_id_by_source = array(
        *(F.min(when(col("source") == source.value, col("id"))) for source in Source)
    )
    return df.groupBy(
        *(column for column in df.columns if column not in ("id", "source"))
    ).agg(
        F.min("id").alias("id"),
        (array_position(min_id_by_source, F.min("id")) - 1).cast("int").alias("source"),
        count("*").alias("copies"),
    )


def _compute_category_stats(staged_df: DataFrame) -> DataFrame:
    """Return per-category ``counts`` for ``_UNIFY_STATS_SCHEMA`` and a ``used`` array flagging populated columns."""
    mask_counts_df = staged_df.groupBy("category", "ano", "__filled", "__pattern").agg(
        F.sum("copies").alias("copies"), count("*").alias("size")
    )
    counts_sql = """struct(
        sum(copies), sum(if(__filled, 0, copies)), sum(if(__filled, copies - size, 0)), sum(if(__filled, size, 0)),
        sort_array(collect_set(ano) FILTER (WHERE __filled))
    )"""
    column_stats_df = (
        mask_counts_df.select(
            "*", posexplode_outer(split("__pattern", "")).alias("position", "mark")
        )
        .groupBy("category", "position")
        .agg(expr(counts_sql).alias("counts"), F.max(col("mark") == "1").alias("used"))
    )
    sorted_flags = sort_array(collect_list(struct("position", "used")))
    return column_stats_df.groupBy("category").agg(
        first("counts").alias("counts"), sorted_flags["used"].alias("used")
    )


def unify_categories(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one unified table per category, and return its empty, duplicate and output row counts."""
    return write_unified(read_raw(spark, data_dir), Workspace(spark, out))
