"""Clean each workbook into a Parquet dataset, with per-file lineage and quality checks.

Schemas differ between files, so cells are stored in a map column. This lets one fixed-schema table hold any
number of files, while a second table lists each file and its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    map_filter,
    map_values,
    size,
    sort_array,
    transform_values,
)

from rollbook.functions.text import strip_to_null
from rollbook.operators.columns import has_non_null, is_sparse
from rollbook.operators.rows import fingerprint
from rollbook.outputs.scratch import materialize, staging_scope
from rollbook.outputs.workspace import Workspace
from rollbook.plans.quality.checks import MAX_NULL_PCT, MIN_COLUMNS
from rollbook.session import run_concurrently
from rollbook.sources.inputs import read_table
from rollbook.sources.sheets import HEADER_SCAN_ROWS, data_rows, find_layouts

CLEANED_ROWS = "rows"
CLEANED_FILES = "files"

_COUNT_COLUMNS = ["rows_output", "column_count", "duplicate_rows", "sparse_columns"]


def compute_file_quality(rows: DataFrame) -> DataFrame:
    """Return each file's ``columns`` and its row, duplicate row and sparse column counts after cleaning.

    Blank cells appear in ``fields`` as keys with null values, so all-null columns are still counted.
    """
    fingerprint_counts = (
        _drop_blank_cells_and_rows(rows)
        .groupBy("file_id", fingerprint(col("fields")))
        .count()
    )
    row_counts = fingerprint_counts.groupBy("file_id").agg(
        F.sum("count").alias("rows_output"),
        F.sum(col("count") - 1).alias("duplicate_rows"),
    )
    column_stats = (
        rows.select("file_id", explode("fields"))
        .groupBy("file_id", "key")
        .agg(count("value").alias("values"))
        .groupBy("file_id")
        .agg(
            sort_array(collect_list("key")).alias("columns"),
            collect_list("values").alias("values"),
        )
    )
    row_count = col("rows_output")
    sparse_columns = F.filter(
        "values",
        lambda non_nulls: is_sparse(row_count - non_nulls, row_count, MAX_NULL_PCT),
    )
    return (
        column_stats.join(row_counts, "file_id", "left")
        .withColumns(
            {"column_count": size("values"), "sparse_columns": size(sparse_columns)}
        )
        .drop("values")
    )


def clean_workbooks(
    files: DataFrame,
    sheet_rows: DataFrame,
    workspace: Workspace,
    header_rows: int = HEADER_SCAN_ROWS,
) -> DataFrame:
    """Trim cells, drop empty rows and write the result partitioned by category; return the stored files table."""
    rows_table = workspace.workbooks.table(CLEANED_ROWS)
    files_table = workspace.workbooks.table(CLEANED_FILES)
    with staging_scope(workspace.spark):
        file_metadata = files.select("file_id", "category", "file_name")
        layouts = materialize(
            find_layouts(sheet_rows, header_rows).join(file_metadata, "file_id", "left")
        )
        stripped = transform_values(
            "fields", lambda _, value: strip_to_null(value)
        ).alias("fields")
        staged = materialize(
            data_rows(sheet_rows, layouts).select(
                "file_id", "row_idx", stripped, "category"
            )
        )
        input_stats = layouts.select(
            *file_metadata.columns, "detected", col("data_rows").alias("rows_input")
        )
        run_concurrently(
            workspace.spark,
            lambda: rows_table.replace(
                _drop_blank_cells_and_rows(staged), ["category"]
            ),
            lambda: files_table.replace(
                input_stats.join(
                    compute_file_quality(staged), "file_id", "left"
                ).fillna(0, _COUNT_COLUMNS)
            ),
        )
    source = concat(lit("file "), "file_id").alias("source")
    destination = lit(rows_table.path).alias("destination")
    cleaned = files_table.read()
    workspace.record_lineage(
        "clean_workbook",
        cleaned.select(source, destination, "rows_input", *_COUNT_COLUMNS[:2]),
    )
    return cleaned


def _drop_blank_cells_and_rows(rows: DataFrame) -> DataFrame:
    """Drop all-null rows and remove the null entries from ``fields``."""
    non_null_fields = map_filter("fields", lambda _, value: value.isNotNull())
    return rows.filter(has_non_null(map_values("fields"))).withColumn(
        "fields", non_null_fields
    )


def workbook_clean_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Turn each workbook into a cleaned Parquet dataset, with lineage and per-file quality checks."""
    files, sheet_rows = (
        read_table(spark, data_dir, name) for name in ("source_files", "sheet_rows")
    )
    pass_condition = f"rows_output > 0 AND duplicate_rows = 0 AND sparse_columns = 0 AND column_count >= {MIN_COLUMNS}"
    cleaned = clean_workbooks(files, sheet_rows, Workspace(spark, out))
    return cleaned.selectExpr(
        "file_id",
        "category",
        "rows_input",
        *_COUNT_COLUMNS,
        f"{pass_condition} AS passed",
    )
