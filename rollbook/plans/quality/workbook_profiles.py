"""A data dictionary for each cleaned workbook. All files are profiled in a single query plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode

from rollbook.outputs.scratch import materialize, staging_scope
from rollbook.outputs.workspace import Workspace
from rollbook.plans.ingest.workbook_files import (
    CLEANED_FILES,
    CLEANED_ROWS,
    workbook_clean_files,
)
from rollbook.plans.quality.typed_profiles import rounded_entries, typed_entries


def profile_workbooks(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Compute ``typed_entries`` per file and retained column from the ``CLEANED_FILES`` and ``CLEANED_ROWS`` tables."""
    cells = rows.select("file_id", explode("fields").alias("column_name", "value"))
    value_counts = materialize(
        cells.groupBy("file_id", "column_name", "value").agg(
            count("*").alias("occurrences")
        )
    )
    file_columns = files.selectExpr(
        "file_id",
        "category",
        "explode(columns) AS column_name",
        "rows_output AS row_count",
    )
    return typed_entries(file_columns, value_counts, "file_id")


def report_workbooks(workspace: Workspace) -> DataFrame:
    """Profile the workspace's cleaned workbooks and write one JSON document per file; return the column profiles."""
    files, rows = workspace.workbooks.read([CLEANED_FILES, CLEANED_ROWS]).values()
    with staging_scope(workspace.spark) as keep:
        profiles = keep(profile_workbooks(files, rows))
    metadata_exprs = [
        "file_id",
        "category",
        "file_name AS source",
        "rows_output AS row_count",
        "column_count",
    ]
    file_metadata = files.selectExpr(*metadata_exprs)
    data_dictionaries = file_metadata.join(
        profiles.groupBy("file_id").agg(rounded_entries()), "file_id", "left"
    )
    workspace.reports().table("workbook_dictionary").replace(data_dictionaries)
    return profiles


def workbook_dictionary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Clean the workbooks and build a data dictionary for each, with column types, null counts and statistics."""
    workspace = Workspace(spark, out)
    workbook_clean_files(spark, data_dir, workspace.root)
    return report_workbooks(workspace)
