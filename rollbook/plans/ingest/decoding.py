"""Decode binary workbooks for inspection, without loading them into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollbook.operators.rows import union_by_name
from rollbook.operators.sizing import repartition_if_small
from rollbook.outputs.workspace import Workspace
from rollbook.sources.deliveries import (
    WORKBOOK,
    decode_workbooks,
    list_files,
    read_contents,
)
from rollbook.sources.inputs import read_table

UNREADABLE_WORKBOOKS = "unreadable_workbooks"


def decode_files(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Decode each workbook's ``content`` into non-empty sheet rows of text cells.

    An unreadable workbook does not fail the job. It yields one row with ``readable`` set to false and is
    listed, with the reason, in the ``unreadable_workbooks`` report.
    """
    sheet_rows, errors = decode_workbooks(repartition_if_small(files, "file_id"))
    file_metadata = files.select("file_id", "category", "file_name", "file_hash")
    workspace.write_json(
        UNREADABLE_WORKBOOKS,
        file_metadata.join(errors.withColumnRenamed("error", "reason"), "file_id"),
    )
    readable_rows = sheet_rows.select(
        "file_id", lit(True).alias("readable"), *sheet_rows.drop("file_id").columns
    )
    return union_by_name(
        [readable_rows, errors.select("file_id", lit(False).alias("readable"))]
    )


def decode_folder(folder: str, workspace: Workspace) -> DataFrame:
    """Run ``decode_files`` on the workbooks in ``<folder>/<category>/``, using the file ids from ``list_files``."""
    workbooks = list_files(workspace.spark, folder).filter(col("format") == WORKBOOK)
    return decode_files(read_contents(workbooks), workspace)


def workbook_decode_cells(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Decode every binary workbook into sheet rows of text, regardless of size or hash, and report unreadable ones."""
    return decode_files(
        read_table(spark, data_dir, "workbook_files"), Workspace(spark, out)
    )
