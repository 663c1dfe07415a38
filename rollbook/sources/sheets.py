"""Table detection in decoded workbooks: the sheet, header row and column names.

The input has one row per sheet row: ``file_id``, ``sheet_idx``, ``row_idx`` (both zero-based) and ``cells``.
No step collects all of a file's rows in one place, so a single workbook can be arbitrarily long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lower,
    map_from_entries,
    size,
    when,
)

from rollbook.functions.text import column_names
from rollbook.operators.columns import with_pushdown_barrier, has_non_null
from rollbook.operators.joins import SideTable
from rollbook.operators.rows import best_record
from rollbook.operators.sizing import repartition_if_small

# A header must be within the scanned rows, have at least five non-null cells, and contain one of these keywords.
HEADER_SCAN_ROWS = 15
MIN_HEADER_CELLS = 5
HEADER_KEYWORDS = ("código", "codigo", "ies", "institución", "institucion")

_ROWS_PER_MASK = 63


def find_headers(sheet_rows: DataFrame, scan_rows: int = HEADER_SCAN_ROWS) -> DataFrame:
    """Return each file's ``sheet_idx``, ``header_row`` and the number of ``data_rows`` below the header.

    Select the first sheet with data and a header in its first ``scan_rows`` rows, and set ``detected`` to true.
    Otherwise, fall back to the first sheet with data below row 0. Files without data get nulls and 0 rows.

    A single aggregation finds the header and counts the data rows: non-empty rows in the scan range are
    recorded in bitmasks, and those below the header are counted once its position is known.
    """
    row_idx = col("row_idx")
    non_null_cells = array_compact("cells")
    in_scan_range = row_idx < scan_rows
    is_non_empty = has_non_null("cells")
    has_header_keyword = lower(concat_ws(" ", "cells")).rlike("|".join(HEADER_KEYWORDS))
    mask_offsets = range(0, scan_rows, _ROWS_PER_MASK)
    row_bit = expr(f"shiftleft(1L, row_idx % {_ROWS_PER_MASK})")
    in_mask = {
        offset: in_scan_range
        & is_non_empty
        & row_idx.between(offset, offset + _ROWS_PER_MASK - 1)
        for offset in mask_offsets
    }
    sheet_stats_df = sheet_rows.groupBy("file_id", "sheet_idx").agg(
        F.min(
            when(
                in_scan_range
                & (size(non_null_cells) >= MIN_HEADER_CELLS)
                & has_header_keyword,
                row_idx,
            )
        ).alias("header"),
        *(
            bit_or(when(in_mask[offset], row_bit).otherwise(0)).alias(
                f"filled_from_{offset}"
            )
            for offset in mask_offsets
        ),
        count(when(~in_scan_range & is_non_empty, 1)).alias("filled_further_down"),
    )

    def build_row_count_sql(header_column: str) -> str:
        shifts = {
            offset: f"least(greatest({header_column} + 1 - {offset}, 0), {_ROWS_PER_MASK})"
            for offset in mask_offsets
        }
        bit_counts = (
            f"bit_count(shiftright(filled_from_{offset}, {shifts[offset]}))"
            for offset in mask_offsets
        )
        return " + ".join(["filled_further_down", *bit_counts])

    candidates_df = (
        sheet_stats_df.withColumn(
            "detected",
            expr(f"header IS NOT NULL AND {build_row_count_sql('header')} > 0"),
        )
        .withColumn("header_row", expr("if(detected, header, 0)"))
        .selectExpr(
            "file_id",
            "sheet_idx",
            "header_row",
            "detected",
            f"{build_row_count_sql('header_row')} AS data_rows",
        )
    )
    has_data = col("data_rows") > 0
    selected_df = best_record(
        candidates_df, ["file_id"], [~col("detected"), ~has_data, "sheet_idx"]
    )
    return selected_df.withColumns(
        {name: when(has_data, col(name)) for name in ("sheet_idx", "header_row")}
    )


def find_layouts(sheet_rows: DataFrame, scan_rows: int = HEADER_SCAN_ROWS) -> DataFrame:
    """Return ``find_headers`` for files with data, plus their column ``names``. A null name drops the column."""
    top_rows_df = sheet_rows.filter(col("row_idx") < scan_rows).withColumnRenamed(
        "row_idx", "header_row"
    )
    join_keys = ["file_id", "sheet_idx", "header_row"]
    headers_df = (
        find_headers(sheet_rows, scan_rows)
        .filter("data_rows > 0")
        .join(top_rows_df.hint("merge"), join_keys, "left")
    )
    names = coalesce(column_names(col("cells")), array())
    return headers_df.select(
        *join_keys, "detected", "data_rows", with_pushdown_barrier(names=names)
    )


def data_rows(sheet_rows: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return the non-empty rows below each header, with ``row_idx``, ``fields`` and any extra ``layouts_df`` columns.

    ``dropped_cells`` counts a row's non-null cells that have no usable column name.
    ``layouts_df`` is a materialized result of ``find_layouts``; files missing from it are excluded.
    """
    non_empty_df = (
        repartition_if_small(sheet_rows, "file_id", "row_idx")
        .filter(has_non_null("cells"))
        .drop("sheet_name")
    )
    return (
        SideTable.measure(layouts_df)
        .join_to(
            non_empty_df, ["file_id", "sheet_idx"], spread_by="row_idx", how="inner"
        )
        .filter("row_idx > header_row")
        .withColumn("fields", build_field_map("names", "cells"))
        .withColumn("dropped_cells", size(array_compact("cells")) - size("fields"))
        .drop("sheet_idx", "header_row", "detected", "data_rows", "names", "cells")
    )


def build_field_map(names_column: str, values_column: str) -> Column:
    """Zip two arrays into a map from column name to value, skipping positions where either is null."""
    pairs = arrays_zip(
        col(names_column).alias("name"), col(values_column).alias("value")
    )
    return map_from_entries(
        F.filter(
            pairs, lambda pair: pair["name"].isNotNull() & pair["value"].isNotNull()
        )
    )
