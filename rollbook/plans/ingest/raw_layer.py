"""Append rows from delivered files to one raw text table per category, and maintain the import log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    col,
    desc,
    from_json,
    map_filter,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.functions.literals import string_array_literal
from rollbook.functions.periods import utc_now
from rollbook.model.raw import (
    OVERFLOW_COLUMN,
    get_data_columns,
    unescape_column_name,
    escape_column_name,
)
from rollbook.model.star import RAW_COLUMNS
from rollbook.operators.columns import quote_identifier
from rollbook.operators.joins import SideTable
from rollbook.operators.numbering import get_max_or_zero, add_sequential_ids
from rollbook.operators.rows import top_n_per_group, union_by_name
from rollbook.outputs.scratch import materialize
from rollbook.outputs.store import Layer
from rollbook.outputs.workspace import Workspace
from rollbook.plans.cleaning.categories import list_categories, union_categories
from rollbook.plans.ingest.schemas import first_appearances
from rollbook.session import map_concurrently, create_local_df
from rollbook.sources.deliveries import WORKBOOK
from rollbook.sources.inputs import SCHEMAS

IMPORT_LOG = "import_log"
FILE_KEY_COLUMNS = ["category", "file_name", "file_hash"]

# Import log columns that record parsing problems in each file.
PARSE_QUALITY_COLUMNS = {
    "ragged_records": "bigint",
    "header_detected": "boolean",
    "dropped_cells": "bigint",
}

# Maximum number of data columns per table. Additional fields are stored in ``OVERFLOW_COLUMN``, which all checks,
# profiles and downstream steps read, so this limit affects only the storage layout, not the results.
MAX_COLUMNS_KEY = "spark.rollbook.maxTableColumns"
DEFAULT_MAX_COLUMNS = 1600


def read_import_log(
    workspace: Workspace, external_log: DataFrame | None = None
) -> DataFrame:
    """Read the workspace's import log, unioned with ``external_log`` if given."""
    log_table = workspace.control.table(IMPORT_LOG)
    schema = ", ".join(
        [
            SCHEMAS[IMPORT_LOG],
            "format string",
            "names array<string>",
            *map(" ".join, PARSE_QUALITY_COLUMNS.items()),
        ]
    )
    logs = [
        create_local_df(workspace.spark, [], schema),
        external_log,
        log_table.read() if log_table.exists() else None,
    ]
    return union_by_name(log for log in logs if log is not None)


def read_loaded_headers(workspace: Workspace, *formats: str) -> DataFrame:
    """Return the ``category`` and header ``names`` of each file of the given formats loaded into the workspace."""
    log = read_import_log(workspace).fillna({"format": WORKBOOK})
    return log.filter(col("format").isin(*formats) & col("names").isNotNull()).select(
        "category", "names"
    )


def register_imported_files(
    files: DataFrame, log: DataFrame, workspace: Workspace
) -> None:
    """Append loaded files to the import log, with ``rows_imported``, ``names`` and any ``PARSE_QUALITY_COLUMNS``."""
    entries = files.select(
        *(column for column in log.columns if column in files.columns)
    )
    entries_with_ids = add_sequential_ids(
        entries, FILE_KEY_COLUMNS, after=get_max_or_zero(log)
    )
    workspace.control.table(IMPORT_LOG).append(
        entries_with_ids.withColumn("imported_at", utc_now())
    )


def append_rows(files: DataFrame, staged: DataFrame, layer: Layer) -> None:
    """Append staged rows with a ``fields`` map to their category tables, skipping files that are already loaded.

    ``files`` holds each file's header ``names`` and whether the header was ``detected``; ``staged`` comes from
    ``stage_by_category``. Rows include their source file's name and hash, which makes the append idempotent.
    """
    table_names = set(layer.names())
    tables = layer.read(
        sorted(table_names.intersection(list_categories(files))) if table_names else []
    )
    existing_rows = union_categories(layer.spark, tables)
    if "file_hash" in existing_rows.columns:
        files = materialize(
            files.join(
                existing_rows.select(*FILE_KEY_COLUMNS).distinct(),
                FILE_KEY_COLUMNS,
                "left_anti",
            )
        )
        staged = SideTable.measure(files.select("file_id")).join_to(
            staged, ["file_id"], "row_idx", how="left_semi"
        )
    columns = _resolve_category_columns(files, tables)
    map_concurrently(
        layer.spark,
        lambda name: layer.table(name).append(
            _expand_fields(staged, name, columns[name])
        ),
        columns,
    )


def _resolve_category_columns(
    files: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, list[str]]:
    """Return the data columns of each target table: existing columns, then new ones in order of first appearance.

    If no header was detected, the names are usually a data row, so only those known to the star schema are used.
    If the new columns would exceed the limit, star schema columns take priority, then those found in the most files.
    """
    max_columns = int(
        files.sparkSession.conf.get(MAX_COLUMNS_KEY, str(DEFAULT_MAX_COLUMNS))
    )
    known_columns = string_array_literal(RAW_COLUMNS)
    valid_names = when(col("detected"), col("names")).otherwise(
        array_intersect("names", known_columns)
    )
    priority_order = [
        ~array_contains(known_columns, col("column_name")),
        desc("file_count"),
        "first",
    ]
    candidates = top_n_per_group(
        first_appearances(files.withColumn("names", valid_names)),
        ["category"],
        priority_order,
        max_columns,
    )
    ranked_candidates = sorted(candidates.collect(), key=attrgetter("ranking"))

    def merge_columns(category: str) -> list[str]:
        existing_columns = (
            list(map(unescape_column_name, get_data_columns(tables[category].columns)))
            if category in tables
            else []
        )
        new_candidates = [
            row
            for row in ranked_candidates
            if row.category == category and row.column_name not in existing_columns
        ]
        selected = sorted(
            new_candidates[: max(0, max_columns - len(existing_columns))],
            key=attrgetter("first"),
        )
        return [*existing_columns, *(row.column_name for row in selected)]

    return {category: merge_columns(category) for category in list_categories(files)}


def _expand_fields(
    staged: DataFrame, category: str, column_names: Sequence[str]
) -> DataFrame:
    passthrough_columns = [
        column for column in staged.columns if column not in ("category", "fields")
    ]
    overflow_fields = map_filter("fields", lambda name, _: ~name.isin(column_names))
    # Map lookups are linear scans, so round-trip through JSON to extract all fields in a single pass.
    fields_struct = from_json(
        to_json("fields"),
        StructType([StructField(name, StringType()) for name in column_names]),
    )
    rows = staged.filter(col("category") == category).withColumns(
        {OVERFLOW_COLUMN: overflow_fields, "fields": fields_struct}
    )
    field_exprs = (
        f"fields.{quote_identifier(name)} AS {quote_identifier(escape_column_name(name))}"
        for name in column_names
    )
    return rows.selectExpr(
        *passthrough_columns,
        f"if(size({OVERFLOW_COLUMN}) > 0, {OVERFLOW_COLUMN}, NULL) AS {OVERFLOW_COLUMN}",
        *field_exprs,
    )
