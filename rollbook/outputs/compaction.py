"""Compaction of the small files that accumulate in a table over years of appends.

Every incremental run adds a file to each directory it writes to, and every later lookup or footer read
has to open them all. Fragmented directories are detected from the file listing alone, and no others are read.
"""

from __future__ import annotations

import math
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr

from rollbook.outputs.store import Table
from rollbook.outputs.workspace import Workspace
from rollbook.session import map_concurrently, create_local_df

TARGET_BYTES = 128 * 2**20

# A directory is compacted once it has this many times the files its size requires, so large ones are rarely rewritten.
FRAGMENTATION_FACTOR = 4

APPENDED_LAYERS = (
    "control",
    "raw",
    "datasets",
    "unified",
    "star",
    "refresh_state",
    "quarantine",
)

_FOLDER_EXPR = "regexp_replace(_metadata.file_path, '/[^/]*$', '')"
_WRITE_ORDER_EXPR = (
    "struct(_metadata.file_modification_time, _metadata.file_name, _metadata.row_index)"
)
_RESULT_SCHEMA = "layer string, table_name string, folders_rewritten bigint, files_before bigint, files_after bigint"


class CompactionResult(NamedTuple):
    folders_rewritten: int
    files_before: int
    files_after: int


def compact_table(table: Table, target_bytes: int = TARGET_BYTES) -> CompactionResult:
    """Atomically rewrite the fragmented directories of a Parquet table as files of about ``target_bytes``.

    Rows, columns and partitions are unchanged. Rows are range-partitioned in write order, so ids that increase across
    runs stay clustered, and a large directory is split across many tasks. The old files are retired.
    """
    if target_bytes < 1:
        raise ValueError("target_bytes must be at least 1")
    files_before = len(table.read().inputFiles())
    fragmented_dirs = (
        _get_folder_sizes(table)
        .filter(
            col("files") >= FRAGMENTATION_FACTOR * ceil(col("bytes") / target_bytes)
        )
        .collect()
    )
    if not fragmented_dirs:
        return CompactionResult(0, files_before, files_before)

    partition_by = _parse_partition_columns(fragmented_dirs[0].folder)
    df = table.read().filter(
        expr(_FOLDER_EXPR).isin([row.folder for row in fragmented_dirs])
    )
    sort_cols = [*partition_by, "__arrival"]
    num_partitions = math.ceil(sum(row.bytes for row in fragmented_dirs) / target_bytes)
    partitioned_df = df.withColumn(
        "__arrival", expr(_WRITE_ORDER_EXPR)
    ).repartitionByRange(num_partitions, *sort_cols)
    table.replace_partitions(
        partitioned_df.sortWithinPartitions(*sort_cols).drop("__arrival"), partition_by
    )
    return CompactionResult(
        len(fragmented_dirs), files_before, len(table.read().inputFiles())
    )


def compact_workspace(
    workspace: Workspace, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact every table in the layers that loads append to. No other job may use those tables concurrently."""
    layers = {name: getattr(workspace, name) for name in APPENDED_LAYERS}
    tables = {
        (layer_name, table_name): layer.table(table_name)
        for layer_name, layer in layers.items()
        for table_name in layer.names()
    }
    results = map_concurrently(
        workspace.spark,
        lambda table_key: compact_table(tables[table_key], target_bytes),
        tables,
    )
    return create_local_df(
        workspace.spark,
        [(*table_key, *result) for table_key, result in results.items()],
        _RESULT_SCHEMA,
    )


def _get_folder_sizes(table: Table) -> DataFrame:
    files_df = table.spark.read.load(
        table.path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    sizes_df = files_df.selectExpr(f"{_FOLDER_EXPR} AS folder", "length")
    return sizes_df.groupBy("folder").agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def _parse_partition_columns(path: str) -> list[str]:
    """Return the column names in a path's trailing ``name=value`` segments. A table root never has that form."""
    segments = takewhile(lambda segment: "=" in segment, reversed(path.split("/")))
    return [segment.partition("=")[0] for segment in segments][::-1]
