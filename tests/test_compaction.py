from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook.outputs.compaction import compact_table, compact_workspace
from rollbook.outputs.footers import get_max_id
from rollbook.outputs.store import Table
from tests.support import collect_sorted_tuples


def files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


def read_ids_per_file(paths) -> list[list[int]]:
    return sorted(pq.ParquetFile(path).read()["id"].to_pylist() for path in paths)


def test_rewrites_only_fragmented_partitions_and_preserves_rows(spark, workspace):
    table = workspace.star.table("facts")
    partition_by = ["kind", "period"]
    table.append(
        spark.range(0, 10, 1, 2).selectExpr("id", "'quiet' AS kind", "1 AS period"),
        partition_by,
    )
    untouched_files = files(table)
    for run in range(1, 5):
        df = spark.range(10 * run, 10 * run + 10, 1, 1)
        kind_expr = "elt(int(id % 3) + 1, 'a b/c=%', '007', NULL) AS kind"
        table.append(
            df.selectExpr("id", kind_expr, "2 AS period", f"string(id) AS added_{run}"),
            partition_by,
        )
    rows_before = collect_sorted_tuples(table.read())
    schema = table.read().schema

    assert collect_sorted_tuples(compact_workspace(workspace)) == [
        ("star", "facts", 3, 14, 5)
    ]
    assert (
        collect_sorted_tuples(table.read()) == rows_before
        and table.read().schema == schema
        and get_max_id(table) == 49
    )
    assert untouched_files < files(table) and all(
        ids == sorted(ids) for ids in read_ids_per_file(files(table))
    )
    assert len(list(Path(workspace.star.path, "_retired").rglob("*.parquet"))) == 12
    assert compact_table(table) == (0, 5, 5)


def test_does_not_read_unfragmented_partitions(spark, workspace):
    table = workspace.control.table("digests")
    table.append(spark.range(0, 5, 1, 1).selectExpr("id", "0 AS bucket"), ["bucket"])
    (skipped_file,) = files(table)
    # Corrupt the file so that any attempt to read it fails.
    skipped_file.write_bytes(b"no Parquet")
    table.append(spark.range(0, 50, 1, 5).selectExpr("id", "1 AS bucket"), ["bucket"])
    assert compact_table(table) == (1, 6, 2)


def test_compacts_large_partition_into_multiple_files_in_append_order(spark, workspace):
    table = workspace.unified.table("rows")
    for run in range(12):
        table.append(spark.range(1000 * run, 1000 * run + 1000, 1, 1))
    target_bytes = sum(path.stat().st_size for path in files(table)) // 3 + 1
    assert compact_table(table, target_bytes) == (1, 12, 3)
    assert [
        row_id for ids in read_ids_per_file(files(table)) for row_id in ids
    ] == list(range(12_000))


def test_failure_between_partitions_does_not_lose_or_duplicate_rows(
    spark, workspace, monkeypatch
):
    workspace.star.table("facts").append(
        spark.range(0, 40, 1, 4).selectExpr("id", "id % 2 AS half"), ["half"]
    )
    failing_table = workspace.star.table("facts")
    side_effects = iter([failing_table._put, lambda *_: 1 / 0])
    monkeypatch.setattr(failing_table, "_put", lambda *args: next(side_effects)(*args))
    with pytest.raises(ZeroDivisionError):
        compact_table(failing_table)
    table = workspace.star.table("facts")
    assert (
        collect_sorted_tuples(table.read())
        == [(row_id, row_id % 2) for row_id in range(40)]
        and len(files(table)) == 2
    )


def test_compaction_is_noop_for_empty_workspaces_and_tables(spark, workspace):
    assert collect_sorted_tuples(compact_workspace(workspace)) == []
    workspace.raw.table("none").append(
        spark.range(0).selectExpr("id", "id AS part"), ["part"]
    )
    assert collect_sorted_tuples(compact_workspace(workspace)) == [
        ("raw", "none", 0, 0, 0)
    ]
