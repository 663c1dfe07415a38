"""Tests for selective lookups and updates on large stored tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from rollbook.outputs.footers import read_max_from_footers, get_max_id
from tests.support import collect_sorted_tuples


def test_max_values_are_read_from_parquet_footers_only(spark, workspace):
    table = workspace.star.table("facts")
    df = spark.range(1, 1001).selectExpr(
        "id", "-id AS member", "string(id % 2) AS kind", "id % 3 AS period"
    )
    table.replace(df.limit(0), ["kind", "period"])
    assert get_max_id(table) == 0
    table.append(df, ["kind", "period"])
    # Deliberately zero out the row data, keeping only the footer and the magic bytes at both ends of each file.
    for file in Path(table.path).rglob("*.parquet"):
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4] + bytes(footer_offset - 4) + content[footer_offset:]
        )
        file.with_name(f".{file.name}.crc").unlink()
    assert get_max_id(table) == 1000
    assert collect_sorted_tuples(
        read_max_from_footers(table, ["member", "period"], ["kind", "period"])
    ) == [(-1, 2)]


def test_max_id_is_zero_for_empty_file(spark, workspace):
    workspace.star.table("members").replace(spark.range(0))
    assert get_max_id(workspace.star.table("members")) == 0
