"""Tests for incremental data quality checks and column history. All rows are synthetic."""

from __future__ import annotations

import re

import pytest

from rollbook.cli import main
from rollbook.model.raw import OVERFLOW_COLUMN, escape_column_name
from rollbook.operators.columns import quote_identifier
from rollbook.plans.quality.ledger import QualityLedger
from rollbook.session import create_local_df
from tests.builders import make_raw_student, write_tables

FIRST_RUN_ROWS = [
    {"ano": "2020", "id": "7", "note": 'a "b"\n'},
    {"ano": "2020"},
    {"ano": "2020"},
    {},
]
SECOND_RUN_ROWS = [
    FIRST_RUN_ROWS[0],
    {"ano": "2021", "step": "x", "bucket": "y", "count": "ñ"},
    {"note": "2020"},
    {},
]


def make_raw_df(spark, rows: list[dict], columns: list[str], category: str = "plan"):
    """Build a raw DataFrame with ``columns`` as top-level columns and all other fields in the overflow map."""
    fields = [
        "category string",
        *(f"{quote_identifier(escape_column_name(name))} string" for name in columns),
    ]
    overflow_entries = [
        [(name, value) for name, value in row.items() if name not in columns] or None
        for row in rows
    ]
    values = [
        (category, *map(row.get, columns), overflow)
        for row, overflow in zip(rows, overflow_entries, strict=True)
    ]
    return create_local_df(
        spark, values, ", ".join([*fields, f"{OVERFLOW_COLUMN} map<string, string>"])
    )


def test_digest_lookup_prunes_partitions_and_avoids_shuffle(spark, workspace, plans):
    ledger = QualityLedger(workspace)
    for run_id, rows in enumerate([FIRST_RUN_ROWS, SECOND_RUN_ROWS]):
        ledger.record(make_raw_df(spark, rows, ["ano"]), run_id)
    (lookup_plan,) = [plan for plan in plans if "quality_digests" in plan]
    assert (
        "Exchange hashpartitioning" not in lookup_plan
        and "PartitionFilters: [bucket" in lookup_plan
    )


def test_cli_detects_duplicate_rows_across_runs(spark, tmp_path, workspace, capsys):
    for run_id in (1, 2):
        main(["compact", "--out", workspace.root])
        data_dir = write_tables(
            tmp_path / f"delivery{run_id}",
            raw_estudiantes=[make_raw_student(id=run_id)],
        )
        main(
            ["check", "--data", data_dir, "--out", workspace.root, "--run", str(run_id)]
        )
    output = capsys.readouterr().out
    assert (
        re.findall(r"no_duplicate_rows\| *(\d+)", output) == ["0", "1"]
        and "quality_digests" in output
    )
