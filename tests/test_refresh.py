from __future__ import annotations

import re
from collections.abc import Iterator

import pytest

from rollbook.model.star import DIM_INSTITUTION, STUDENT_FACTS
from rollbook.plans.star import facts, refresh
from rollbook.sources.inputs import read_raw
from tests.builders import make_raw_student, write_tables
from tests.support import collect_sorted_tuples

UNNAMED_INSTITUTION = {
    "codigo_de_la_institucion": "3",
    "institucion_de_educacion_superior_ies": None,
}


@pytest.fixture
def delivered(spark, tmp_path):
    return lambda name, *rows: read_raw(
        spark, write_tables(tmp_path / name, raw_estudiantes=rows)
    )


def iter_scan_ancestors(plan: str, path_pattern: str) -> Iterator[str]:
    """For each file scan matching ``path_pattern``, yield the operators from the scan to the plan root, one per line."""
    ancestors: dict[int, str] = {}
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        ancestors = {
            level: text for level, text in ancestors.items() if level < depth
        } | {depth: operator}
        if operator.startswith("FileScan") and re.search(path_pattern, operator):
            yield "\n".join(reversed(ancestors.values()))


def test_pending_row_survives_quarantine_overwrite_by_another_job(
    spark, tmp_path, delivered, workspace
):
    invalid_rows = [
        make_raw_student(id=7, matriculados="0"),
        make_raw_student(id=8, semestre="3"),
    ]
    refresh.refresh_star(
        delivered(
            "first",
            make_raw_student(id=5),
            make_raw_student(id=6, **UNNAMED_INSTITUTION),
            *invalid_rows,
        ),
        workspace,
    )
    pending_table = workspace.refresh_state.table(f"waiting_{STUDENT_FACTS.name}")
    assert collect_sorted_tuples(pending_table.read().select("source_id")) == [(6,)]

    second_batch = delivered(
        "second", make_raw_student(id=9, codigo_de_la_institucion="3")
    )
    facts.fact_student_rejects(spark, str(tmp_path / "second"), workspace.root)
    refresh.refresh_star(second_batch, workspace)
    assert collect_sorted_tuples(
        workspace.star.table(STUDENT_FACTS.name).read().select("source_id")
    ) == [(5,), (6,), (9,)]
    assert pending_table.read().isEmpty()


def test_small_batch_avoids_shuffling_stored_tables_and_prunes_partitions(
    delivered, workspace, plans
):
    history = [
        make_raw_student(id=year, ano=str(year), codigo_snies_del_programa=str(year))
        for year in range(2018, 2023)
    ]
    refresh.refresh_star(
        delivered("history", *history, make_raw_student(id=1, matriculados="0")),
        workspace,
    )
    plans.clear()
    late_row = make_raw_student(id=3001, matriculados="99", caracter_ies="Universidad")
    refresh.refresh_star(
        delivered("small", history[2] | {"id": 3000}, late_row), workspace
    )

    stored_path_pattern = (
        f"{workspace.root}/(star|quarantine|refresh_state/(best|received))"
    )
    operator_chains = [
        chain
        for plan in plans
        for chain in iter_scan_ancestors(plan, stored_path_pattern)
    ]
    assert len(operator_chains) > 15
    for chain in operator_chains:
        before_semi_join = re.split("BroadcastHashJoin.*LeftSemi", chain)[0]
        assert "Exchange" not in before_semi_join, chain
    (digest_scan,) = (
        chain.splitlines()[0]
        for chain in operator_chains
        if "received_rows" in chain.splitlines()[0]
    )
    assert re.search(r"PartitionFilters: \[.*bucket#\d+ = \d+", digest_scan)
    (fact_scan,) = (
        chain.splitlines()[0]
        for chain in operator_chains
        if f"star/{STUDENT_FACTS.name}" in chain.splitlines()[0]
    )
    assert "PartitionFilters: [array_contains([matriculados/3]," in fact_scan
    loaded_df = workspace.star.table(STUDENT_FACTS.name).read().select("source_id")
    assert collect_sorted_tuples(loaded_df) == [
        (source_id,) for source_id in (*range(2018, 2023), 3001)
    ]


def test_deduplication_ranks_only_duplicate_rows_and_keeps_lowest_id(
    delivered, rows_given_to
):
    dedup_input_counts = rows_given_to(refresh, "best_record")
    raw_df = delivered(
        "first", *(make_raw_student(matriculados=str(i % 300)) for i in range(302))
    )
    assert collect_sorted_tuples(refresh._deduplicate_rows(raw_df).select("id")) == [
        (row_id,) for row_id in range(1, 301)
    ]
    assert 4 <= sum(dedup_input_counts) < 15
