from __future__ import annotations

import pytest

from rollbook.plans.cleaning import increments, unify
from rollbook.sources.inputs import read_raw
from tests.builders import make_raw_student, write_tables
from tests.support import collect_sorted_tuples


def test_append_unified_deduplicates_across_runs_failures_and_rebuilds(
    spark, tmp_path, workspace, monkeypatch
):
    def make_batch(name, *rows):
        return read_raw(spark, write_tables(tmp_path / name, raw_estudiantes=rows))

    def read_stored_rows():
        return collect_sorted_tuples(
            unify.read_unified(workspace).select("id", "copies")
        )

    first_batch = make_batch(
        "first", make_raw_student(id=1), make_raw_student(id=2, ano="2021")
    )
    unify.write_unified(first_batch, workspace)
    assert collect_sorted_tuples(increments.append_unified(first_batch, workspace)) == [
        ("matriculados", 2, 0, 2, 0)
    ]

    reformatted_duplicate = make_raw_student(
        id=3, tabla="matriculados_2021", ano=None, sexo=" hombre "
    )
    second_batch = make_batch(
        "second",
        reformatted_duplicate,
        *(make_raw_student(id=row_id, modalidad="Virtual") for row_id in (4, 5)),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(increments, "remember", lambda *_: 1 / 0)
        increments.append_unified(second_batch, workspace)
    increments.append_unified(second_batch, workspace)
    assert read_stored_rows() == [(1, 1), (2, 1), (4, 2)]
    assert collect_sorted_tuples(
        unify.read_unified(workspace).select("modalidad").dropna()
    ) == [("virtual",)]

    unify.write_unified(first_batch.filter("id = 1"), workspace)
    assert collect_sorted_tuples(
        increments.append_unified(second_batch, workspace)
    ) == [("matriculados", 3, 1, 0, 2)]
    assert (
        collect_sorted_tuples(
            increments.append_unified(second_batch.limit(0), workspace)
        )
        == []
    )
    assert read_stored_rows() == [(1, 1), (3, 1), (4, 2)]


def test_append_unified_shuffles_only_duplicates_within_batch(
    spark, workspace, rows_given_to
):
    dedup_input_counts = rows_given_to(unify, "_collapse_copies")
    batch_df = spark.range(502).selectExpr(
        "id", "0 AS source", "'c' AS tabla", "'c' AS category", "string(id % 500) AS x"
    )
    assert collect_sorted_tuples(increments.append_unified(batch_df, workspace)) == [
        ("c", 502, 2, 0, 500)
    ]
    assert collect_sorted_tuples(
        unify.read_unified(workspace).filter("copies > 1").select("id", "copies")
    ) == [(0, 2), (1, 2)]
    assert 4 <= sum(dedup_input_counts) < 15
