from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from rollbook.model.star import DIMENSIONS, DIM_INSTITUTION, STUDENT_FACTS
from rollbook.plans.marts import students
from rollbook.plans.star import facts, incremental
from rollbook.session import create_local_df
from rollbook.sources.inputs import read_raw, read_warehouse
from tests.builders import make_raw_student, write_tables
from tests.support import query, collect_dicts, collect_sorted_tuples

STORED_AT = datetime(2024, 1, 2, 3, 4, 5, 6)


def make_stored_fact(cantidad, **overrides):
    return (
        dict.fromkeys(STUDENT_FACTS.grain, 1)
        | {"tipo_evento": "matriculados", "cantidad": cantidad}
        | overrides
    )


@pytest.fixture(scope="module")
def restated(tmp_path_factory) -> str:
    """Write a warehouse with one period and a raw batch that restates it and adds a new period."""
    geography_row = {
        "codigo_departamento": 5,
        "nombre_departamento": "norte",
        "codigo_municipio": 501,
        "nombre_municipio": "",
    }
    return write_tables(
        tmp_path_factory.mktemp("restated"),
        wh_institucion=[
            {"codigo_ies": 10, "nombre_ies": "old name", "caracter_ies": ' "a"\n'},
            {"id": 5, "codigo_ies": 99, "nombre_ies": "gone"},
        ],
        wh_programa=[{"codigo_snies_programa": 70, "nombre_programa": "ceramica"}],
        wh_geografia=[geography_row],
        wh_tiempo=[{"ano": 2020, "semestre": 1, "ano_semestre": "2020-1"}],
        wh_sexo=[
            {"id_sexo": 1, "sexo": "Masculino"},
            {"id_sexo": 2, "sexo": "Femenino"},
        ],
        wh_estudiantes=[
            make_stored_fact(4),
            make_stored_fact(5),
            make_stored_fact(3, sexo_id=2),
            make_stored_fact(8, tiempo_id=2),
            make_stored_fact(6, tipo_evento="otro"),
        ],
        raw_estudiantes=[
            make_raw_student(matriculados="11"),
            make_raw_student(matriculados="12"),
            make_raw_student(id_sexo="2", matriculados="3"),
            make_raw_student(semestre="2", matriculados="20"),
            make_raw_student(
                semestre="2", codigo_de_la_institucion="11", matriculados="-1"
            ),
            make_raw_student(codigo_de_la_institucion="0"),
        ],
    )


def test_invalid_rows_list_all_rejection_reasons(spark, tmp_path):
    rows = [
        make_raw_student(codigo_del_municipio_programa="0", matriculados="-3"),
        make_raw_student(
            codigo_del_municipio_ies=" ",
            codigo_del_municipio="501",
            matriculados=None,
            matriculados_2018="4",
        ),
        make_raw_student(matriculados="nan", matriculados_2018="4"),
        make_raw_student(
            codigo_de_la_institucion="0", codigo_del_municipio_programa="777"
        ),
        make_raw_student(codigo_del_municipio_ies="x", id_sexo=None, semestre="1.7"),
        make_raw_student(
            tabla="otros", codigo_snies_del_programa="71", programa_academico="None"
        ),
    ]
    dimensions, resolved_facts = facts.resolve_raw_facts(
        read_raw(spark, write_tables(tmp_path, raw_estudiantes=rows)), [STUDENT_FACTS]
    )
    assert collect_sorted_tuples(
        resolved_facts[STUDENT_FACTS].select("source_id", "reasons")
    ) == [
        (1, []),
        (2, []),
        (3, ["measure"]),
        (4, ["institution", "programme_place"]),
        (5, ["institution_place", "sex", "period"]),
        (6, ["measure", "programme"]),
    ]
    assert collect_sorted_tuples(
        facts.count_load_outcomes(resolved_facts[STUDENT_FACTS], STUDENT_FACTS).drop(
            "fact_table"
        )
    ) == [
        ("matriculados", 5, 1, 1, 1, 2, 1),
        ("otros", 1, 1, 0, 0, 0, 0),
    ]
    assert collect_sorted_tuples(
        dimensions[DIM_INSTITUTION.name].select("id", "codigo_ies")
    ) == [(1, 0), (2, 10)]


def test_upsert_preserves_surrogate_keys_and_timestamps_only_changed_rows(
    spark, restated, workspace
):
    first_run, second_run = (
        incremental.dim_institution_upsert(spark, restated, workspace.root)
        for _ in range(2)
    )
    assert collect_sorted_tuples(
        first_run.select("id", "codigo_ies", "nombre_ies", "caracter_ies", "action")
    ) == [
        (1, 10, "universidad uno", ' "a"\n', "update"),
        (5, 99, "gone", None, "keep"),
        (6, 11, "universidad uno", None, "insert"),
    ]
    assert collect_sorted_tuples(second_run.select("action")) == [("keep",)] * 3
    timestamps = collect_sorted_tuples(
        workspace.star.table(DIM_INSTITUTION.name)
        .read()
        .select("id", "created_at", "updated_at")
    )
    assert [
        (created_at == STORED_AT, updated_at == STORED_AT)
        for _, created_at, updated_at in timestamps
    ] == [
        (True, False),
        (True, True),
        (False, False),
    ]


def test_appends_only_new_periods_after_failed_run(
    spark, restated, workspace, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(incremental, "_numbered_after", lambda *_: 1 / 0)
        incremental.fact_append_new_periods(spark, restated, workspace.root)
    first_run, second_run = (
        collect_sorted_tuples(
            incremental.fact_append_new_periods(spark, restated, workspace.root)
        )
        for _ in range(2)
    )
    assert [row[2:] for row in first_run] == [
        (1, "keep", 3, 3, 12),
        (2, "append", 0, 2, 19),
        (1, "keep", 0, 1, 6),
    ]
    assert [row[2:] for row in second_run] == [
        (1, "keep", 3, 3, 12),
        (2, "keep", 2, 2, 19),
        (1, "keep", 0, 1, 6),
    ]
    # An orphaned fact row already references tiempo_id 2, so the new period must not reuse that key.
    appended_df = workspace.star.table(STUDENT_FACTS.name).read().filter("id > 5")
    assert collect_sorted_tuples(
        appended_df.select("id", "institucion_id", "tiempo_id", "cantidad")
    ) == [(6, 1, 3, 20), (7, 6, 3, -1)]


def test_merge_replaces_only_facts_with_restated_keys(spark, restated, workspace):
    first_run, second_run = (
        collect_sorted_tuples(
            incremental.fact_merge_restatements(spark, restated, workspace.root)
        )
        for _ in range(2)
    )
    assert [row[-3:] for row in first_run] == [
        (12, 9, "update"),
        (20, None, "insert"),
        (3, 3, "same"),
        (-1, None, "insert"),
    ]
    assert {row[-1] for row in second_run} == {"same"}
    stored_df = workspace.star.table(STUDENT_FACTS.name).read()
    assert collect_sorted_tuples(stored_df.select("id", "cantidad")) == [
        (3, 3),
        (4, 8),
        (5, 6),
        (6, 12),
        (7, 20),
        (8, -1),
    ]


def test_merge_copies_unmatched_facts_without_shuffle(
    spark, restated, workspace, rows_given_to
):
    incremental.seed_from_warehouse(read_warehouse(spark, restated), workspace)
    table = workspace.star.table(STUDENT_FACTS.name)
    ids_df = spark.range(101, 601).selectExpr("id", "id AS programa_id")
    unmatched_df = ids_df.crossJoin(table.read().filter("id = 1").drop(*ids_df.columns))
    table.append(unmatched_df.select(table.read().columns), STUDENT_FACTS.partition_by)
    rows_before_merge = collect_sorted_tuples(table.read())

    shuffled_row_counts = rows_given_to(incremental, "as_stored")
    incremental.fact_merge_restatements(spark, restated, workspace.root)
    assert (
        collect_sorted_tuples(table.read().filter("id <= 600")) == rows_before_merge[2:]
    )
    assert collect_sorted_tuples(
        table.read().filter("id > 600").select("cantidad")
    ) == [(-1,), (12,), (20,)]
    assert 3 <= sum(shuffled_row_counts) < 15


def test_admission_rates_round_half_up(spark):
    rows = [
        ("inscritos", 1, 1, 20_000),
        ("admitidos", 1, 1, 201),
        ("admitidos", 2, 1, 5),
    ]
    star = {
        "fact_estudiantes": create_local_df(
            spark,
            rows,
            "tipo_evento string, programa_id int, tiempo_id int, cantidad long",
        ),
        "dim_programa": spark.range(3).selectExpr(
            "id", "id AS codigo_snies_programa", "'p' AS nombre_programa"
        ),
        "dim_tiempo": spark.sql(
            "SELECT 1 AS id, 2020 AS ano, 1 AS semestre, '2020-1' AS ano_semestre"
        ),
    }
    assert collect_sorted_tuples(students.rank_by_admission_rate(star)) == [
        (1, 1, "p", "2020-1", 20_000, 201, 1.01)
    ]


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, tmp_path):
    values = np.random.default_rng(2).integers(-5, 3000, 20_000)
    period = {"ano": 2020, "semestre": 1}
    data_dir = write_tables(
        tmp_path,
        wh_tiempo=[period],
        wh_estudiantes=[make_stored_fact(int(value)) for value in values],
    )
    (row,) = collect_dicts(students.approx_count_quantiles(spark, data_dir))
    assert (row["fact_rows"], row["min_value"], row["max_value"]) == (
        len(values),
        values.min(),
        values.max(),
    )
    for name, probability in students.COUNT_QUANTILES.items():
        assert row[name] in values
        assert (
            np.mean(values < row[name]) - 0.005
            <= probability
            <= np.mean(values <= row[name]) + 0.005
        )
