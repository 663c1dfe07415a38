from __future__ import annotations

import pytest

from rollbook.plans.cleaning import unify
from rollbook.sources.inputs import read_raw
from tests.builders import write_tables
from tests.support import collect_sorted_tuples

# Synthetic rows with deliberate data quality issues.
ROWS = [
    {"tabla": "graduados_2020", "sexo": " MUJÉR ", "graduados": "7"},
    {"tabla": "graduados", "sexo": "mujer", "graduados": "7", "ano": "2020.0"},
    {"tabla": "graduados-2020", "sexo": "mujer", "graduados": "7.0", "ano": "s/d"},
    {"tabla": "graduados_2021", "sexo": "\xa0", "id_area": ""},
    {"tabla": "graduados", "ano": "junk"},
    *[{"tabla": "graduados"}] * 6,
    {"tabla": "graduados_unified", "sexo": "X"},
    {"tabla": "vacia_2019"},
]


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    return read_raw(
        spark, write_tables(tmp_path_factory.mktemp("raw"), raw_estudiantes=ROWS)
    )


def test_unification_row_counts_reconcile(raw, workspace):
    counts = unify.write_unified(raw, workspace)
    assert collect_sorted_tuples(counts) == [
        ("graduados", 11, 7, 1, 3, [2020]),
        ("vacia", 1, 1, 0, 0, []),
    ]
    stored = (
        workspace.unified.table("graduados_unified")
        .read()
        .select("id", "copies", "ano", "sexo")
    )
    assert collect_sorted_tuples(stored) == [
        (1, 2, 2020, "mujer"),
        (3, 1, 2020, "mujer"),
        (5, 1, None, None),
    ]
    assert collect_sorted_tuples(
        unify.unify(raw, keep=["sexo"]).select(*stored.columns)
    ) == collect_sorted_tuples(stored)


def test_rerunning_unification_drops_stale_rows_columns_and_categories(
    spark, raw, workspace
):
    unify.write_unified(raw, workspace)
    unify.write_unified(raw.filter("id <= 3"), workspace)
    assert workspace.unified.names() == ["graduados_unified"]
    parquet_df = spark.read.parquet(f"{workspace.root}/unified/graduados_unified")
    assert (parquet_df.count(), parquet_df.columns) == (
        2,
        ["id", "source", "copies", "ano", "sexo", "graduados"],
    )
