"""Compare alternating projections with least squares using unit and level dummies."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from rollbook.operators.demeaning import demean_two_ways, fit_by_projections
from rollbook.plans.impact import panel
from rollbook.session import create_local_df
from tests.least_squares import fit, one_hot_encode, compute_inference_stats
from tests.support import (
    assert_same_rows,
    crosscheck_frame,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.test_panel_estimates import is_treated, filter_eligible_institutions

OBSERVATIONS_SCHEMA = "unit long, level long, x double, y double"


def make_weakly_connected_panel() -> pd.DataFrame:
    """Build an unbalanced panel of three locations, with only one shared unit linking each adjacent pair."""
    rng = np.random.default_rng(0)
    unit_locations = [*((unit, unit % 3) for unit in range(30)), (0, 1), (1, 2)]
    panel_pdf = pd.DataFrame(
        [
            (unit, 3 * location + t, float(unit % 2 and t > 1))
            for unit, location in unit_locations
            for t in range(3)
        ],
        columns=["unit", "level", "x"],
    ).sample(frac=0.85, random_state=0)
    return panel_pdf.assign(
        y=0.3 * panel_pdf.x
        + panel_pdf.unit
        + np.sin(panel_pdf.level)
        + rng.normal(size=len(panel_pdf))
    )


def fit_with_dummies(y, x, units, levels) -> tuple[float, float, float]:
    """Return the coefficient of ``x`` with its unclustered and unit-clustered sandwich variances."""
    model = fit(y, x, *one_hot_encode(units), *one_hot_encode(levels))
    scores = np.linalg.pinv(model.design, rcond=1e-10)[0] * model.residuals
    unit_scores = np.array(one_hot_encode(units)) @ scores
    return model.coefficients[0], scores @ scores, unit_scores @ unit_scores


def test_absorbs_weakly_connected_levels_without_broadcast(spark, as_if_huge):
    panel_pdf = make_weakly_connected_panel()
    (result,) = collect_dicts(fit_by_projections(spark.createDataFrame(panel_pdf)))
    actual = (result["estimate"], result["variance"], result["clustered_variance"])
    assert actual == pytest.approx(
        fit_with_dummies(panel_pdf.y, panel_pdf.x, panel_pdf.unit, panel_pdf.level),
        abs=1e-8,
    )
    assert (
        result["n_units"],
        result["n_levels"],
        result["n_obs"],
        result["perfect"],
    ) == (30, 9, len(panel_pdf), False)


def test_municipality_by_period_fixed_effects_match_dummy_regression(
    spark, tables, monkeypatch
):
    geography = pd.read_parquet(f"{tables}/wh_geografia.parquet")
    facts = crosscheck_frame("sector_facts", tables).merge(
        geography, left_on="geografia_ies_id", right_on="id"
    )
    keys = ["codigo_ies", "sector", "codigo_municipio", "periodo"]
    enrolled = facts[facts.tipo_evento == "matriculados"]
    panel_pdf = filter_eligible_institutions(
        enrolled.groupby(keys, as_index=False).agg(total=("cantidad", "sum"))
    )
    cells = panel_pdf.codigo_municipio.astype(str) + panel_pdf.periodo
    n_units = panel_pdf.codigo_ies.nunique()
    beta, _, variance = fit_with_dummies(
        np.log1p(panel_pdf.total), is_treated(panel_pdf), panel_pdf.codigo_ies, cells
    )
    std_error = math.sqrt(variance * n_units / (n_units - 1))
    counts = {
        "n_institutions": n_units,
        "n_cells": cells.nunique(),
        "n_obs": len(panel_pdf),
    }
    expected = counts | {
        "beta": beta,
        "std_error": std_error,
        "effect_pct": 100 * math.expm1(beta),
    }
    expected |= compute_inference_stats(beta, std_error)
    for max_dense_cells in (10**6, 0):
        monkeypatch.setattr(panel, "MAX_DENSE_CELLS", max_dense_cells)
        assert_same_rows(
            collect_dicts(panel.twfe_same_municipality(spark, tables)),
            [expected],
            tolerance=1e-6,
        )


def test_regressor_collinear_with_fixed_effects_has_null_estimate(spark):
    rows = [
        (unit, t, float(t > 0), float(unit * t % 3))
        for unit in range(4)
        for t in range(3)
        if unit + t
    ]
    result_df = fit_by_projections(create_local_df(spark, rows, OBSERVATIONS_SCHEMA))
    assert collect_sorted_tuples(result_df.select("estimate", "variance", "n_obs")) == [
        (None, None, 11)
    ]


def test_empty_input_returns_one_row_with_null_estimates(spark):
    assert collect_sorted_tuples(
        fit_by_projections(create_local_df(spark, [], OBSERVATIONS_SCHEMA))
    ) == [(None, 0, None, None, 0, 0, None)]


def test_raises_if_not_converged_within_max_sweeps(spark):
    with pytest.raises(ArithmeticError):
        demean_two_ways(
            spark.createDataFrame(make_weakly_connected_panel()), ["y"], max_sweeps=1
        )
