"""Compare the two-pass fixed effects estimator with least squares using institution dummies."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from rollbook.plans.impact import panel
from rollbook.session import create_local_df
from tests.least_squares import fit, one_hot_encode, compute_inference_stats
from tests.support import (
    assert_same_rows,
    crosscheck_frame,
    get_data_dir,
    collect_dicts,
    collect_sorted_tuples,
)

SCHEMA = "tipo_evento string, codigo_ies long, sector string, ano long, semestre long, total long"


@pytest.fixture(scope="module")
def data() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def observations(data) -> pd.DataFrame:
    return crosscheck_frame("institution_panel", data)


def filter_eligible_institutions(panel_pdf: pd.DataFrame) -> pd.DataFrame:
    panel_pdf = panel_pdf[
        panel_pdf.sector.isin(["Oficial", "Privada"]) & (panel_pdf.total >= 0)
    ]
    return panel_pdf[panel_pdf.groupby("codigo_ies").periodo.transform("nunique") >= 4]


def is_treated(panel_pdf: pd.DataFrame, start_period: str = "2022-S2") -> pd.Series:
    return (panel_pdf.sector == "Oficial") & (panel_pdf.periodo >= start_period)


def estimate_with_dummies(
    panel_pdf: pd.DataFrame, treated: pd.Series, *fields: str
) -> dict:
    panel_pdf = filter_eligible_institutions(panel_pdf)
    model = fit(
        np.log1p(panel_pdf.total),
        treated[panel_pdf.index],
        *one_hot_encode(panel_pdf.codigo_ies),
        *one_hot_encode(panel_pdf.periodo),
    )
    n_units = panel_pdf.codigo_ies.nunique()
    beta = model.coefficients[0]
    std_error = model.errors(
        correction=len(panel_pdf)
        / (len(panel_pdf) - n_units - panel_pdf.periodo.nunique())
    )[0]
    stats = {
        "beta": beta,
        "effect_pct": 100 * math.expm1(beta),
    } | compute_inference_stats(beta, std_error)
    return {"n_institutions": n_units, "n_obs": len(panel_pdf)} | {
        field: stats[field] for field in ("beta", *fields)
    }


def make_synthetic_panel(event_type, totals_by_institution):
    """Build panel rows starting at 2021-S2. Institutions with an even code are public."""
    return [
        (
            event_type,
            code,
            "Privada" if code % 2 else "Oficial",
            2021 + (t + 1) // 2,
            2 - t % 2,
            total,
        )
        for code, series in totals_by_institution.items()
        for t, total in enumerate(series)
    ]


def test_twfe_is_estimated_separately_per_event_type(spark, data):
    facts = crosscheck_frame("sector_facts", data).merge(
        pd.read_parquet(f"{data}/wh_geografia.parquet"),
        left_on="geografia_ies_id",
        right_on="id",
    )
    keys = ["tipo_evento", "codigo_ies", "sector", "nombre_departamento", "periodo"]
    totals = facts.groupby(keys, as_index=False).agg(total=("cantidad", "sum"))
    fields = ("std_error", "ci_low", "ci_high", "p_value", "effect_pct")
    expected = [
        {"tipo_evento": event_type}
        | estimate_with_dummies(panel_pdf, is_treated(panel_pdf), *fields)
        for event_type, panel_pdf in totals.groupby("tipo_evento")
    ]
    assert_same_rows(
        collect_dicts(panel.did_panel_twfe(spark, data)), expected, tolerance=1e-9
    )


def test_standard_errors_are_clustered_by_institution(spark, data, observations):
    panel_pdf = filter_eligible_institutions(observations)
    model = fit(
        np.log1p(panel_pdf.total),
        is_treated(panel_pdf),
        *one_hot_encode(panel_pdf.codigo_ies),
        *one_hot_encode(panel_pdf.periodo),
    )
    weights = np.linalg.pinv(model.design, rcond=1e-10)[0]
    scores = np.array(one_hot_encode(panel_pdf.codigo_ies)) @ (
        weights * model.residuals
    )
    n_units = len(scores)
    n_obs = len(panel_pdf)
    beta = model.coefficients[0]
    std_error = math.sqrt(
        scores
        @ scores
        * n_units
        / (n_units - 1)
        * (n_obs - 1)
        / (n_obs - panel_pdf.periodo.nunique() - 1)
    )
    expected = {
        "tipo_evento": "matriculados",
        "n_institutions": n_units,
        "n_obs": n_obs,
        "beta": beta,
    } | compute_inference_stats(beta, std_error)
    estimates_df = panel.twfe_clustered_errors(spark, data).where(
        "tipo_evento = 'matriculados'"
    )
    assert_same_rows(collect_dicts(estimates_df), [expected], tolerance=1e-9)


def test_sample_sensitivity_by_size_and_type_with_many_partitions(
    spark, data, observations, as_if_huge
):
    max_total = observations.groupby("codigo_ies").total.transform("max")
    sample_masks = {f"min_{size}": max_total >= size for size in (0, 500, 1000)}
    sample_masks["universities"] = (
        observations.caracter_ies.str.lower() == "universidad"
    )
    expected = [
        {"sample_name": name}
        | estimate_with_dummies(
            observations[mask],
            is_treated(observations),
            "std_error",
            "p_value",
            "effect_pct",
        )
        for name, mask in sample_masks.items()
    ]
    assert_same_rows(
        collect_dicts(panel.twfe_sample_sensitivity(spark, data)),
        expected,
        tolerance=1e-9,
    )


def test_placebo_estimates_match_dummy_regression(spark, data, observations):
    pre_policy = observations[observations.periodo < "2022-S2"]
    private = observations[observations.sector == "Privada"]
    is_large = private.codigo_ies.isin(pre_policy[pre_policy.total >= 1000].codigo_ies)
    samples = {
        "break_2020_2": (pre_policy, is_treated(pre_policy, "2020-S2")),
        "break_2021_2": (pre_policy, is_treated(pre_policy, "2021-S2")),
        "large_private": (private, is_large & (private.periodo >= "2022-S2")),
    }
    expected = [
        {"placebo": name} | estimate_with_dummies(*sample, "std_error", "p_value")
        for name, sample in samples.items()
    ]
    assert_same_rows(
        collect_dicts(panel.twfe_placebo_tests(spark, data)), expected, tolerance=1e-9
    )


def test_department_by_period_fixed_effects_match_dummy_regression(
    spark, data, observations
):
    panel_pdf = filter_eligible_institutions(observations)
    cells = panel_pdf.nombre_departamento + panel_pdf.periodo
    beta = fit(
        np.log1p(panel_pdf.total),
        is_treated(panel_pdf),
        *one_hot_encode(panel_pdf.codigo_ies),
        *one_hot_encode(cells),
    ).coefficients[0]
    counts = {
        "n_institutions": panel_pdf.codigo_ies.nunique(),
        "n_cells": cells.nunique(),
        "n_obs": len(panel_pdf),
    }
    expected = counts | {"beta": beta, "effect_pct": 100 * math.expm1(beta)}
    assert_same_rows(
        collect_dicts(panel.twfe_same_department(spark, data)),
        [expected],
        tolerance=1e-9,
    )


def test_event_study_matches_dummy_regression(spark, data, observations):
    panel_pdf = filter_eligible_institutions(observations)
    periods = sorted(set(panel_pdf.periodo) - {"2022-S1"})
    interactions = [
        (panel_pdf.sector == "Oficial") & (panel_pdf.periodo == period)
        for period in periods
    ]
    model = fit(
        np.log1p(panel_pdf.total),
        *interactions,
        *one_hot_encode(panel_pdf.codigo_ies),
        *one_hot_encode(panel_pdf.periodo),
    )
    std_errors = model.errors(
        correction=len(panel_pdf)
        / (len(panel_pdf) - panel_pdf.codigo_ies.nunique() - 2 * len(periods))
    )
    expected = []
    for period, coef, std_error in zip(
        periods, model.coefficients, std_errors, strict=False
    ):
        row = {
            "ano": int(period[:4]),
            "semestre": int(period[-1]),
            "n_obs": (panel_pdf.periodo == period).sum(),
            "coef": coef,
        }
        expected.append(
            row
            | {
                name: value
                for name, value in compute_inference_stats(coef, std_error).items()
                if name != "p_value"
            }
        )
    assert_same_rows(
        collect_dicts(panel.panel_event_study(spark, data)), expected, tolerance=1e-9
    )


def test_degenerate_panels_have_null_estimates(spark):
    rows = [
        *make_synthetic_panel(
            "all treated", {0: [1, 5, 2, 9], 2: [4, 4, 8, 1], 4: [3, 9, 9, 2]}
        ),
        *make_synthetic_panel(
            "none treated", {1: [1, 5, 2, 9], 3: [4, 4, 8, 1], 5: [3, 9, 9, 2]}
        ),
        *make_synthetic_panel(
            "perfect", {0: [1, 1, 3, 3], 1: [4, 4, 4, 4], 2: [3, 3, 7, 7]}
        ),
        *make_synthetic_panel(
            "small", {0: [1, 5, 2, 9], 1: [4, 4, 8, 1], 3: [3, 9, -9, 2]}
        ),
        *make_synthetic_panel("too short", {0: [1, 5, 2], 1: [4, 4, 8]}) * 2,
    ]
    assert collect_sorted_tuples(
        panel.estimate_twfe_by_kind(create_local_df(spark, rows, SCHEMA))
    ) == [
        ("all treated", 3, 12, *[None] * 6),
        ("none treated", 3, 12, *[None] * 6),
        ("perfect", 3, 12, *[None] * 6),
        ("small", 2, 8, *[None] * 6),
    ]


def test_all_leads_and_lags_are_null_if_one_period_has_no_controls(spark):
    rows = make_synthetic_panel(
        "a", {0: [1, 5, 2, 9, 4], 1: [4, 4, 8, 1], 2: [3, 9, 9, 2, 7], 3: [2, 6, 1, 1]}
    )
    assert [
        row[3:]
        for row in collect_sorted_tuples(
            panel.estimate_leads_and_lags(create_local_df(spark, rows, SCHEMA))
        )
    ] == [(None,) * 4] * 4


def test_empty_input_returns_one_row_per_sample(spark):
    policy = panel.PUBLIC_SECTOR_POLICY
    estimates_df = panel.estimate_twfe_by_sample(
        create_local_df(spark, [], SCHEMA), panel.build_placebo_samples(policy), policy
    )
    assert (
        collect_sorted_tuples(estimates_df.select("n_institutions", "n_obs", "beta"))
        == [(0, 0, None)] * 3
    )
