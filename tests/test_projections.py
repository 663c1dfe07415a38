"""Evaluate forecasts and counterfactual predictions on held-out counts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from rollbook.plans.impact import projections
from rollbook.session import create_local_df
from tests.support import collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def totals(spark):
    """Build synthetic institution totals with a size, trend, noise and gaps. Public ones are 20% higher from 2022-S2."""
    rng, rows = np.random.default_rng(4), []
    for code in range(450):
        log_size = rng.uniform(3, 7)
        trend = rng.normal(0.01, 0.015)
        is_public = code % 3 == 0
        for t in np.flatnonzero(rng.random(14) < 0.9).tolist():
            log_total = log_size + trend * t - 0.05 * (t % 2) + rng.normal(0, 0.15)
            total = round(np.exp(log_total) * (1.2 if is_public and t >= 9 else 1))
            rows.append(
                (
                    code,
                    "Oficial" if is_public else "Privada",
                    2018 + t // 2,
                    t % 2 + 1,
                    total,
                )
            )
    rows += [
        (900, "Privada", 2024, 1, 50),
        (900, "Privada", 2018, 1, -3),
        (901, None, 2024, 1, 0),
    ]
    return create_local_df(
        spark,
        rows,
        "codigo_ies long, sector string, ano long, semestre long, total long",
    )


def test_forecast_beats_naive_baseline_without_data_leakage(totals):
    forecast_df = projections.forecast_year_ahead(totals, "codigo_ies")
    (errors,) = collect_dicts(projections.forecast_errors(forecast_df))
    assert (
        errors["row_count"] == totals.filter("ano = 2024 AND codigo_ies < 900").count()
    )
    assert errors["model_error"] < 0.9 * errors["baseline_error"]

    perturbed_df = projections.forecast_year_ahead(
        totals.withColumn("total", expr("if(ano < 2024, total, 3 * total)")),
        "codigo_ies",
    )
    assert collect_sorted_tuples(
        perturbed_df.drop("observed")
    ) == collect_sorted_tuples(forecast_df.drop("observed"))


def test_counterfactual_beats_linear_baseline_and_recovers_effect(totals):
    counterfactual_df = projections.predict_counterfactual(totals)
    errors_by_role = {
        row["role"]: row
        for row in collect_dicts(projections.forecast_errors(counterfactual_df, "role"))
    }
    assert (
        errors_by_role["holdout"]["model_error"]
        < 0.85 * errors_by_role["holdout"]["baseline_error"]
    )
    effect_ratio = (
        counterfactual_df.filter("role = 'treated'")
        .agg(expr("median(observed / predicted)"))
        .first()[0]
    )
    assert effect_ratio == pytest.approx(1.2, abs=0.03)

    is_held_out = (
        "(sector = 'Oficial' OR codigo_ies % 5 = 0) AND 2 * ano + semestre >= 4046"
    )
    perturbed_df = projections.predict_counterfactual(
        totals.withColumn("total", expr(f"if({is_held_out}, 3 * total, total)"))
    )
    assert collect_sorted_tuples(
        perturbed_df.drop("observed", "effect")
    ) == collect_sorted_tuples(counterfactual_df.drop("observed", "effect"))


def test_counterfactual_falls_back_to_latest_count_without_training_data(spark):
    rows = [
        (1, "Oficial", year, 1, 10 * year - 20170)
        for year in (2018, 2019, 2020, 2021, 2023)
    ]
    public_only_df = create_local_df(
        spark,
        rows,
        "codigo_ies long, sector string, ano long, semestre long, total long",
    )
    assert collect_sorted_tuples(projections.predict_counterfactual(public_only_df))[0][
        4:
    ] == pytest.approx((60, 60, 40, 20))
