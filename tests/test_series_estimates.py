from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pytest

from rollbook.model.policy import PUBLIC_SECTOR_POLICY
from rollbook.operators.segmented import TERMS, fit_breaks
from rollbook.plans.impact import differences, interrupted, trends
from rollbook.plans.impact.series import KIND_KEYS, SERIES_KEYS
from tests.builders import make_series_df
from tests.least_squares import fit, compute_inference_stats, fit_segmented
from tests.support import (
    assert_same_rows,
    crosscheck_frame,
    get_data_dir,
    query,
    collect_dicts,
    collect_sorted_tuples,
)

NOISY_TOTALS = [50, 57, 52, 66, 61, 58, 75, 71, 80, 99, 104, 101, 118, 121]
NOISELESS_TOTALS = [
    10**9 + 3 * t + (12 + 2 * (t - 10)) * (t >= 10) for t in range(1, 15)
]


@pytest.fixture(scope="module")
def points(tables):
    series = crosscheck_frame("enrolment_by_sector", tables).sort_values("t")
    series["break_t"] = series.tipo_evento.map(
        series[series.periodo == "2022-S2"].groupby("tipo_evento").t.max()
    )
    return series[series.sector.isin(["Oficial", "Privada"])]


def iter_series(points):
    for (event_type, sector), series in points.groupby(SERIES_KEYS):
        yield {"tipo_evento": event_type, "sector": sector}, series, int(
            series.break_t.max()
        )


def test_its_coefficients_and_newey_west_errors_match_reference(
    spark, tables, points, workspace
):
    expected = []
    for keys, series, break_t in iter_series(points):
        model = fit_segmented(series.total, series.t, break_t)
        for term, estimate, std_error in zip(
            TERMS, model.coefficients, model.errors(lags=2), strict=True
        ):
            expected.append(
                keys
                | {"term": term, "estimate": estimate}
                | compute_inference_stats(estimate, std_error)
            )
    assert_same_rows(
        collect_dicts(interrupted.its_report(spark, tables, workspace.root)), expected
    )

    reports = collect_dicts(workspace.reports().table("its").read())
    first_report = next(
        row
        for row in reports
        if all(row[key] == expected[0][key] for key in SERIES_KEYS)
    )
    assert len(reports) == len(expected) / len(TERMS)
    assert first_report["coefficients"][0]["estimate"] == round(
        expected[0]["estimate"], 4
    )
    assert [placebo["shift"] for placebo in first_report["placebos"]] == [-4, -2]
    assert first_report["chow"]["f_stat"] > 0 and first_report["fit"]["r2"] > 0
    csv_files = Path(workspace.reports("csv").path).glob(
        "counterfactuals/tipo_evento=*/sector=*/*.csv"
    )
    assert len(list(csv_files)) == len(reports)


def test_its_break_sensitivity_matches_reference(spark, tables, points):
    expected = []
    for keys, series, break_t in iter_series(points):
        for shift in (-4, -2, -1, 0, 1):
            model = fit_segmented(series.total, series.t, break_t + shift)
            level, trend = (
                compute_inference_stats(model.coefficients[i], model.errors(lags=2)[i])
                for i in (2, 3)
            )
            expected.append(
                keys
                | {
                    "shift": shift,
                    "break_t": break_t + shift,
                    "alpha2": model.coefficients[2],
                }
                | {
                    "alpha2_low": level["ci_low"],
                    "alpha2_high": level["ci_high"],
                    "alpha2_p": level["p_value"],
                }
                | {"alpha3": model.coefficients[3], "alpha3_p": trend["p_value"]}
            )
    assert_same_rows(
        collect_dicts(interrupted.its_break_sensitivity(spark, tables)), expected
    )


def test_its_functional_forms_match_reference(spark, tables, points):
    expected = []
    for keys, series, break_t in iter_series(points):
        y = series.total.to_numpy()
        t = series.t.to_numpy()
        models_by_form = {
            "level": fit_segmented(y, t, break_t),
            "log": fit_segmented(np.log1p(y), t, break_t),
            "difference": fit_segmented(np.diff(y), t[1:], break_t),
            "quadratic": fit_segmented(y, t, break_t, t**2),
        }
        for form, model in models_by_form.items():
            n, k = model.design.shape
            expected.append(
                keys
                | {
                    "form": form,
                    "n_obs": n,
                    "alpha2": model.coefficients[2],
                    "alpha3": model.coefficients[3],
                }
                | {
                    "aic": model.deviance + 2 * k,
                    "bic": model.deviance + k * math.log(n),
                }
            )
    assert_same_rows(
        collect_dicts(interrupted.its_functional_forms(spark, tables)), expected
    )


def test_its_leave_one_year_out_matches_reference(spark, tables, points):
    expected = []
    for keys, series, break_t in iter_series(points):
        for year in series.ano.unique():
            subset = series[series.ano != year]
            model = fit_segmented(subset.total, subset.t, break_t)
            (*_, level, trend), (*_, level_se, trend_se) = (
                model.coefficients,
                model.errors(lags=2),
            )
            estimates = {
                "alpha2": level,
                "alpha2_se": level_se,
                "alpha3": trend,
                "alpha3_se": trend_se,
            }
            expected.append(
                keys | {"omitted_year": year, "n_obs": len(subset)} | estimates
            )
    assert_same_rows(
        collect_dicts(interrupted.its_year_sensitivity(spark, tables)), expected
    )


def test_its_by_programme_handles_gaps_and_short_series(spark):
    data_dir = get_data_dir("sf0.01")
    sql = """
        SELECT codigo_snies_programa AS code, dense_rank() OVER (ORDER BY ano_semestre) AS t, sum(cantidad) AS total
        FROM wh_estudiantes JOIN wh_programa p ON p.id = programa_id JOIN wh_tiempo w ON w.id = tiempo_id
        WHERE tipo_evento = 'matriculados'
        GROUP BY code, ano_semestre
        ORDER BY t
    """
    expected = []
    for code, series in query(sql, data_dir).df().groupby("code"):
        post = series[series.t >= 10]
        if (
            10 in post.t.values
            and len(series) >= 5
            and 2 <= len(post) <= len(series) - 2
        ):
            model = fit_segmented(series.total, series.t, 10)
            std_errors = model.errors(lags=2)
            effects = post.total - np.polyval(model.coefficients[1::-1], post.t)
            expected.append(
                {"codigo_snies_programa": code, "n_obs": len(series)}
                | dict(zip(TERMS, model.coefficients, strict=True))
                | {
                    "alpha2_se": std_errors[2],
                    "alpha3_se": std_errors[3],
                    "cumulative_effect": effects.sum(),
                }
            )
    assert_same_rows(
        collect_dicts(interrupted.its_by_programme(spark, data_dir)),
        expected,
        tolerance=1e-6,
    )


def test_p_values_are_null_for_perfect_fit_but_not_for_near_perfect_fit(spark):
    perturbed_totals = [total + (t == 3) for t, total in enumerate(NOISELESS_TOTALS)]
    series_df = make_series_df(
        spark,
        {
            ("a", "Oficial"): NOISELESS_TOTALS,
            ("b", "Oficial"): [7] * 14,
            ("c", "Oficial"): perturbed_totals,
        },
    )
    fits_df = fit_breaks(interrupted.get_sector_points(series_df), SERIES_KEYS)
    exact_fit, constant_fit, perturbed_fit = collect_dicts(
        interrupted.with_chow_test(fits_df)
        .select("*", *interrupted.fit_statistic_columns()[1:])
        .sort(*KIND_KEYS)
    )
    assert [exact_fit[term] for term in TERMS] == [10**9, 3, 12, 2]
    assert (
        exact_fit["alpha2_se"],
        exact_fit["r2"],
        exact_fit["aic"],
        exact_fit["durbin_watson"],
        exact_fit["f_stat"],
    ) == (0, 1, None, None, None)
    assert constant_fit["r2"] is None
    assert perturbed_fit["aic"] is not None and perturbed_fit["significant"]
    assert (
        collect_sorted_tuples(
            interrupted.coefficients(fits_df.filter("ssr = 0"), SERIES_KEYS).select(
                "p_value"
            )
        )
        == [(None,)] * 8
    )


def test_series_with_insufficient_data_are_excluded_with_reason(spark):
    series_df = make_series_df(
        spark,
        {
            ("gap", "Oficial"): [*NOISY_TOTALS[:9], None, *NOISY_TOTALS[10:]],
            ("late", "Oficial"): [None] * 8 + NOISY_TOTALS[8:],
            ("short", "Oficial"): [None] * 7 + NOISY_TOTALS[7:11],
            ("signs", "Privada"): [None] * 7 + [-1, -2, -4, -3, -9],
            ("signs", None): NOISY_TOTALS,
        },
    )
    flagged_df = interrupted.with_break_columns(
        series_df.filter("sector = 'Oficial'"), SERIES_KEYS, PUBLIC_SECTOR_POLICY.start
    )
    assert collect_sorted_tuples(
        flagged_df.select(*KIND_KEYS, "left_out").distinct()
    ) == [
        ("gap", "lacks 2022-S2"),
        ("late", "under 2 points on one side"),
        ("short", "under 5 points"),
    ]
    points_df = interrupted.get_sector_points(series_df)
    forms_df = interrupted.fit_functional_forms(points_df, SERIES_KEYS).selectExpr(
        "form", "n_obs", "isnull(alpha2)", "isnull(aic)"
    )
    assert collect_sorted_tuples(forms_df) == [
        ("difference", 4, True, True),
        ("level", 5, False, False),
        ("log", 0, True, True),
        ("quadratic", 5, False, True),
    ]
    shifted_df = interrupted.fit_shifted_breaks(
        points_df, SERIES_KEYS, [-4, -1]
    ).select(*interrupted.break_effect_columns())
    assert collect_sorted_tuples(shifted_df) == [
        (-4, 6, *[None] * 6),
        (-1, 9, *[None] * 6),
    ]
    assert collect_sorted_tuples(
        interrupted.scenarios(series_df).groupBy(*KIND_KEYS).count()
    ) == [("gap", 4), ("short", 2), ("signs", 3)]


def fit_diff_in_diff(points):
    treated = points.sector == "Oficial"
    post = points.periodo >= "2022-S2"
    model = fit(points.total, 1, post, treated, post & treated)
    return (
        model,
        model.coefficients[3],
        model.errors(correction=len(points) / (len(points) - 4))[3],
    )


def test_did_estimate_and_hc1_errors_match_reference(spark, tables, points):
    expected = []
    for event_type, group in points.groupby("tipo_evento"):
        model, beta3, std_error = fit_diff_in_diff(group)
        fit_stats = {
            "r2": 1 - model.ssr / fit(group.total, 1).ssr,
            "aic": model.deviance + 8,
        }
        expected.append(
            {"tipo_evento": event_type, "n_obs": len(group), "beta3": beta3}
            | compute_inference_stats(beta3, std_error)
            | fit_stats
        )
    assert_same_rows(
        collect_dicts(differences.did_sector_estimate(spark, tables)), expected
    )


def test_departments_without_both_sectors_have_no_estimate(spark):
    data_dir = get_data_dir("sf0.01")
    keys = ["codigo_departamento", "nombre_departamento"]
    expected = []
    totals = crosscheck_frame("enrolment_by_department", data_dir)
    for department, group in totals[totals.sector.isin(["Oficial", "Privada"])].groupby(
        keys
    ):
        row = dict(zip(keys, department, strict=True)) | {"n_obs": len(group)}
        row |= dict.fromkeys(("beta3", "std_error", "p_value"))
        if group.groupby(["sector", group.periodo >= "2022-S2"]).ngroups == 4:
            _, beta3, std_error = fit_diff_in_diff(group)
            row |= {
                "beta3": beta3,
                "std_error": std_error,
                "p_value": compute_inference_stats(beta3, std_error)["p_value"],
            }
        expected.append(row)
    assert_same_rows(
        collect_dicts(differences.did_by_department(spark, data_dir)), expected
    )


def test_did_with_four_observations_has_estimate_but_no_inference_stats(spark):
    leading_nulls = [None] * 8
    series_df = make_series_df(
        spark,
        {
            ("a", "Oficial"): [*leading_nulls, 5, 9],
            ("a", "Privada"): [*leading_nulls, 1, 2],
            ("b", "Oficial"): NOISY_TOTALS,
        },
    )
    estimates_df = differences.estimate_sector_did(series_df, KIND_KEYS).select(
        *KIND_KEYS, "n_obs", "beta3", "std_error", "r2", "aic"
    )
    assert collect_sorted_tuples(estimates_df) == [
        ("a", 4, 3.0, None, None, None),
        ("b", 14, None, None, None, None),
    ]


def test_parallel_trends(spark):
    leading_nulls = [None] * 5
    series_df = make_series_df(
        spark,
        {
            ("drifting", "Oficial"): [*leading_nulls, 11, 12, 16, 10, 30],
            ("drifting", "Privada"): [*leading_nulls, 0, 0, 0, 0, 0],
            ("level", "Oficial"): [*leading_nulls, 5, 6, 7, 8],
            ("level", "Privada"): [*leading_nulls, 1, 2, 3, 4],
            ("level", None): [*leading_nulls, 1, 1, 1, 1, 1],
            ("unbroken", "Oficial"): NOISY_TOTALS[:9],
            ("unbroken", "Privada"): NOISY_TOTALS[:9],
        },
    )
    t_stat = 3 / math.sqrt(7 / 3)
    p_value = 1 - t_stat / math.sqrt(2 + t_stat**2)
    assert collect_sorted_tuples(
        differences.parallel_trends(differences.compute_event_study_gaps(series_df))
    ) == [
        ("drifting", 3, 3.0, pytest.approx(t_stat), pytest.approx(p_value), True),
        ("level", 3, 0.0, None, None, None),
    ]


def test_period_changes_lag_by_row_and_pre_period_can_include_run_up(spark):
    series_df = make_series_df(spark, {("a", "Mixta"): [0, 10, *[None] * 6, 20, 30]})
    changes_df = trends.compute_period_changes(series_df).select(
        "t", "var_pct_sem", "var_pct_anual"
    )
    assert collect_sorted_tuples(changes_df) == [
        (1, None, None),
        (2, None, None),
        (9, 100.0, None),
        (10, 50.0, 200.0),
    ]
    assert collect_sorted_tuples(trends.compute_pre_post_means(series_df))[0][2:] == (
        2,
        1,
        5.0,
        30.0,
        500.0,
    )
    assert collect_sorted_tuples(
        trends.compute_pre_post_means(series_df, skip_run_up=False)
    )[0][2:] == (3, 1, 10.0, 30.0, 200.0)
