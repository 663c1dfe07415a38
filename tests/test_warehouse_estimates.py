"""End-to-end tests for the bootstrap and ML jobs, from warehouse tables to results and reports."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rollbook.plans.impact import differences, projections, resampling
from tests.least_squares import fit, fit_segmented
from tests.support import crosscheck_frame, get_data_dir, collect_dicts
from tests.test_resampling import assert_ci_matches_distribution


@pytest.fixture(scope="module")
def enrolled(tables) -> dict[str, np.ndarray]:
    """Return each sector's enrolment as an array of (t, total) rows. The policy starts at t = 10."""
    series = (
        crosscheck_frame("enrolment_by_sector", tables)
        .query("tipo_evento == 'matriculados'")
        .sort_values("t")
    )
    return {
        sector: group[["t", "total"]].to_numpy(float)
        for sector, group in series.groupby("sector")
    }


def draw_block_resamples(points: np.ndarray, seed: int) -> list[np.ndarray]:
    block_starts = np.random.default_rng(seed).integers(
        len(points), size=(3000, len(points) // 2)
    )
    return [
        points[indices[indices < len(points)]]
        for indices in np.sort(np.hstack([block_starts, block_starts + 1]))
    ]


def mean_absolute_log_error(rows: list[dict], prediction_col: str) -> float:
    return np.mean(
        [
            abs(math.log1p(row[prediction_col]) - math.log1p(row["observed"]))
            for row in rows
        ]
    )


def test_pretrend_test_matches_t_test_of_pre_treatment_gaps(spark, tables):
    gaps = (
        crosscheck_frame("event_study", tables)
        .query("pre_treatment")
        .groupby("tipo_evento")
        .coef
    )
    rows = collect_dicts(differences.pretrend_test(spark, tables))
    assert len(rows) == gaps.ngroups
    for row in rows:
        values = gaps.get_group(row["tipo_evento"])
        t_stat = values.mean() / values.sem()
        # Substituting t = sqrt(n - 1) * tan(angle) makes Student's t density proportional to cos(angle) ** (n - 2).
        angles = np.linspace(0, math.pi / 2, 200_000, endpoint=False)
        tail_mask = angles > math.atan(abs(t_stat) / math.sqrt(len(values) - 1))
        p_value = np.average(tail_mask, weights=np.cos(angles) ** (len(values) - 2))
        expected = (len(values), values.mean(), t_stat, p_value, bool(p_value >= 0.05))
        assert tuple(row.values())[1:] == pytest.approx(expected, abs=1e-4)


def test_its_confidence_intervals_match_reference_bootstrap(
    spark, tables, workspace, enrolled
):
    rows = collect_dicts(
        resampling.bootstrap_its(spark, tables, workspace.root).sort("term")
    )
    assert workspace.reports().table("bootstrap_its").read().count() == len(rows)
    samples = (sample.T for sample in draw_block_resamples(enrolled["Oficial"], 0))
    bootstrap_coefs = np.array(
        [
            fit(y, 1, np.arange(len(y)) + 1, t >= 10, (t - 10).clip(0)).coefficients
            for t, y in samples
        ]
    )
    t, y = enrolled["Oficial"].T
    for term_index, row in zip(
        (2, 3),
        (row for row in rows if row["tipo_evento"] == "matriculados"),
        strict=True,
    ):
        assert row["estimate"] == pytest.approx(
            fit_segmented(y, t, 10).coefficients[term_index]
        )
        assert_ci_matches_distribution(row, bootstrap_coefs[:, term_index])


def test_did_confidence_interval_matches_reference_bootstrap(
    spark, tables, workspace, enrolled
):
    def estimate_did(public: np.ndarray, private: np.ndarray) -> float:
        (t, y), treated = np.vstack([public, private]).T, np.repeat(
            [1, 0], [len(public), len(private)]
        )
        return fit(y, 1, t >= 10, treated, (t >= 10) * treated).coefficients[3]

    (row,) = collect_dicts(
        resampling.bootstrap_did(spark, tables, workspace.root).filter(
            "tipo_evento = 'matriculados'"
        )
    )
    assert row["estimate"] == pytest.approx(
        estimate_did(enrolled["Oficial"], enrolled["Privada"])
    )
    assert_ci_matches_distribution(
        row,
        list(
            map(
                estimate_did,
                draw_block_resamples(enrolled["Oficial"], 1),
                draw_block_resamples(enrolled["Privada"], 2),
            )
        ),
    )
    report_df = (
        workspace.reports()
        .table("bootstrap_did")
        .read()
        .filter("tipo_evento = 'matriculados'")
    )
    assert collect_dicts(report_df) == [pytest.approx(row, abs=1e-4)]


def test_forecast_outperforms_baseline_and_reports_error_metrics(spark, workspace):
    rows = collect_dicts(
        projections.programme_enrolment_forecast(
            spark, get_data_dir("sf0.1"), workspace.root
        )
    )
    model_error = mean_absolute_log_error(rows, "predicted")
    baseline_error = mean_absolute_log_error(rows, "baseline")
    assert len(rows) > 500 and model_error < 0.95 * baseline_error
    (report,) = collect_dicts(workspace.reports().table("forecast_errors").read())
    assert tuple(report.values()) == pytest.approx(
        (len(rows), model_error, baseline_error), abs=1e-4
    )


def test_counterfactual_outperforms_baseline_on_holdout_and_reports_metrics(
    spark, workspace
):
    rows = collect_dicts(
        projections.learned_counterfactual(spark, get_data_dir("sf0.1"), workspace.root)
    )
    holdout_rows, treated_rows = (
        [row for row in rows if row["role"] == role] for role in ("holdout", "treated")
    )
    assert len(holdout_rows) > 500 and mean_absolute_log_error(
        holdout_rows, "predicted"
    ) < 0.85 * mean_absolute_log_error(holdout_rows, "baseline")
    metrics_by_role = {
        row["role"]: row
        for row in collect_dicts(
            workspace.reports().table("counterfactual_errors").read()
        )
    }
    assert metrics_by_role["holdout"]["model_error"] == pytest.approx(
        mean_absolute_log_error(holdout_rows, "predicted"), abs=1e-4
    )
    assert metrics_by_role["treated"]["mean_effect"] == pytest.approx(
        np.mean([row["effect"] for row in treated_rows]), abs=1e-4
    )
