"""Compare bootstrap intervals with the exact distribution obtained by refitting every possible resample."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from rollbook.operators.bootstrap import BootstrapConfig
from rollbook.operators.two_by_two import CELLS, fit_two_by_two, minimum_norm_beta3
from rollbook.plans.impact import resampling
from rollbook.plans.impact.series import KIND_KEYS
from rollbook.session import create_local_df
from tests.builders import make_series_df
from tests.least_squares import fit, fit_segmented
from tests.support import crosscheck_frame, collect_dicts, collect_sorted_tuples


def enumerate_resamples(totals):
    points = [
        (t, total) for t, total in enumerate(totals, start=1) if total is not None
    ]
    for block_starts in product(range(len(points)), repeat=len(points) // 2):
        yield sorted(
            point for start in block_starts for point in points[start : start + 2]
        )


def refit_break(resample):
    t, y = np.array(resample).T
    if len(y) < 4 or len(set(y)) == 1:
        return None
    return fit(
        y, 1, np.arange(1, len(y) + 1), t >= 10, (t - 10) * (t >= 10)
    ).coefficients[2:]


def assert_ci_matches_distribution(row, reference_estimates):
    assert row["boot_mean"] == pytest.approx(
        np.mean(reference_estimates), abs=0.15 * np.std(reference_estimates)
    )
    for bound, quantiles in (("ci_low", [0.005, 0.05]), ("ci_high", [0.95, 0.995])):
        lower, upper = np.quantile(
            reference_estimates, quantiles, method="inverted_cdf"
        )
        assert lower - 1e-6 <= row[bound] <= upper + 1e-6


def test_its_intervals_handle_gaps_ties_and_singular_refits(spark):
    series = {
        "gaps": [30, None, None, 41, None, 37, None, 55, 50, 80, None, 78, 95],
        "ties": [None] * 7 + [5, 5, 5, 5, 9],
    }
    intervals = collect_dicts(
        resampling.compute_its_intervals(
            make_series_df(
                spark,
                {(event_type, "Oficial"): series[event_type] for event_type in series},
            )
        )
    )
    assert len(intervals) == 4
    for row in intervals:
        refits = [
            refit_break(resample)
            for resample in enumerate_resamples(series[row["tipo_evento"]])
        ]
        exact_estimates = [
            refit[int(row["term"] == "alpha3")] for refit in refits if refit is not None
        ]
        assert row["n_used"] == pytest.approx(
            1000 * len(exact_estimates) / len(refits), abs=60
        )
        assert row["bias"] == row["boot_mean"] - row["estimate"]
        assert_ci_matches_distribution(row, exact_estimates)


def test_constant_series_has_no_valid_resamples(spark):
    intervals_df = resampling.compute_its_intervals(
        make_series_df(spark, {("a", "Oficial"): [4] * 14})
    )
    assert [row[2:] for row in collect_sorted_tuples(intervals_df)] == [
        (0.0, 0, None, None, None, None)
    ] * 2


def test_institution_intervals_are_independent_of_partitioning(spark, tables, request):
    intervals = collect_dicts(resampling.bootstrap_its_by_institution(spark, tables))
    facts = crosscheck_frame("sector_facts", tables).query(
        "tipo_evento == 'matriculados'"
    )
    totals = (
        facts.assign(t=facts.periodo.rank(method="dense"))
        .groupby(["codigo_ies", "t"])
        .cantidad.sum()
    )
    rng = np.random.default_rng(9)
    assert len(intervals) > 5
    for row in intervals:
        points = list(totals[row["codigo_ies"]].items())
        t, y = np.array(points).T
        assert (row["n_obs"], row["estimate"]) == (
            len(t),
            pytest.approx(fit_segmented(y, t, 10).coefficients[2]),
        )
        draws = rng.integers(len(points), size=(4000, len(points) // 2))
        refits = (
            refit_break(
                sorted(
                    point
                    for start in block_starts
                    for point in points[start : start + 2]
                )
            )
            for block_starts in draws
        )
        assert_ci_matches_distribution(
            row, [refit[0] for refit in refits if refit is not None]
        )

    request.getfixturevalue("as_if_huge")
    assert collect_sorted_tuples(
        resampling.bootstrap_its_by_institution(spark, tables)
    ) == sorted(tuple(row.values()) for row in intervals)


def test_did_intervals_match_exact_distribution(spark, workspace):
    padding = [None] * 7
    public = [*padding, 20, 26, 41, 38, 47]
    private = [*padding, 30, 29, 35, 31]
    series_df = make_series_df(
        spark,
        {
            ("both", "Oficial"): public,
            ("both", "Privada"): private,
            ("one", "Oficial"): public,
            ("tiny", "Oficial"): [*padding, None, 1, 5],
            ("tiny", "Privada"): [*padding, None, 1, 2],
        },
    )
    both_row, tiny_row = collect_dicts(
        resampling.write_did_intervals_report(series_df, workspace).sort(*KIND_KEYS)
    )
    exact_estimates = []
    for treated, control in product(
        enumerate_resamples(public), enumerate_resamples(private)
    ):
        (t, y), is_treated = np.array(treated + control).T, np.arange(
            len(treated + control)
        ) < len(treated)
        exact_estimates.append(
            fit(y, 1, t >= 10, is_treated, (t >= 10) & is_treated).coefficients[3]
        )
    assert (both_row["estimate"], both_row["n_used"]) == (15.5, 1000)
    assert_ci_matches_distribution(both_row, exact_estimates)
    assert (tiny_row["ci_low"], tiny_row["ci_high"], tiny_row["n_used"]) == (
        3,
        3,
        pytest.approx(250, abs=60),
    )
    assert workspace.reports().table("bootstrap_did").read().count() == 2

    reseeded_df = resampling.compute_did_intervals(
        series_df, KIND_KEYS, plan=BootstrapConfig(seed=1)
    )
    assert (
        collect_dicts(reseeded_df.sort(*KIND_KEYS))[0]["boot_mean"]
        != both_row["boot_mean"]
    )


def test_minimum_norm_solution_for_every_pattern_of_empty_cells(spark):
    cells = [
        (*cell, y)
        for cell, y in zip(CELLS.values(), (3.0, 7.0, 19.0, 101.0), strict=True)
    ]
    cells_by_pattern = {
        pattern: [cell for bit, cell in enumerate(cells) if pattern >> bit & 1]
        for pattern in range(1, 16)
    }
    rows = [
        (pattern, *cell)
        for pattern, non_empty_cells in cells_by_pattern.items()
        for cell in non_empty_cells
    ]
    fits_df = fit_two_by_two(
        create_local_df(
            spark, rows, "pattern int, treated boolean, post boolean, y double"
        ),
        ["pattern"],
    )
    for pattern, beta3 in collect_sorted_tuples(
        fits_df.select("pattern", minimum_norm_beta3())
    ):
        treated, post, y = np.array(cells_by_pattern[pattern]).T
        assert beta3 == pytest.approx(
            fit(y, 1, post, treated, post * treated).coefficients[3], abs=1e-9
        )
