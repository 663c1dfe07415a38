"""Segmented regression over any number of series at once, using window functions and aggregates.

The model is ``y = alpha0 + alpha1*t + alpha2*D + alpha3*(t - break_t)*D``, where D is 1 from
``break_t`` on. This fits independent lines before and after the break, so each coefficient is a
weighted sum of y with closed-form weights. The same weights give the Newey-West standard errors, so no
matrix inversion is needed.

Input rows have the series ``keys``, ``t``, ``break_t`` and the outcome ``y``. Rows with a null
``y`` are excluded from the fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

TERMS = ("alpha0", "alpha1", "alpha2", "alpha3")
NEWEY_WEST_LAGS = 2

# A ratio of squared residuals to squared outcomes this small is rounding error, so the fit counts as perfect.
_PERFECT_FIT_TOLERANCE = 1e-26


def fit_segmented_lines(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``post``, the series' four coefficients, ``residual`` and ``counterfactual`` to each row.

    The counterfactual is the pre-break line. Values that depend on a segment with fewer than two points are null.
    """
    return _fit_segments(_with_design_columns(df, keys), keys, "y")


def fit_breaks(
    df: DataFrame, keys: Sequence[str], lags: int = NEWEY_WEST_LAGS
) -> DataFrame:
    """Return one row per series with its coefficients, standard errors (``alpha0_se``, ...) and sums of squares.

    Standard errors use Bartlett weights over ``lags`` rows, with no small-sample correction. Lags are
    row-based, so ``gaps`` reports the number of missing periods. ``pooled_ssr`` is the residual sum
    of squares of a single line fitted to all points.
    """
    term_weights = {
        "alpha0": "if(post, 0, level_weight - break_t * slope_weight)",
        "alpha1": "if(post, 0, slope_weight)",
        "alpha2": "if(post, level_weight, -level_weight)",
        "alpha3": "if(post, slope_weight, -slope_weight)",
    }
    series_window = Window.partitionBy(*keys).orderBy("t")

    def variance_contribution(score_col: str) -> Column:
        lag_terms = (
            2 * (1 - lag / (lags + 1)) * F.lag(score_col, lag, 0.0).over(series_window)
            for lag in range(1, lags + 1)
        )
        return col(score_col) * sum(lag_terms, col(score_col))

    scored_df = (
        fit_segmented_lines(df, keys)
        .selectExpr(
            "*",
            *(
                f"residual * {weight} AS {term}_score"
                for term, weight in term_weights.items()
            ),
        )
        .withColumns(
            {
                f"{term}_variance": variance_contribution(f"{term}_score")
                for term in TERMS
            }
            | {"residual_step": col("residual") - F.lag("residual").over(series_window)}
        )
    )
    agg_exprs = [
        "max(break_t) AS break_t",
        "int(count(*)) AS n_obs",
        "int(count_if(NOT post)) AS n_pre",
        "int(count_if(post)) AS n_post",
        "int(max(t) - min(t) + 1 - count(*)) AS gaps",
        *(f"max({term}) AS {term}" for term in TERMS),
        *(
            f"sqrt(abs({_residual_sum_sql(f'sum({term}_variance)')})) AS {term}_se"
            for term in TERMS
        ),
        f"{_residual_sum_sql('sum(residual * residual)')} AS ssr",
        "regr_syy(y, t) AS sst",
        "regr_syy(y, t) - regr_slope(y, t) * regr_sxy(y, t) AS pooled_ssr",
        "sum(residual_step * residual_step) AS successive_ssr",
        "sum(if(post, y - counterfactual, 0)) AS cumulative_effect",
    ]
    return scored_df.groupBy(*keys).agg(*map(expr, agg_exprs))


def fit_breaks_with_covariate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_obs``, ``alpha2``, ``alpha3`` and ``ssr`` per series, with a non-null ``covariate`` as a fifth term.

    By the Frisch-Waugh-Lovell theorem, the fifth coefficient is the slope of the outcome's residuals
    regressed on the covariate's residuals. The results are null if the coefficients are not unique.
    """
    fitted_df = _fit_segments(
        fit_segmented_lines(df, keys), keys, "covariate", prefix="covariate_"
    )
    series_window = f"OVER (PARTITION BY {', '.join(keys)})"
    slope_expr = f"try_divide(sum(residual * covariate_residual) {series_window}, sum(pow(covariate_residual, 2)) {series_window})"
    adjusted_df = fitted_df.withColumn("fifth", expr(slope_expr)).selectExpr(
        *keys,
        "y",
        *(
            f"if(covariate IS NULL, {name}, {name} - fifth * covariate_{name}) AS {name}"
            for name in ("alpha2", "alpha3", "residual")
        ),
    )
    agg_exprs = [
        "int(count(y)) AS n_obs",
        "max(alpha2) AS alpha2",
        "max(alpha3) AS alpha3",
        f"{_residual_sum_sql('sum(residual * residual)')} AS ssr",
    ]
    return adjusted_df.groupBy(*keys).agg(*map(expr, agg_exprs))


def _residual_sum_sql(sum_expr: str) -> str:
    """Build SQL for a residual sum that is null if the model has no unique fit and exactly 0 for a perfect fit."""
    is_perfect_fit = (
        f"sum(residual * residual) <= {_PERFECT_FIT_TOLERANCE} * sum(pow(y, 2))"
    )
    return f"CASE WHEN max(alpha2) IS NULL THEN NULL WHEN {is_perfect_fit} THEN 0 ELSE {sum_expr} END"


def _segment_window_sql(keys: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(keys)}, post)"


def _with_design_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``x``, the time relative to the break, and each row's weight in its segment's level and slope."""
    segment_window = _segment_window_sql(keys)
    return (
        df.repartition(*keys)
        .withColumns(
            {
                "post": expr("t >= break_t"),
                "x": expr("if(y IS NULL, NULL, double(t - break_t))"),
            }
        )
        .selectExpr(
            "*",
            f"count(x) {segment_window} AS n",
            f"sum(x) {segment_window} AS sum_x",
            f"sum(x * x) {segment_window} AS sum_xx",
        )
        .selectExpr("*", "nullif(n * sum_xx - sum_x * sum_x, 0) AS determinant")
        .selectExpr(
            "*",
            "(sum_xx - sum_x * x) / determinant AS level_weight",
            "(n * x - sum_x) / determinant AS slope_weight",
        )
    )


def _fit_segments(
    design_df: DataFrame, keys: Sequence[str], outcome_col: str, prefix: str = ""
) -> DataFrame:
    """Fit both segments. For integer inputs all numerators are exact, and each result is rounded only once."""
    segment_window = _segment_window_sql(keys)
    series_window = f"OVER (PARTITION BY {', '.join(keys)})"
    return (
        design_df.selectExpr(
            "*",
            f"sum(double({outcome_col})) {segment_window} AS sum_y",
            f"sum(x * {outcome_col}) {segment_window} AS sum_xy",
        )
        .selectExpr(
            "*",
            "sum_y * sum_xx - sum_x * sum_xy AS level",
            "n * sum_xy - sum_x * sum_y AS slope",
        )
        .selectExpr(
            "*",
            *(
                f"max(if({condition}, {coef} / determinant, NULL)) {series_window} AS {coef}_{segment}"
                for segment, condition in (("before", "NOT post"), ("after", "post"))
                for coef in ("level", "slope")
            ),
        )
        .selectExpr(
            *design_df.columns,
            f"level_before - slope_before * break_t AS {prefix}alpha0",
            f"slope_before AS {prefix}alpha1",
            f"level_after - level_before AS {prefix}alpha2",
            f"slope_after - slope_before AS {prefix}alpha3",
            f"({outcome_col} * determinant - level - slope * x) / determinant AS {prefix}residual",
            f"level_before + slope_before * x AS {prefix}counterfactual",
        )
    )
