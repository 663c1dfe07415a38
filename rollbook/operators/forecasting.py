"""A global forecasting model for many short, noisy count series.

A single series is too short to distinguish noise from a level shift. Training across thousands of
series learns how to weight the latest count, short and long moving averages and the trend, and how
that depends on magnitude. The model predicts the change from the latest count on the ln(1 + count) scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    zip_with,
)

# Per-period decay factor of each exponentially weighted average.
DECAY_FACTORS = {"short_average": 0.4, "long_average": 0.7}
RIDGE_PENALTY = 1e-3
IRLS_ITERATIONS = 3

# On the log scale, a difference well above this is more likely a level shift than noise.
_TYPICAL_NOISE = 0.2
_IRLS_RESIDUAL_FLOOR = 0.02
_COEFFICIENT_DIGITS = 7
_MAX_LOG_COUNT = 43.0


def build_history_features(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate features per series from rows of ``time`` (in half-years) and a positive ``total``.

    ``mean_time``, ``mean_total`` and ``line_slope`` define the least-squares line of the untransformed totals.
    Rows are summed in time order, so reruns produce bit-identical results.
    """
    age_expr = f"max(time) OVER (PARTITION BY {', '.join(keys)} ORDER BY time DESC) - time AS age"
    agg_exprs = [
        "count(*) AS n_history",
        "max(time) AS last_time",
        "max_by(total, time) AS last_total",
        "avg(total) AS mean_total",
        "regr_slope(total, time) AS line_slope",
        "coalesce(regr_slope(level, time), 0) AS trend",
        "avg(time) AS mean_time",
        *(
            f"sum(level * pow({decay}, age)) / sum(pow({decay}, age)) AS {name}"
            for name, decay in DECAY_FACTORS.items()
        ),
    ]
    return (
        history_df.selectExpr("*", "log1p(total) AS level", age_expr)
        .groupBy(*keys)
        .agg(*map(expr, agg_exprs))
    )


def train_forecast_model(
    training_df: DataFrame, extra_features: Sequence[Column] = ()
) -> Column:
    """Train on ``build_history_features`` joined with a later ``time`` and ``total``; return the forecast column.

    Iteratively reweighted least squares (IRLS) approximates least absolute error, which is robust to sudden
    jumps. Each iteration is one distributed aggregation over ``training_df``, so materialize it first.
    Coefficients are rounded because task completion order affects their least significant bits.
    If there are no training rows, the forecast is the latest count.
    """
    features = array(*_build_feature_columns(), *extra_features).cast("array<double>")
    log_last_total = log1p("last_total")
    label = log1p("total") - log_last_total
    prediction = lit(0.0)
    if not training_df.isEmpty():
        weight = lit(1.0)
        for _ in range(IRLS_ITERATIONS):
            prediction = _fit_weighted_regression(training_df, features, label, weight)
            weight = 1 / greatest(F.abs(label - prediction), lit(_IRLS_RESIDUAL_FLOOR))
    return expm1(
        least(greatest(log_last_total + prediction, lit(0.0)), lit(_MAX_LOG_COUNT))
    )


def absolute_log_error(forecast_col: str, observed_col: str = "observed") -> Column:
    """Return the absolute error between the forecast and the observed count on the ln(1 + count) scale."""
    return F.abs(log1p(forecast_col) - log1p(observed_col))


def _fit_weighted_regression(
    training_df: DataFrame, features: Column, label: Column, weight: Column
) -> Column:
    examples_df = training_df.select(array_to_vector(features), label, weight).toDF(
        "features", "label", "weight"
    )
    model = LinearRegression(
        weightCol="weight", regParam=RIDGE_PENALTY, solver="normal"
    ).fit(examples_df)
    intercept, *coefs = (
        round(float(value), _COEFFICIENT_DIGITS)
        for value in (model.intercept, *model.coefficients)
    )
    terms = zip_with(features, lit(coefs), lambda feature, coef: feature * coef)
    return aggregate(terms, lit(intercept), lambda acc, term: acc + term)


def _build_feature_columns() -> list[Column]:
    """Build the features: deviations from the latest count (raw and capped at typical noise), horizon and season."""
    deviations = [f"({average} - log1p(last_total))" for average in DECAY_FACTORS]
    deviations.append("(trend * (time - mean_time) * n_history / (n_history + 3))")
    capped_deviations = [
        f"tanh({deviation} / {_TYPICAL_NOISE})" for deviation in deviations
    ]
    small_count_deviation = (
        "(long_average - log1p(last_total)) * exp(-long_average / 2)"
    )
    calendar_features = ["time - last_time", "pmod(time, 2) - pmod(last_time, 2)"]
    return [
        expr(feature)
        for feature in (
            *deviations,
            *capped_deviations,
            small_count_deviation,
            *calendar_features,
        )
    ]
