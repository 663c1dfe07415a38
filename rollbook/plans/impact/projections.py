"""Year-ahead and no-policy counterfactual enrolment predictions, from a model trained across series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, explode, expr, lit, when

from rollbook.functions.periods import PERIOD_COLUMNS, Period, period_ordinal
from rollbook.model.policy import PUBLIC_SECTOR_POLICY, Policy
from rollbook.operators.forecasting import (
    build_history_features,
    train_forecast_model,
    absolute_log_error,
)
from rollbook.outputs.scratch import materialize
from rollbook.outputs.workspace import Workspace
from rollbook.plans.marts.students import (
    aggregate_by_institution,
    aggregate_by_programme,
)
from rollbook.sources.inputs import read_warehouse

FORECAST_YEAR = 2024
MIN_HISTORY = 4
HOLDOUT_MODULUS = 5

# Forecast origins used for training, in half-years before the actual forecast origin.
TRAINING_LEADS = (2, 3, 4, 6)


def forecast_year_ahead(
    totals: DataFrame, key: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Forecast both half-years of ``year`` for every series, using only data from earlier years.

    Training examples are built the same way at earlier forecast origins. ``baseline`` is the last total before the origin.
    """
    forecast_origin = Period(year, 1).ordinal
    origins = lit([forecast_origin - lead for lead in (0, *TRAINING_LEADS)])
    points = (
        _prepare_positive_totals(totals)
        .withColumn("origin", explode(origins))
        .filter("time < origin + 2")
    )
    examples = _with_history_features(points, [key, "origin"])
    prediction = train_forecast_model(examples.filter(col("origin") < forecast_origin))
    return examples.filter(col("origin") == forecast_origin).select(
        key,
        *PERIOD_COLUMNS,
        col("total").alias("observed"),
        col("last_total").alias("baseline"),
        prediction.alias("predicted"),
    )


def predict_counterfactual(
    totals: DataFrame, policy: Policy = PUBLIC_SECTOR_POLICY
) -> DataFrame:
    """Predict each institution's post-policy totals with a model trained on untreated institutions.

    Part of the control sector is held out of training to measure prediction error. ``baseline`` extrapolates
    the institution's own pre-policy linear trend.
    """
    role = (
        when(policy.is_treated(), "treated")
        .when(col("codigo_ies") % HOLDOUT_MODULUS == 0, "holdout")
        .otherwise("train")
    )
    points = _prepare_positive_totals(totals).filter(policy.is_compared())
    examples = _with_history_features(
        points.withColumns({"role": role, "origin": lit(policy.start.ordinal)}),
        ["codigo_ies"],
    )
    training_set = examples.filter("role = 'train'")
    training_times = sorted(
        row.time for row in training_set.select("time").distinct().collect()
    )
    prediction = train_forecast_model(
        training_set, [(col("time") == time).cast("double") for time in training_times]
    )
    return examples.select(
        "codigo_ies",
        *PERIOD_COLUMNS,
        "role",
        col("total").alias("observed"),
        expr("greatest(mean_total + line_slope * (time - mean_time), 0) AS baseline"),
        prediction.alias("predicted"),
    ).withColumn("effect", col("observed") - col("predicted"))


def forecast_errors(predictions: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the mean absolute log error of the model and the baseline, and the mean of observed minus predicted."""
    return predictions.groupBy(*group_columns).agg(
        count("*").alias("row_count"),
        avg(absolute_log_error("predicted")).alias("model_error"),
        avg(absolute_log_error("baseline")).alias("baseline_error"),
        avg(col("observed") - col("predicted")).alias("mean_effect"),
    )


def _prepare_positive_totals(totals: DataFrame) -> DataFrame:
    return materialize(totals.filter("total >= 1")).withColumn("time", period_ordinal())


def _with_history_features(points: DataFrame, keys: list[str]) -> DataFrame:
    """Join the points at or after ``origin`` to features computed from their series' earlier history."""
    features = build_history_features(points.filter("time < origin"), keys).filter(
        col("n_history") >= MIN_HISTORY
    )
    return materialize(
        points.filter("time >= origin").join(features.hint("merge"), keys)
    )


def programme_enrolment_forecast(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Forecast each programme's enrolment one year ahead, and report the model and baseline errors."""
    predictions = forecast_year_ahead(
        aggregate_by_programme(read_warehouse(spark, data_dir)), "codigo_snies_programa"
    )
    Workspace(spark, out).write_json(
        "forecast_errors", forecast_errors(predictions).drop("mean_effect")
    )
    return predictions


def learned_counterfactual(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict enrolment without the policy, and report the holdout errors and the mean effect on the treated."""
    predictions = predict_counterfactual(
        aggregate_by_institution(read_warehouse(spark, data_dir))
    )
    Workspace(spark, out).write_json(
        "counterfactual_errors", forecast_errors(predictions, "role")
    )
    return predictions
