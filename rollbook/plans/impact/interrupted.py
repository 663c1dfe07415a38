"""Interrupted time series (ITS): estimate changes in level and trend at the policy start."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    sort_array,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from rollbook.functions.inference import (
    aic,
    f2_p_value,
    is_significant,
    normal_interval,
    normal_p_value,
    bic,
)
from rollbook.functions.periods import PERIOD_COLUMNS, Period
from rollbook.model.policy import PUBLIC_SECTOR_POLICY, Policy
from rollbook.operators.segmented import (
    TERMS,
    fit_breaks,
    fit_breaks_with_covariate,
    fit_segmented_lines,
)
from rollbook.operators.series import with_period_index
from rollbook.outputs.scratch import materialize
from rollbook.outputs.workspace import Workspace
from rollbook.plans.impact.series import SERIES_KEYS, read_series
from rollbook.plans.marts.students import aggregate_by_programme
from rollbook.session import run_concurrently
from rollbook.sources.inputs import read_warehouse

MIN_POINTS = 5
MIN_POINTS_PER_SEGMENT = 2
MIN_CHOW_POINTS_PER_SEGMENT = 3

# Alternative break dates, as offsets in periods from the actual one. Placebo dates should show no effect.
PLACEBO_SHIFTS = (-4, -2)
NEIGHBOUR_SHIFTS = (-1, 0, 1)


def with_break_columns(
    series: DataFrame, keys: Sequence[str], start: Period
) -> DataFrame:
    """Add ``y``, ``break_t`` and ``left_out`` to a series with ``t`` and ``total`` columns.

    ``left_out`` holds the reason a series cannot be fitted, or null if it can.
    """
    series_window = Window.partitionBy(*keys)
    is_post = start.reached()
    min_segment_size = least(
        count_if(is_post).over(series_window), count_if(~is_post).over(series_window)
    )
    exclusion_reason = (
        when(~F.max(start.matches()).over(series_window), f"lacks {start}")
        .when(count("*").over(series_window) < MIN_POINTS, f"under {MIN_POINTS} points")
        .when(
            min_segment_size < MIN_POINTS_PER_SEGMENT,
            f"under {MIN_POINTS_PER_SEGMENT} points on one side",
        )
    )
    break_t = coalesce(
        F.min(when(is_post, col("t"))).over(series_window),
        F.max("t").over(series_window) + 1,
    )
    return series.withColumns(
        {
            "y": col("total").cast("double"),
            "break_t": break_t,
            "left_out": exclusion_reason,
        }
    )


def filter_fittable_series(
    series: DataFrame, keys: Sequence[str], start: Period
) -> DataFrame:
    """Apply ``with_break_columns`` and drop the series that cannot be fitted."""
    return (
        with_break_columns(series, keys, start)
        .filter("left_out IS NULL")
        .drop("left_out")
    )


def get_sector_points(
    series: DataFrame, policy: Policy = PUBLIC_SECTOR_POLICY
) -> DataFrame:
    """Return the fittable series of the treated and control sectors."""
    return filter_fittable_series(
        series.filter(policy.is_compared()), SERIES_KEYS, policy.start
    )


def fit_shifted_breaks(
    points: DataFrame, keys: Sequence[str], shifts: Sequence[int]
) -> DataFrame:
    """Run ``fit_breaks`` for each series and each ``shift`` of its break date."""
    shifted = points.withColumn("shift", explode(lit(list(shifts))))
    return fit_breaks(
        shifted.withColumn("break_t", expr("break_t + shift")), [*keys, "shift"]
    )


def coefficients(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per fit and ``term``, with its Newey-West standard error, confidence interval and p-value."""
    return fits.select(*keys, _build_coefficient_array()).select(
        *keys, inline("coefficients")
    )


def fit_statistic_columns() -> list[Column]:
    """Return goodness-of-fit and residual autocorrelation columns for the output of ``fit_breaks``."""
    n_obs = col("n_obs")
    unexplained_ratio = try_divide("ssr", "sst")
    return [
        n_obs,
        (1 - unexplained_ratio).alias("r2"),
        (1 - unexplained_ratio * try_divide(n_obs - 1, n_obs - len(TERMS))).alias(
            "r2_adjusted"
        ),
        aic("ssr", "n_obs", len(TERMS)).alias("aic"),
        bic("ssr", "n_obs", len(TERMS)).alias("bic"),
        try_divide("successive_ssr", "ssr").alias("durbin_watson"),
    ]


def with_chow_test(fits: DataFrame) -> DataFrame:
    """Add ``f_stat``, ``p_value`` and ``significant`` for a Chow test of the segmented fit against the pooled fit."""
    residual_dof = col("n_obs") - len(TERMS)
    ssr_reduction = greatest(col("pooled_ssr") - col("ssr"), lit(0.0))
    is_testable = least("n_pre", "n_post") >= MIN_CHOW_POINTS_PER_SEGMENT
    return (
        fits.withColumn(
            "f_stat",
            when(is_testable, try_divide(ssr_reduction / 2 * residual_dof, col("ssr"))),
        )
        .withColumn("p_value", f2_p_value(col("f_stat"), residual_dof))
        .withColumn("significant", is_significant("p_value"))
    )


def break_effect_columns() -> list[Column]:
    """Return the level change, trend change and inference columns for the output of ``fit_shifted_breaks``."""
    return [
        col("shift"),
        col("break_t"),
        col("alpha2"),
        *normal_interval("alpha2", "alpha2_se", prefix="alpha2"),
        _p_value("alpha2", "alpha2_se").alias("alpha2_p"),
        col("alpha3"),
        _p_value("alpha3", "alpha3_se").alias("alpha3_p"),
    ]


def counterfactuals(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each point with its ``counterfactual`` from the pre-policy trend and its ``effect`` (observed minus that)."""
    return fit_segmented_lines(points, keys).selectExpr(
        *keys,
        *PERIOD_COLUMNS,
        "t",
        "post",
        "total",
        "y - residual AS fitted",
        "counterfactual",
        "y - counterfactual AS effect",
    )


def fit_functional_forms(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Refit each series on levels, on logarithms, on first differences and with a quadratic trend."""
    forms_expr = """stack(4,
        'level', y, NULL,
        'log', if(total >= 0, log1p(y), NULL), NULL,
        'difference', y - previous, NULL,
        'quadratic', y, pow(t - break_t, 2)
    ) AS (form, y, covariate)"""
    lagged = points.withColumn(
        "previous", lag("y").over(Window.partitionBy(*keys).orderBy("t"))
    )
    fits = fit_breaks_with_covariate(
        lagged.selectExpr(*keys, "t", "break_t", forms_expr), [*keys, "form"]
    )
    n_terms = when(col("form") == "quadratic", len(TERMS) + 1).otherwise(len(TERMS))
    return fits.withColumns(
        {"aic": aic("ssr", "n_obs", n_terms), "bic": bic("ssr", "n_obs", n_terms)}
    ).drop("ssr")


def fit_leave_one_year_out(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Refit each series with one year omitted at a time, to check whether a single year drives the result."""
    years = collect_set("ano").over(Window.partitionBy(*keys))
    variants = points.withColumn("years", years).withColumn(
        "omitted_year", explode("years")
    )
    fits = fit_breaks(variants.filter("ano != omitted_year"), [*keys, "omitted_year"])
    return fits.select(
        *keys, "omitted_year", "n_obs", "alpha2", "alpha2_se", "alpha3", "alpha3_se"
    )


def scenarios(series: DataFrame, policy: Policy = PUBLIC_SECTOR_POLICY) -> DataFrame:
    """Extrapolate the pre-policy trend, with a band of one residual standard deviation on either side."""
    fitted = fit_segmented_lines(
        with_break_columns(
            series.filter(policy.is_compared()), SERIES_KEYS, policy.start
        ),
        SERIES_KEYS,
    )
    sigma = stddev_samp(when(~col("post"), col("residual"))).over(
        Window.partitionBy(*SERIES_KEYS)
    )
    return (
        fitted.withColumn("sigma", sigma)
        .filter("post AND counterfactual IS NOT NULL")
        .selectExpr(
            *SERIES_KEYS,
            *PERIOD_COLUMNS,
            "total AS observed",
            "counterfactual AS base",
            "counterfactual + sigma AS optimistic",
            "counterfactual - sigma AS adverse",
            "total - counterfactual AS vs_base",
            "sigma",
        )
    )


def write_its_report(
    series: DataFrame, workspace: Workspace, policy: Policy = PUBLIC_SECTOR_POLICY
) -> DataFrame:
    """Write each sector's fit and counterfactual, or the reason it was excluded, and return the coefficients."""
    points = get_sector_points(series, policy)
    flagged_series = with_break_columns(
        series.filter(policy.is_compared()), SERIES_KEYS, policy.start
    )
    exclusions = (
        flagged_series.filter("left_out IS NOT NULL")
        .select(*SERIES_KEYS, col("left_out").alias("reason"))
        .distinct()
    )

    def write_fits() -> DataFrame:
        fits = materialize(
            fit_shifted_breaks(points, SERIES_KEYS, (*PLACEBO_SHIFTS, 0))
        )
        workspace.write_json(
            "its", _build_report_documents(fits, policy), per=SERIES_KEYS
        )
        return fits.filter("shift = 0")

    fits, _, _ = run_concurrently(
        workspace.spark,
        write_fits,
        lambda: workspace.write_csv(
            "counterfactuals",
            counterfactuals(points, SERIES_KEYS),
            per=SERIES_KEYS,
            order=["t"],
        ),
        lambda: workspace.write_json("its_left_out", exclusions),
    )
    return coefficients(fits, SERIES_KEYS)


def _p_value(estimate: Column | str, std_error: Column | str) -> Column:
    """Return the normal p-value, or null for a perfect fit, which has no residual variance."""
    return when(col("ssr") > 0, normal_p_value(estimate, std_error))


def _build_coefficient_array() -> Column:
    def with_inference(term: Column) -> Column:
        estimate = term["estimate"]
        std_error = term["std_error"]
        return struct(
            term["name"].alias("term"),
            estimate.alias("estimate"),
            std_error.alias("std_error"),
            *normal_interval(estimate, std_error),
            _p_value(estimate, std_error).alias("p_value"),
        )

    term_structs = ", ".join(
        f"struct('{term}' AS name, {term} AS estimate, {term}_se AS std_error)"
        for term in TERMS
    )
    return transform(expr(f"array({term_structs})"), with_inference).alias(
        "coefficients"
    )


def _build_report_documents(fits: DataFrame, policy: Policy) -> DataFrame:
    placebos = (
        fits.filter("shift != 0")
        .select(*SERIES_KEYS, struct(*break_effect_columns()).alias("placebo"))
        .groupBy(*SERIES_KEYS)
        .agg(sort_array(collect_list("placebo")).alias("placebos"))
    )
    main_fits = with_chow_test(fits.filter("shift = 0")).select(
        *SERIES_KEYS,
        lit(str(policy.start)).alias("break_period"),
        "break_t",
        "gaps",
        _build_coefficient_array(),
        struct(*fit_statistic_columns()).alias("fit"),
        struct("f_stat", "p_value", "significant").alias("chow"),
    )
    return main_fits.join(placebos, SERIES_KEYS)


def its_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Estimate each sector's change in level and trend at the policy date, with autocorrelation-robust inference."""
    return write_its_report(
        materialize(read_series(spark, data_dir)), Workspace(spark, out)
    )


def its_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report goodness of fit and residual autocorrelation of each sector's model."""
    return fit_breaks(
        get_sector_points(read_series(spark, data_dir)), SERIES_KEYS
    ).select(*SERIES_KEYS, *fit_statistic_columns())


def its_counterfactual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sector's counterfactual head count and the policy effect per period."""
    return counterfactuals(get_sector_points(read_series(spark, data_dir)), SERIES_KEYS)


def chow_break_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each sector's series for a structural break at the policy date."""
    compared_series = read_series(spark, data_dir).filter(
        PUBLIC_SECTOR_POLICY.is_compared()
    )
    fits = fit_breaks(
        with_break_columns(compared_series, SERIES_KEYS, PUBLIC_SECTOR_POLICY.start),
        SERIES_KEYS,
    )
    return with_chow_test(fits).select(
        *SERIES_KEYS, "n_pre", "n_post", "f_stat", "p_value", "significant"
    )


def its_break_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each sector's series at placebo and neighbouring break dates."""
    points = get_sector_points(read_series(spark, data_dir))
    return fit_shifted_breaks(
        points, SERIES_KEYS, (*PLACEBO_SHIFTS, *NEIGHBOUR_SHIFTS)
    ).select(*SERIES_KEYS, *break_effect_columns())


def its_functional_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sector's estimate against alternative functional forms."""
    return fit_functional_forms(
        get_sector_points(read_series(spark, data_dir)), SERIES_KEYS
    )


def its_year_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each sector's series with one year omitted at a time, in case a year was measured differently."""
    return fit_leave_one_year_out(
        get_sector_points(read_series(spark, data_dir)), SERIES_KEYS
    )


def its_by_programme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interrupted time series to each programme's enrolment, to identify which programmes changed."""
    keys = ["codigo_snies_programa"]
    series = with_period_index(
        materialize(aggregate_by_programme(read_warehouse(spark, data_dir)))
    )
    fits = fit_breaks(
        filter_fittable_series(series, keys, PUBLIC_SECTOR_POLICY.start), keys
    )
    return fits.select(
        *keys, "n_obs", *TERMS, "alpha2_se", "alpha3_se", "cumulative_effect"
    )


def scenario_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project base, optimistic and adverse scenarios from the pre-policy trend and compare them with observed totals."""
    return scenarios(read_series(spark, data_dir))
