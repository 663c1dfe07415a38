"""Difference-in-differences (DiD) on totals, comparing the change in the treated and control sectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from rollbook.functions.inference import (
    aic,
    is_significant,
    normal_interval,
    normal_p_value,
    student_p_value,
)
from rollbook.functions.periods import PERIOD_COLUMNS
from rollbook.model.policy import PUBLIC_SECTOR_POLICY, Policy
from rollbook.operators.series import get_period_index
from rollbook.operators.two_by_two import CELLS, fit_two_by_two
from rollbook.outputs.scratch import materialize
from rollbook.outputs.workspace import Workspace
from rollbook.plans.impact.series import KIND_KEYS, read_series
from rollbook.plans.marts.students import aggregate_by_department, sector_totals
from rollbook.sources.inputs import read_warehouse


def assign_did_cells(
    totals_df: DataFrame, policy: Policy = PUBLIC_SECTOR_POLICY
) -> DataFrame:
    """Filter to the two compared sectors, and add the ``treated`` and ``post`` indicators and the outcome ``y``."""
    did_columns = {
        "treated": policy.is_treated(),
        "post": policy.start.reached(),
        "y": col("total").cast("double"),
    }
    return totals_df.filter(policy.is_compared()).withColumns(did_columns)


def estimate_sector_did(
    totals_df: DataFrame, keys: Sequence[str], policy: Policy = PUBLIC_SECTOR_POLICY
) -> DataFrame:
    """Return each group's four cell means, ``beta3`` and, unless the fit is perfect, robust inference and fit statistics."""
    has_residuals = col("ssr") > 0
    fits_df = fit_two_by_two(assign_did_cells(totals_df, policy), keys)
    return fits_df.withColumn(
        "std_error", when(has_residuals, col("std_error"))
    ).select(
        *keys,
        *CELLS,
        "n_obs",
        "beta3",
        "std_error",
        *normal_interval("beta3", "std_error"),
        normal_p_value("beta3", "std_error").alias("p_value"),
        when(has_residuals, 1 - try_divide("ssr", "sst")).alias("r2"),
        aic("ssr", "n_obs", len(CELLS)).alias("aic"),
    )


def build_means_table(
    totals_df: DataFrame, keys: Sequence[str], policy: Policy = PUBLIC_SECTOR_POLICY
) -> DataFrame:
    """Return three rows per group: the pre- and post-treatment means of each sector, and their difference."""
    row_templates = {
        policy.treated: "treated_{0}",
        policy.control: "control_{0}",
        "difference": "treated_{0} - control_{0}",
    }
    row_structs = (
        struct(
            lit(label).alias("row_label"),
            *(
                expr(template.format(period)).alias(f"mean_{period}")
                for period in ("pre", "post")
            ),
        )
        for label, template in row_templates.items()
    )
    means_df = fit_two_by_two(assign_did_cells(totals_df, policy), keys).select(
        *keys, inline(array(*row_structs))
    )
    return means_df.withColumn("change", col("mean_post") - col("mean_pre"))


def compute_event_study_gaps(
    series_df: DataFrame, policy: Policy = PUBLIC_SECTOR_POLICY
) -> DataFrame:
    """Return each period's treated-control gap minus the gap in the last pre-treatment period.

    Each coefficient is exactly determined by four totals, leaving no degrees of freedom for a standard error.
    """
    treated, control = (
        F.max(when(in_sector, col("total")))
        for in_sector in (policy.is_treated(), policy.is_control())
    )
    gaps_df = series_df.groupBy(*KIND_KEYS, *PERIOD_COLUMNS, "t").agg(
        (treated - control).alias("gap")
    )
    baseline_gap = F.max(when(col("t") == col("break_t") - 1, col("gap"))).over(
        Window.partitionBy(*KIND_KEYS)
    )
    return (
        gaps_df.withColumn("break_t", get_period_index(policy.start, KIND_KEYS))
        .withColumn("coef", col("gap") - baseline_gap)
        .filter("coef IS NOT NULL AND t != break_t - 1")
        .selectExpr(
            *KIND_KEYS, *PERIOD_COLUMNS, "t", "coef", "t < break_t AS pre_treatment"
        )
    )


def parallel_trends(gaps_df: DataFrame) -> DataFrame:
    """Run a one-sample t-test that the pre-treatment coefficients from ``compute_event_study_gaps`` have mean zero."""
    pre_coef = when(col("pre_treatment"), col("coef"))
    stats_df = gaps_df.groupBy(*KIND_KEYS).agg(
        count(pre_coef).cast("int").alias("n_pre"),
        avg(pre_coef).alias("mean_coef"),
        (
            try_divide(avg(pre_coef), stddev_samp(pre_coef)) * sqrt(count(pre_coef))
        ).alias("t_stat"),
    )
    results_df = stats_df.withColumn(
        "p_value", student_p_value(col("t_stat"), col("n_pre") - 1)
    )
    return results_df.withColumn("parallel_trends", ~is_significant("p_value"))


def write_did_report(
    totals_df: DataFrame, workspace: Workspace, policy: Policy = PUBLIC_SECTOR_POLICY
) -> DataFrame:
    """Write the estimate, cell means and fit statistics per ``KIND_KEYS`` group as JSON; return them without the means."""
    estimates_df = materialize(estimate_sector_did(totals_df, KIND_KEYS, policy))
    report_columns = {
        "significant": is_significant("p_value"),
        "break_period": lit(str(policy.start)),
    }
    workspace.write_json("did", estimates_df.withColumns(report_columns), per=KIND_KEYS)
    return estimates_df.drop(*CELLS)


def write_event_study_report(
    series_df: DataFrame, workspace: Workspace, policy: Policy = PUBLIC_SECTOR_POLICY
) -> DataFrame:
    """Write the event study coefficients per ``KIND_KEYS`` group as CSV, and return them."""
    gaps_df = materialize(compute_event_study_gaps(series_df, policy))
    workspace.write_csv("event_study", gaps_df, per=KIND_KEYS, order=["t"])
    return gaps_df


def did_sector_estimate(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate the policy's effect as the difference-in-differences between public and private totals."""
    return write_did_report(
        sector_totals(read_warehouse(spark, data_dir)), Workspace(spark, out)
    )


def did_means_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2x2 table of mean headcounts by sector and pre/post period, with their differences."""
    return build_means_table(sector_totals(read_warehouse(spark, data_dir)), KIND_KEYS)


def did_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the public-private difference-in-differences for each department."""
    keys = ["codigo_departamento", "nombre_departamento"]
    fits_df = fit_two_by_two(
        assign_did_cells(aggregate_by_department(read_warehouse(spark, data_dir))), keys
    )
    p_value = when(col("std_error") > 0, normal_p_value("beta3", "std_error"))
    return fits_df.select(
        *keys, "n_obs", "beta3", "std_error", p_value.alias("p_value")
    )


def event_study(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute the public-private gap for each period, relative to the last pre-treatment period."""
    return write_event_study_report(read_series(spark, data_dir), Workspace(spark, out))


def pretrend_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether public and private totals followed parallel trends before the policy."""
    return parallel_trends(compute_event_study_gaps(read_series(spark, data_dir)))
