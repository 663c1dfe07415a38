"""Descriptive trends: period-over-period changes, and pre- and post-policy means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, when

from rollbook.functions.numbers import ratio
from rollbook.functions.periods import PERIOD_COLUMNS
from rollbook.model.policy import PUBLIC_SECTOR_POLICY, Policy
from rollbook.operators.series import percent_change
from rollbook.outputs.scratch import materialize
from rollbook.outputs.workspace import Workspace
from rollbook.plans.impact.series import KIND_KEYS, SERIES_KEYS, read_series
from rollbook.session import run_concurrently


def compute_period_changes(series: DataFrame) -> DataFrame:
    """Return each non-null sector's totals with their percent change at lags of one and two rows."""
    return series.filter(col("sector").isNotNull()).select(
        *SERIES_KEYS,
        *PERIOD_COLUMNS,
        "t",
        "total",
        percent_change("total", SERIES_KEYS, rows_back=1).alias("var_pct_sem"),
        percent_change("total", SERIES_KEYS, rows_back=2).alias("var_pct_anual"),
    )


def compute_pre_post_means(
    series: DataFrame, policy: Policy = PUBLIC_SECTOR_POLICY, skip_run_up: bool = True
) -> DataFrame:
    """Compute each non-null sector's mean total before the policy and from its start onwards.

    With ``skip_run_up``, periods in the policy's first year that precede its start are excluded from both means.
    """
    is_post = policy.start.reached()
    is_pre = col("ano") < policy.start.year if skip_run_up else ~is_post
    pre_total = when(is_pre, col("total"))
    post_total = when(is_post, col("total"))
    means = (
        series.filter(col("sector").isNotNull())
        .groupBy(*SERIES_KEYS)
        .agg(
            count(pre_total).cast("int").alias("n_pre"),
            count(post_total).cast("int").alias("n_post"),
            avg(pre_total).alias("mean_pre"),
            avg(post_total).alias("mean_post"),
        )
    )
    return means.withColumn(
        "change_pct", 100 * ratio(col("mean_post") - col("mean_pre"), col("mean_pre"))
    )


def write_trend_report(
    series: DataFrame, workspace: Workspace, policy: Policy = PUBLIC_SECTOR_POLICY
) -> DataFrame:
    """Write each event kind's period changes and pre/post means as CSV, and return the changes."""
    changes = compute_period_changes(series)
    run_concurrently(
        workspace.spark,
        lambda: workspace.write_csv(
            "trends", changes, per=KIND_KEYS, order=["sector", "t"]
        ),
        lambda: workspace.write_csv(
            "pre_post",
            compute_pre_post_means(series, policy),
            per=KIND_KEYS,
            order=["sector"],
        ),
    )
    return changes


def trend_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute each sector's head count per period with its half-year and year-on-year change, and write it as CSV."""
    return write_trend_report(
        materialize(read_series(spark, data_dir)), Workspace(spark, out)
    )


def pre_post_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector's mean head count before and after the policy."""
    return compute_pre_post_means(read_series(spark, data_dir))
