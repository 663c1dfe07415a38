"""Block-bootstrap confidence intervals, which make no assumption about the error distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.model.policy import PUBLIC_SECTOR_POLICY, Policy
from rollbook.operators.bootstrap import (
    BootstrapConfig,
    block_resample,
    bootstrap_breaks,
    percentile_interval,
)
from rollbook.operators.series import with_period_index
from rollbook.operators.two_by_two import fit_two_by_two, minimum_norm_beta3
from rollbook.outputs.scratch import materialize
from rollbook.outputs.workspace import Workspace
from rollbook.plans.impact.differences import assign_did_cells
from rollbook.plans.impact.interrupted import filter_fittable_series
from rollbook.plans.impact.series import KIND_KEYS, read_series
from rollbook.plans.marts.students import aggregate_by_institution
from rollbook.sources.inputs import read_warehouse

DEFAULT_BOOTSTRAP_CONFIG = BootstrapConfig()


def compute_its_intervals(
    series: DataFrame,
    policy: Policy = PUBLIC_SECTOR_POLICY,
    plan: BootstrapConfig = DEFAULT_BOOTSTRAP_CONFIG,
) -> DataFrame:
    """Compute confidence intervals for the treated sector's changes in level and trend, per event kind."""
    intervals = bootstrap_breaks(
        filter_fittable_series(
            series.filter(policy.is_treated()), KIND_KEYS, policy.start
        ),
        KIND_KEYS,
        plan,
    )
    return intervals.selectExpr(
        *KIND_KEYS,
        "term",
        "estimate",
        "n_used",
        "boot_mean",
        "boot_mean - estimate AS bias",
        "ci_low",
        "ci_high",
    )


def compute_did_intervals(
    series: DataFrame,
    keys: Sequence[str],
    policy: Policy = PUBLIC_SECTOR_POLICY,
    plan: BootstrapConfig = DEFAULT_BOOTSTRAP_CONFIG,
) -> DataFrame:
    """Compute a confidence interval for ``beta3`` per group of ``keys``, resampling each sector's series separately."""
    points = assign_did_cells(series, policy).select(*keys, "treated", "t", "post", "y")
    estimates = (
        fit_two_by_two(points, keys)
        .filter("beta3 IS NOT NULL")
        .select(*keys, col("beta3").alias("estimate"))
    )
    replicate_fits = fit_two_by_two(
        block_resample(points, [*keys, "treated"], plan), [*keys, "replicate"]
    )
    valid_fits = replicate_fits.filter(col("n_obs") >= plan.min_points).withColumn(
        "beta3", minimum_norm_beta3()
    )
    intervals = valid_fits.groupBy(*keys).agg(*percentile_interval("beta3"))
    return estimates.join(intervals, list(keys), "left").fillna(0, ["n_used"])


def write_its_intervals_report(
    series: DataFrame, workspace: Workspace, policy: Policy = PUBLIC_SECTOR_POLICY
) -> DataFrame:
    """Write the result of ``compute_its_intervals`` as JSON per event kind, and return it."""
    intervals = materialize(compute_its_intervals(series, policy))
    workspace.write_json("bootstrap_its", intervals, per=KIND_KEYS)
    return intervals


def write_did_intervals_report(
    series: DataFrame, workspace: Workspace, policy: Policy = PUBLIC_SECTOR_POLICY
) -> DataFrame:
    """Write the result of ``compute_did_intervals`` as JSON per event kind, and return it."""
    intervals = materialize(compute_did_intervals(series, KIND_KEYS, policy))
    workspace.write_json("bootstrap_did", intervals, per=KIND_KEYS)
    return intervals


def bootstrap_its(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute block-bootstrap intervals for the public sector's changes in level and trend."""
    return write_its_intervals_report(
        read_series(spark, data_dir), Workspace(spark, out)
    )


def bootstrap_did(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute a block-bootstrap interval for the difference in differences between the sectors."""
    return write_did_intervals_report(
        materialize(read_series(spark, data_dir)), Workspace(spark, out)
    )


def bootstrap_its_by_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a block-bootstrap interval for each institution's change in enrolment level."""
    keys = ["codigo_ies"]
    series = with_period_index(
        materialize(aggregate_by_institution(read_warehouse(spark, data_dir)))
    )
    intervals = bootstrap_breaks(
        filter_fittable_series(series, keys, PUBLIC_SECTOR_POLICY.start),
        keys,
        DEFAULT_BOOTSTRAP_CONFIG,
    )
    return intervals.filter("term = 'alpha2'").select(
        *keys, "n_obs", "estimate", "boot_mean", "ci_low", "ci_high"
    )
