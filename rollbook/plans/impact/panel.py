"""Difference in differences on the institution panel, with institution and period fixed effects (TWFE).

The outcome is ln(1 + head count), so effects are relative and large and small institutions have equal weight.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_set,
    inline,
    lit,
    log1p,
    lower,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from rollbook.functions.inference import (
    effect_percent,
    is_significant,
    normal_interval,
    normal_p_value,
)
from rollbook.functions.numbers import ratio
from rollbook.functions.periods import PERIOD_COLUMNS, period_label
from rollbook.model.policy import ENROLLED, PUBLIC_SECTOR_POLICY, Policy
from rollbook.operators.demeaning import fit_by_projections
from rollbook.operators.fixed_effects import fit_fixed_effects
from rollbook.outputs.scratch import materialize
from rollbook.outputs.workspace import Workspace
from rollbook.plans.impact.interrupted import PLACEBO_SHIFTS
from rollbook.plans.impact.series import KIND_KEYS
from rollbook.plans.marts.students import build_panel_totals
from rollbook.session import create_local_df
from rollbook.sources.inputs import read_warehouse

MIN_PERIODS = 4
MIN_OBSERVATIONS = 10
SIZE_THRESHOLDS = (0, 500, 1000)
LARGE_INSTITUTION_THRESHOLD = 1000
MAX_DENSE_CELLS = 600

_COUNT_COLUMNS = ["n_institutions", "n_obs"]


class SampleSpec(NamedTuple):
    """An estimation sample, defined by a row filter (``keeps``) and a treatment indicator (``treated``)."""

    keeps: Column
    treated: Column


def is_exposed(policy: Policy) -> Column:
    """Return true for treated-sector observations at or after the policy start."""
    return policy.is_treated() & policy.start.reached()


def prepare_estimation_sample(panel: DataFrame, policy: Policy) -> DataFrame:
    """Filter the panel to the observations used for fitting, with ``unit`` and ``y`` columns.

    Keeps non-negative totals in the compared sectors, for institutions with at least ``MIN_PERIODS``
    distinct periods within their ``sample``.
    """
    eligible = panel.filter(
        policy.is_compared() & (col("total") >= 0)
    ).withColumnRenamed("codigo_ies", "unit")
    n_periods = F.size(
        collect_set(struct(*PERIOD_COLUMNS)).over(Window.partitionBy("sample", "unit"))
    )
    return eligible.withColumns({"periods": n_periods, "y": log1p("total")}).filter(
        col("periods") >= MIN_PERIODS
    )


def estimate_twfe(panel: DataFrame, policy: Policy) -> DataFrame:
    """Estimate ``beta`` with HC1 standard errors for each ``sample`` of a panel with a ``treated`` flag."""
    design = {"level": period_label(), "effect": when(col("treated"), "treated")}
    n_obs = col("n_obs")
    correction = ratio(n_obs, n_obs - col("n_units") - col("n_levels"))
    return (
        fit_fixed_effects(prepare_estimation_sample(panel, policy).withColumns(design))
        .withColumn(
            "beta", when((n_obs >= MIN_OBSERVATIONS) & ~col("perfect"), col("estimate"))
        )
        .withColumn(
            "std_error",
            when(col("beta").isNotNull(), sqrt(col("variance") * correction)),
        )
        .select(
            "sample",
            col("n_units").alias("n_institutions"),
            "n_obs",
            "beta",
            "std_error",
            *normal_interval("beta", "std_error"),
            normal_p_value("beta", "std_error").alias("p_value"),
            effect_percent("beta").alias("effect_pct"),
        )
    )


def estimate_twfe_by_kind(
    panel: DataFrame, policy: Policy = PUBLIC_SECTOR_POLICY
) -> DataFrame:
    """Fit a separate TWFE model for each event kind."""
    labelled_panel = panel.withColumns(
        {"sample": col("tipo_evento"), "treated": is_exposed(policy)}
    )
    return estimate_twfe(labelled_panel, policy).withColumnRenamed(
        "sample", "tipo_evento"
    )


def estimate_clustered_twfe(
    panel: DataFrame, policy: Policy = PUBLIC_SECTOR_POLICY
) -> DataFrame:
    """Estimate ``beta`` per event kind, with standard errors clustered by institution.

    An institution's residuals tend to be serially correlated across half-years. HC1 standard errors
    ignore this and can overstate the precision of the estimate.
    """
    design = {"level": period_label(), "effect": when(is_exposed(policy), "treated")}
    fits = fit_fixed_effects(
        prepare_estimation_sample(
            panel.withColumnRenamed("tipo_evento", "sample"), policy
        ).withColumns(design)
    )
    n_units, n_obs = col("n_units"), col("n_obs")
    correction = ratio(n_units, n_units - 1) * ratio(
        n_obs - 1, n_obs - col("n_levels") - 1
    )
    is_defined = (
        (n_obs >= MIN_OBSERVATIONS) & ~col("perfect") & col("estimate").isNotNull()
    )
    estimates = fits.select(
        col("sample").alias("tipo_evento"),
        n_units.alias("n_institutions"),
        n_obs,
        when(is_defined, col("estimate")).alias("beta"),
        when(is_defined, sqrt(col("clustered_variance") * correction)).alias(
            "std_error"
        ),
    )
    p_value = normal_p_value("beta", "std_error").alias("p_value")
    return estimates.select("*", *normal_interval("beta", "std_error"), p_value)


def estimate_twfe_by_sample(
    panel: DataFrame, samples: Mapping[str, SampleSpec], policy: Policy
) -> DataFrame:
    """Run ``estimate_twfe`` on several samples at once. An empty sample still gets a row, with counts of 0."""
    variants = (
        struct(
            lit(name).alias("sample"),
            spec.keeps.alias("keeps"),
            spec.treated.alias("treated"),
        )
        for name, spec in samples.items()
    )
    with_variants = panel.withColumn("variants", array(*variants))
    labelled_panel = with_variants.select(*panel.columns, inline("variants")).filter(
        "keeps"
    )
    sample_names = create_local_df(
        panel.sparkSession, [(name,) for name in samples], "sample string"
    )
    return sample_names.join(
        estimate_twfe(labelled_panel, policy), "sample", "left"
    ).fillna(0, _COUNT_COLUMNS)


def estimate_twfe_within_area(
    panel: DataFrame, place: str, policy: Policy
) -> DataFrame:
    """Fit institution and *cell* (``place`` by period) fixed effects, and return the estimate as a single row.

    Up to ``MAX_DENSE_CELLS`` cells are solved for exactly, in two passes. Above that they are absorbed by alternating
    projections, which converge to the same solution with no limit on the number of cells.
    """
    cell_key = xxhash64(to_json(struct(place, *PERIOD_COLUMNS)))
    design = {
        "sample": lit("all"),
        "level": cell_key,
        "x": is_exposed(policy).cast("int"),
    }
    observations = materialize(
        prepare_estimation_sample(panel.withColumns(design), policy).select(
            "sample", "unit", "level", "x", "y"
        )
    )
    if 0 < observations.select("level").distinct().count() <= MAX_DENSE_CELLS:
        dense_design = {
            "level": col("level").cast("string"),
            "effect": when(col("x") == 1, "treated"),
        }
        fit = fit_fixed_effects(observations.withColumns(dense_design))
    else:
        fit = fit_by_projections(observations)
    n_units = col("n_units")
    beta = when(col("n_obs") >= MIN_OBSERVATIONS, col("estimate"))
    std_error = sqrt(col("clustered_variance") * ratio(n_units, n_units - 1))
    return fit.select(
        n_units.alias("n_institutions"),
        col("n_levels").alias("n_cells"),
        "n_obs",
        beta.alias("beta"),
        when(beta.isNotNull() & ~col("perfect"), std_error).alias("std_error"),
    ).withColumn("effect_pct", effect_percent("beta"))


def build_sensitivity_samples(policy: Policy) -> dict[str, SampleSpec]:
    """Build one sample per minimum institution size, plus one restricted to universities."""
    max_total = F.max("total").over(Window.partitionBy("codigo_ies"))
    filters = {f"min_{size}": max_total >= size for size in SIZE_THRESHOLDS}
    filters["universities"] = lower("caracter_ies") == "universidad"
    return {
        name: SampleSpec(condition, is_exposed(policy))
        for name, condition in filters.items()
    }


def build_placebo_samples(policy: Policy) -> dict[str, SampleSpec]:
    """Build placebo samples that assign treatment at earlier dates, or to large control-sector institutions."""
    is_pre = ~policy.start.reached()
    samples = {
        f"break_{period.year}_{period.half}": SampleSpec(
            is_pre, policy.is_treated() & period.reached()
        )
        for period in map(policy.start.shifted, PLACEBO_SHIFTS)
    }
    was_large = (
        F.max(when(is_pre, col("total"))).over(Window.partitionBy("codigo_ies"))
        >= LARGE_INSTITUTION_THRESHOLD
    )
    return samples | {
        "large_private": SampleSpec(policy.is_control(), was_large & ~is_pre)
    }


def estimate_leads_and_lags(
    panel: DataFrame, policy: Policy = PUBLIC_SECTOR_POLICY
) -> DataFrame:
    """Jointly estimate one treatment effect per period, relative to the last pre-policy period."""
    is_base_period = policy.start.shifted(-1).matches()
    design = {
        "level": period_label(),
        "effect": when(policy.is_treated() & ~is_base_period, period_label()),
    }
    observations = materialize(
        prepare_estimation_sample(
            panel.withColumn("sample", lit("all")), policy
        ).withColumns(design)
    )
    period_counts = (
        observations.filter(~is_base_period)
        .groupBy("sample", *PERIOD_COLUMNS, col("level").alias("effect"))
        .count()
    )

    residual_dof = col("n_obs") - col("n_units") - 2 * (col("n_levels") - 1)
    all_defined = bool_and(col("estimate").isNotNull() & (residual_dof > 0)).over(
        Window.partitionBy("sample")
    )
    estimates = {
        "coef": col("estimate"),
        "std_error": sqrt(col("variance") * ratio(col("n_obs"), residual_dof)),
    }
    return (
        period_counts.join(
            fit_fixed_effects(observations), ["sample", "effect"], "left"
        )
        .withColumns(
            {name: when(all_defined, value) for name, value in estimates.items()}
        )
        .select(
            *PERIOD_COLUMNS,
            col("count").alias("n_obs"),
            *estimates,
            *normal_interval("coef", "std_error"),
        )
    )


def report_panel(
    panel: DataFrame, workspace: Workspace, policy: Policy = PUBLIC_SECTOR_POLICY
) -> DataFrame:
    """Write each event kind's estimate as JSON, and return the estimates."""
    estimates = materialize(estimate_twfe_by_kind(panel, policy))
    with_significance = estimates.withColumn("significant", is_significant("p_value"))
    workspace.write_json("did_panel", with_significance, per=KIND_KEYS, digits=6)
    return estimates


def _read_enrolment_panel(
    spark: SparkSession, data_dir: str, *institution_columns: str
) -> DataFrame:
    return build_panel_totals(
        read_warehouse(spark, data_dir),
        ENROLLED,
        institution_columns=institution_columns,
    )


def did_panel_twfe(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate the policy's relative effect on the unbalanced institution panel, per event kind."""
    return report_panel(
        build_panel_totals(read_warehouse(spark, data_dir)), Workspace(spark, out)
    )


def twfe_clustered_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the panel effect with confidence intervals robust to serial correlation within institutions."""
    return estimate_clustered_twfe(build_panel_totals(read_warehouse(spark, data_dir)))


def twfe_sample_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the panel estimate for larger institutions only and for universities only."""
    policy = PUBLIC_SECTOR_POLICY
    panel = _read_enrolment_panel(spark, data_dir, "caracter_ies")
    effects = estimate_twfe_by_sample(panel, build_sensitivity_samples(policy), policy)
    return effects.select(
        col("sample").alias("sample_name"),
        *_COUNT_COLUMNS,
        "beta",
        "std_error",
        "p_value",
        "effect_pct",
    )


def twfe_placebo_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run placebo tests on samples where no policy applies; an effect there casts doubt on the main estimate."""
    policy = PUBLIC_SECTOR_POLICY
    effects = estimate_twfe_by_sample(
        _read_enrolment_panel(spark, data_dir), build_placebo_samples(policy), policy
    )
    return effects.select(
        col("sample").alias("placebo"), *_COUNT_COLUMNS, "beta", "std_error", "p_value"
    )


def twfe_same_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the panel effect comparing public institutions only with private ones in the same department."""
    return estimate_twfe_within_area(
        _read_enrolment_panel(spark, data_dir),
        "nombre_departamento",
        PUBLIC_SECTOR_POLICY,
    ).drop("std_error")


def twfe_same_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the panel effect within municipalities, to control for local shocks in each half-year.

    The standard error is clustered by institution, with the correction G / (G - 1) for G clusters.
    """
    panel = build_panel_totals(
        read_warehouse(spark, data_dir), ENROLLED, place="codigo_municipio"
    )
    fit = estimate_twfe_within_area(panel, "codigo_municipio", PUBLIC_SECTOR_POLICY)
    return fit.select(
        "*",
        *normal_interval("beta", "std_error"),
        normal_p_value("beta", "std_error").alias("p_value"),
    )


def panel_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate leads and lags of the policy on the institution panel, with confidence intervals for each period."""
    return estimate_leads_and_lags(_read_enrolment_panel(spark, data_dir))
