"""Run the end-to-end policy analysis, from the star schema to reports and headline findings."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from rollbook.functions.inference import is_significant
from rollbook.functions.periods import utc_now
from rollbook.model.policy import ENROLLED, PUBLIC_SECTOR_POLICY, Policy
from rollbook.model.star import FACTS, STUDENT_FACTS, StarSchema
from rollbook.operators.rows import union_by_name
from rollbook.operators.segmented import fit_breaks
from rollbook.outputs.scratch import materialize, staging_scope
from rollbook.outputs.workspace import Workspace
from rollbook.plans.impact import differences, interrupted, panel, resampling, trends
from rollbook.plans.impact.series import KIND_KEYS, SERIES_KEYS
from rollbook.plans.marts.students import build_panel_totals, build_sector_series
from rollbook.plans.runs.steps import StepLog
from rollbook.plans.star.build import store_star
from rollbook.session import map_concurrently, create_local_df, run_concurrently
from rollbook.sources.inputs import read_raw, read_warehouse

ESTIMATED_KINDS = (ENROLLED, "primer_curso")
DESCRIBED_KINDS = (*ESTIMATED_KINDS, "graduados")

_FINDING_VALUES = ("estimate", "ci_low", "ci_high", "p_value")


class AnalysisMethod(NamedTuple):
    """An analysis step: ``write`` builds ``reports`` from ``rows``, and ``parts`` filters independent subsets."""

    write: Callable[[DataFrame, Workspace, Policy], DataFrame]
    rows: DataFrame
    parts: Mapping[str, Column]
    reports: Sequence[str]


def run_analysis(
    star: StarSchema, workspace: Workspace, policy: Policy = PUBLIC_SECTOR_POLICY
) -> DataFrame:
    """Write all reports and return the headline findings, scanning the fact table once.

    Each method handles all event types and sectors in one plan. A series that can't be estimated
    yields nulls instead of an error and is listed in the ``undefined_estimates`` report. A failed event
    type or sector is logged in ``analysis_steps`` and omitted from the reports without aborting the run.
    """
    with staging_scope(workspace.spark) as persist_result:
        return _run_methods(star, workspace, policy, persist_result)


def _run_methods(
    star: StarSchema,
    workspace: Workspace,
    policy: Policy,
    persist_result: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    spark = workspace.spark
    step_log = StepLog()
    start_time = time.monotonic()
    read_totals = partial(_read_totals, star)
    methods = _build_methods(
        *(
            step_log.run_parts(
                "totals", read_totals, _build_event_type_filters(DESCRIBED_KINDS)
            )
            or read_totals(lit(False))
        ),
        policy,
    )

    def run_method(name: str) -> DataFrame | None:
        write, input_df, filters, reports = methods[name]
        result = step_log.run_parts(
            name,
            lambda condition: write(input_df.filter(condition), workspace, policy),
            filters,
        )
        for report in reports if result is None else ():
            workspace.retire_report(report)
        return result

    results = {
        name: result
        for name, result in map_concurrently(spark, run_method, methods).items()
        if result is not None
    }

    def write_summary() -> DataFrame:
        findings = persist_result(build_headline_findings(spark, results, policy))
        summary = findings.agg(
            utc_now().alias("run_at"),
            lit(time.monotonic() - start_time).alias("run_seconds"),
            lit(str(policy.start)).alias("break_period"),
            sort_array(collect_list(struct(*findings.columns))).alias("findings"),
        )
        workspace.write_json("summary", summary)
        return findings

    return run_concurrently(
        spark,
        write_summary,
        lambda: workspace.write_json(
            "undefined_estimates",
            _find_undefined_estimates(spark, results, policy).coalesce(1),
        ),
        lambda: step_log.report("analysis_steps", workspace),
    )[0]


def build_headline_findings(
    spark: SparkSession, results: Mapping[str, DataFrame], policy: Policy
) -> DataFrame:
    """Return the five enrolment findings, with null values where the method failed or the estimate is undefined."""
    term = col("term")
    ci_columns = ("ci_low", "ci_high")
    finding_specs = {
        "its_level": ("its", policy.is_treated() & (term == "alpha2"), _FINDING_VALUES),
        "its_trend": ("its", policy.is_treated() & (term == "alpha3"), _FINDING_VALUES),
        "did": ("did", lit(True), _FINDING_VALUES),
        "bootstrap_its_level": ("bootstrap_its", term == "alpha2", ci_columns),
        "bootstrap_did": ("bootstrap_did", lit(True), ci_columns),
    }
    placeholder_df = create_local_df(
        spark, [(finding,) for finding in finding_specs], "finding string"
    ).withColumns(dict.fromkeys(_FINDING_VALUES, lit(None).cast("double")))
    finding_dfs = (
        results[method]
        .filter(condition & (col("tipo_evento") == ENROLLED))
        .select(lit(finding).alias("finding"), *columns)
        for finding, (method, condition, columns) in finding_specs.items()
        if method in results
    )
    agg_exprs = (F.max(column).alias(column) for column in _FINDING_VALUES)
    findings = (
        union_by_name([placeholder_df, *finding_dfs]).groupBy("finding").agg(*agg_exprs)
    )
    return findings.withColumn("significant", is_significant("p_value"))


def compute_main_estimates(
    star: StarSchema, policy: Policy = PUBLIC_SECTOR_POLICY
) -> DataFrame:
    """Return the estimate and standard error of the four main methods for each event type."""
    series, twfe_df = run_concurrently(
        star[STUDENT_FACTS.name].sparkSession,
        lambda: materialize(build_sector_series(star)),
        lambda: panel.estimate_twfe_by_kind(build_panel_totals(star), policy),
    )
    its_df = fit_breaks(
        interrupted.filter_fittable_series(
            series.filter(policy.is_treated()), KIND_KEYS, policy.start
        ),
        KIND_KEYS,
    )
    did_df = differences.estimate_sector_did(series, KIND_KEYS, policy)
    unpivot_sql = """stack(4,
        'its_level', alpha2, alpha2_se,
        'its_trend', alpha3, alpha3_se,
        'did', beta3, beta3_se,
        'twfe', beta, beta_se
    ) AS (method, estimate, std_error)"""
    return (
        series.select(*KIND_KEYS)
        .distinct()
        .join(its_df, KIND_KEYS, "left")
        .join(
            did_df.selectExpr(*KIND_KEYS, "beta3", "std_error AS beta3_se"),
            KIND_KEYS,
            "left",
        )
        .join(
            twfe_df.selectExpr(*KIND_KEYS, "beta", "std_error AS beta_se"),
            KIND_KEYS,
            "left",
        )
        .selectExpr(*KIND_KEYS, unpivot_sql)
    )


def _read_totals(star: StarSchema, kinds: Column) -> tuple[StarSchema, DataFrame]:
    """Return the star schema aggregated by event type, institution, location and period, and its sector series."""
    grain = ["tipo_evento", "institucion_id", "geografia_ies_id", "tiempo_id"]
    totals = (
        star[STUDENT_FACTS.name]
        .filter(kinds)
        .groupBy(*grain)
        .agg(F.sum("cantidad").alias("cantidad"))
    )
    aggregated_star = {**star, STUDENT_FACTS.name: materialize(totals)}
    return aggregated_star, materialize(
        build_sector_series(aggregated_star).filter(kinds)
    )


def _build_event_type_filters(kinds: Sequence[str]) -> dict[str, Column]:
    return {kind: col("tipo_evento") == kind for kind in kinds}


def _build_methods(
    star: StarSchema, series: DataFrame, policy: Policy
) -> dict[str, AnalysisMethod]:
    event_filters = _build_event_type_filters(ESTIMATED_KINDS)
    sector_filters = {
        sector: col("sector") == sector for sector in (policy.treated, policy.control)
    }
    sector_filters["other sectors"] = ~policy.is_compared().eqNullSafe(True)

    def split_by_sector(filters: Mapping[str, Column]) -> dict[str, Column]:
        return {
            f"{kind}/{sector}": filters[kind] & sector_filters[sector]
            for kind, sector in product(filters, sector_filters)
        }

    def write_did(*args: object) -> DataFrame:
        return differences.write_did_report(*args).withColumnRenamed(
            "beta3", "estimate"
        )

    return {
        "trends": AnalysisMethod(
            trends.write_trend_report,
            series,
            split_by_sector(_build_event_type_filters(DESCRIBED_KINDS)),
            ["trends", "pre_post"],
        ),
        "its": AnalysisMethod(
            interrupted.write_its_report,
            series,
            split_by_sector(event_filters),
            ["its", "counterfactuals", "its_left_out"],
        ),
        "did": AnalysisMethod(write_did, series, event_filters, ["did"]),
        "did_panel": AnalysisMethod(
            panel.report_panel, build_panel_totals(star), event_filters, ["did_panel"]
        ),
        "event_study": AnalysisMethod(
            _report_event_study,
            series,
            event_filters,
            ["event_study", "parallel_trends"],
        ),
        "bootstrap_its": AnalysisMethod(
            resampling.write_its_intervals_report,
            series,
            split_by_sector(event_filters),
            ["bootstrap_its"],
        ),
        "bootstrap_did": AnalysisMethod(
            resampling.write_did_intervals_report,
            series,
            event_filters,
            ["bootstrap_did"],
        ),
        "scenarios": AnalysisMethod(
            _report_scenarios, series, split_by_sector(event_filters), ["scenarios"]
        ),
    }


def _report_event_study(
    series: DataFrame, workspace: Workspace, policy: Policy
) -> DataFrame:
    event_study_df = differences.write_event_study_report(series, workspace, policy)
    workspace.write_json(
        "parallel_trends", differences.parallel_trends(event_study_df), per=KIND_KEYS
    )
    return event_study_df


def _report_scenarios(
    series: DataFrame, workspace: Workspace, policy: Policy
) -> DataFrame:
    scenarios = interrupted.scenarios(series, policy)
    workspace.write_json("scenarios", scenarios, per=SERIES_KEYS)
    return scenarios


def _find_undefined_estimates(
    spark: SparkSession, results: Mapping[str, DataFrame], policy: Policy
) -> DataFrame:
    """Return the method, event type and sector combinations that have no confidence interval.

    Cross-sector comparisons are listed under the treated sector.
    """
    sectors_by_method = {
        method: [policy.treated]
        for method in ("did", "did_panel", "bootstrap_its", "bootstrap_did")
    }
    sectors_by_method["its"] = [policy.treated, policy.control]
    expected_keys = [
        (method, *key)
        for method in sectors_by_method
        for key in product(ESTIMATED_KINDS, sectors_by_method[method])
    ]
    expected_df = create_local_df(
        spark, expected_keys, "method string, tipo_evento string, sector string"
    )
    defined_dfs = (
        results[method].filter("ci_low IS NOT NULL").withColumn("method", lit(method))
        for method in sectors_by_method.keys() & results.keys()
    )
    actual_df = union_by_name([expected_df.limit(0), *defined_dfs]).fillna(
        policy.treated, ["sector"]
    )
    return expected_df.join(actual_df, expected_df.columns, "left_anti")


def analysis_full_run(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the full policy analysis on the warehouse, write all reports and return the headline findings."""
    return run_analysis(read_warehouse(spark, data_dir), Workspace(spark, out))


def raw_to_policy_effect(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build and store the star schema from uncleaned raw data, then return the main policy effect estimates.

    Only student facts are required, but any staff facts already in ``out`` are rebuilt with their dimensions.
    """
    workspace = Workspace(spark, out)
    facts = [
        fact
        for fact in FACTS
        if fact is STUDENT_FACTS or workspace.star.table(fact.name).exists()
    ]
    store_star(read_raw(spark, data_dir), workspace, facts)
    return compute_main_estimates(workspace.star.read())
