from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq
import pytest

from rollbook import cli
from rollbook.plans.impact import differences, interrupted, panel
from rollbook.plans.runs import analysis
from rollbook.sources.inputs import WAREHOUSE_TABLES, read_warehouse
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples


def read_step_statuses(workspace, report_name):
    return dict(
        collect_sorted_tuples(
            workspace.reports().table(report_name).read().select("step", "status")
        )
    )


def test_cli_runs_job_by_name_and_rejects_unknown_job(spark, tables, capsys):
    cli.main(["run", "plans.marts.students.event_kind_breakdown", "--data", tables])
    assert "matriculados" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["run", "plans.nothing", "--data", tables])
    assert "there is no job" in capsys.readouterr().err


def test_full_run_findings_match_standalone_estimates(spark, tables, workspace):
    findings = {
        row["finding"]: row
        for row in collect_dicts(
            analysis.analysis_full_run(spark, tables, workspace.root)
        )
    }
    enrolled_filter = "tipo_evento = 'matriculados'"
    its_terms = collect_sorted_tuples(
        interrupted.its_report(spark, tables)
        .where(f"{enrolled_filter} AND sector = 'Oficial'")
        .drop("std_error")
    )
    (did_row,) = collect_sorted_tuples(
        differences.did_sector_estimate(spark, tables)
        .where(enrolled_filter)
        .drop("std_error")
    )
    for finding, values in {
        "its_level": its_terms[2][3:],
        "its_trend": its_terms[3][3:],
        "did": did_row[2:6],
    }.items():
        assert tuple(findings[finding].values())[1:] == pytest.approx(
            (*values, values[-1] < 0.05)
        )
    for finding in ("bootstrap_its_level", "bootstrap_did"):
        assert findings[finding]["ci_low"] < findings[finding]["ci_high"]
        assert findings[finding]["estimate"] is None

    reports = workspace.reports().read()
    assert workspace.reports("csv").names() == [
        "counterfactuals",
        "event_study",
        "pre_post",
        "trends",
    ]
    assert {
        "its",
        "did",
        "did_panel",
        "bootstrap_its",
        "bootstrap_did",
        "scenarios",
    } <= set(reports)
    assert collect_sorted_tuples(
        reports["summary"].selectExpr("break_period", "size(findings)")
    ) == [("2022-S2", 5)]
    assert reports["undefined_estimates"].count() == 0


def test_analysis_continues_after_missing_sector_and_failed_step(
    spark, tables, workspace, monkeypatch
):
    star = dict(read_warehouse(spark, tables))
    star["dim_institucion"] = star["dim_institucion"].where(
        "lower(sector_ies) = 'oficial'"
    )
    workspace.write_json("did_panel", spark.sql("SELECT 'an earlier result' AS note"))
    monkeypatch.setattr(panel, "report_panel", lambda *_: 1 / 0)
    findings_df = analysis.run_analysis(star, workspace)
    assert collect_sorted_tuples(
        findings_df.where("ci_low IS NULL").select("finding")
    ) == [("bootstrap_did",), ("did",)]
    assert read_step_statuses(workspace, "analysis_steps")["did_panel"] == "FAIL"
    assert "did_panel" not in workspace.reports().names()
    assert ("its", "matriculados", "Privada") in collect_sorted_tuples(
        workspace.reports().table("undefined_estimates").read()
    )


def test_corrupt_partitions_and_failed_sector_are_reported_without_changing_findings(
    spark, tables, tmp_path, workspace, monkeypatch
):
    star = dict(read_warehouse(spark, tables))
    expected_findings = collect_dicts(analysis.run_analysis(star, workspace))
    star["fact_estudiantes"].write.parquet(
        str(tmp_path / "facts"), partitionBy="tipo_evento"
    )
    star["fact_estudiantes"] = spark.read.parquet(str(tmp_path / "facts"))
    # Simulate corruption by zeroing the files in the graduados and primer_curso partitions.
    for file in (tmp_path / "facts").glob("tipo_evento=[gp]*/*.parquet"):
        file.write_bytes(bytes(file.stat().st_size))

    def fail_on_private_sector(
        series, policy, original_scenarios=interrupted.scenarios
    ):
        assert series.where("sector = 'Privada'").isEmpty()
        return original_scenarios(series, policy)

    monkeypatch.setattr(interrupted, "scenarios", fail_on_private_sector)
    assert_same_rows(
        collect_dicts(analysis.run_analysis(star, workspace)), expected_findings
    )
    failed_steps = {
        step
        for step, status in read_step_statuses(workspace, "analysis_steps").items()
        if status == "FAIL"
    }
    corrupt_input_steps = {"totals", "totals/graduados", "totals/primer_curso"}
    assert failed_steps == corrupt_input_steps | {
        "scenarios",
        "scenarios/matriculados/Privada",
    }
    reports = workspace.reports().read() | workspace.reports("csv").read()
    assert collect_sorted_tuples(
        reports["scenarios"].select("tipo_evento", "sector").distinct()
    ) == [("matriculados", "Oficial")]
    for name in ("trends", "its", "did_panel"):
        assert collect_sorted_tuples(
            reports[name].select("tipo_evento").distinct()
        ) == [("matriculados",)]


def test_estimates_from_raw_data_match_estimates_from_warehouse(
    spark, tables, tmp_path, workspace
):
    estimates = collect_dicts(
        analysis.raw_to_policy_effect(spark, tables, workspace.root)
    )
    data_dir = str(tmp_path / "warehouse")
    for name, df in workspace.star.read().items():
        df.write.parquet(f"{data_dir}/{WAREHOUSE_TABLES[name]}.parquet")
    its_terms_df = interrupted.its_report(spark, data_dir).where("sector = 'Oficial'")
    expected_dfs = [
        its_terms_df.where("term = 'alpha2'").selectExpr(
            "tipo_evento", "'its_level' AS method", "estimate", "std_error"
        ),
        its_terms_df.where("term = 'alpha3'").selectExpr(
            "tipo_evento", "'its_trend'", "estimate", "std_error"
        ),
        differences.did_sector_estimate(spark, data_dir).selectExpr(
            "tipo_evento", "'did'", "beta3", "std_error"
        ),
        panel.did_panel_twfe(spark, data_dir).selectExpr(
            "tipo_evento", "'twfe'", "beta", "std_error"
        ),
    ]
    assert_same_rows(
        estimates,
        [
            row
            for df in expected_dfs
            for row in collect_dicts(df.toDF(*expected_dfs[0].columns))
        ],
    )
