"""Command-line interface. For usage, run ``python -m rollbook <command> --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.periods import Period
from rollbook.model.policy import PUBLIC_SECTOR_POLICY, Policy
from rollbook.outputs.compaction import TARGET_BYTES, compact_workspace
from rollbook.outputs.scratch import staging_scope
from rollbook.outputs.workspace import Workspace
from rollbook.plans.cleaning.increments import append_unified
from rollbook.plans.ingest.decoding import decode_folder
from rollbook.plans.ingest.deliveries import Deliveries, Limits
from rollbook.plans.ingest.folders import load_csv_folder
from rollbook.plans.quality.ledger import QualityLedger
from rollbook.plans.runs.analysis import run_analysis
from rollbook.plans.runs.load import run_load
from rollbook.plans.runs.staged import build_warehouse
from rollbook.plans.star.build import report_star, table_sizes
from rollbook.plans.star.refresh import refresh_star
from rollbook.session import build_session
from rollbook.sources.inputs import read_raw, read_warehouse
from rollbook.sources.ranged_csv import MAX_RECORD_BYTES


def _run_load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.files:
        deliveries = Deliveries.from_folder(spark, options.files)
    elif options.binaries:
        deliveries = Deliveries.from_binaries(spark, options.binaries)
    else:
        deliveries = Deliveries.from_tables(spark, options.data)
    limits = Limits(
        round(options.max_workbook_mib * 2**20) or None, options.header_rows
    )
    return run_load(
        deliveries,
        Workspace(spark, options.out),
        options.skip_ingest,
        options.skip_export,
        limits,
    )


def _run_load_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    records_df = load_csv_folder(
        options.files,
        Workspace(spark, options.out),
        round(options.max_record_mib * 2**20),
    )
    return records_df.groupBy("category", "file_name", "encoding", "accepted").count()


def _run_decode(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return decode_folder(options.files, Workspace(spark, options.out))


def _run_unify(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return append_unified(read_raw(spark, options.data), Workspace(spark, options.out))


def _run_check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    ledger = QualityLedger(Workspace(spark, options.out))
    ledger.record(read_raw(spark, options.data), options.run)
    return ledger.report().orderBy("category", "check_name")


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    workspace = Workspace(spark, options.out)
    refresh_star(read_raw(spark, options.data), workspace, options.run)
    report_star(workspace)
    return table_sizes(workspace.star.read())


def _run_build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return build_warehouse(
        read_raw(spark, options.data), Workspace(spark, options.out), options.force
    ).frame(spark)


def _run_analyse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    workspace = Workspace(spark, options.out)
    star = (
        read_warehouse(spark, options.data) if options.data else workspace.star.read()
    )
    return run_analysis(
        star, workspace, Policy(options.start, options.treated, options.control)
    )


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return compact_workspace(
        Workspace(spark, options.out), round(options.target_mib * 2**20)
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    writes_output = "out" in inspect.signature(options.job).parameters
    return (
        options.job(spark, options.data, options.out)
        if writes_output
        else options.job(spark, options.data)
    )


def _import_job(path: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = f"rollbook.{path}".rpartition(".")
    try:
        return getattr(importlib.import_module(module_name), function_name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no job {path}") from error


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollbook")
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit sets"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="result rows to print"
    )
    subparsers = parser.add_subparsers(required=True)
    data_kwargs = {"metavar": "FOLDER", "help": "folder of the input Parquet tables"}
    files_kwargs = {
        "metavar": "FOLDER",
        "help": "folder with one subfolder of files per category",
    }
    out_kwargs = {"metavar": "FOLDER", "help": "folder for all tables and reports"}

    load = subparsers.add_parser(
        "load", help="load deliveries into a checked, documented and exported star"
    )
    source_group = load.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", **data_kwargs)
    source_group.add_argument("--files", **files_kwargs)
    source_group.add_argument(
        "--binaries",
        metavar="FOLDER",
        help="folder of the tables workbook_files and source_files",
    )
    load.add_argument("--out", required=True, **out_kwargs)
    load.add_argument("--skip-ingest", action="store_true", help="admit no new files")
    load.add_argument(
        "--skip-export", action="store_true", help="write no text copy of the layers"
    )
    max_workbook_kwargs = {
        "type": float,
        "default": Limits.max_workbook_bytes / 2**20,
        "metavar": "MIB",
    }
    load.add_argument(
        "--max-workbook-mib",
        help="skip larger workbooks; 0 for no cap",
        **max_workbook_kwargs,
    )
    load.add_argument(
        "--header-rows",
        type=int,
        default=Limits.header_rows,
        help="top rows that may hold a header",
    )
    load.set_defaults(command=_run_load)

    load_csv = subparsers.add_parser(
        "load-csv", help="load only the CSV files of a folder, whatever their size"
    )
    load_csv.add_argument("--files", required=True, **files_kwargs)
    load_csv.add_argument("--out", required=True, **out_kwargs)
    max_record_kwargs = {
        "type": float,
        "default": MAX_RECORD_BYTES / 2**20,
        "metavar": "MIB",
    }
    load_csv.add_argument(
        "--max-record-mib",
        help="set aside a record whose lines are longer together",
        **max_record_kwargs,
    )
    load_csv.set_defaults(command=_run_load_csv)

    decode = subparsers.add_parser(
        "decode",
        help="show the cells of a folder's workbooks and report unreadable ones",
    )
    decode.add_argument("--files", required=True, **files_kwargs)
    decode.add_argument("--out", required=True, **out_kwargs)
    decode.set_defaults(command=_run_decode)

    unify = subparsers.add_parser(
        "unify",
        help="add newly arrived raw rows to the unified layer, without duplicates",
    )
    unify.add_argument("--data", required=True, **data_kwargs)
    unify.add_argument("--out", required=True, **out_kwargs)
    unify.set_defaults(command=_run_unify)

    check = subparsers.add_parser(
        "check",
        help="count newly arrived raw rows, and check the quality of all so far",
    )
    check.add_argument("--data", required=True, **data_kwargs)
    check.add_argument("--out", required=True, **out_kwargs)
    check.add_argument(
        "--run",
        required=True,
        type=int,
        help="a rising number; a run is counted only once",
    )
    check.set_defaults(command=_run_check)

    build = subparsers.add_parser(
        "build", help="build the star from the raw tables, resuming after a stop"
    )
    build.add_argument("--data", required=True, **data_kwargs)
    build.add_argument("--out", required=True, **out_kwargs)
    build.add_argument(
        "--force", action="store_true", help="repeat finished stages too"
    )
    build.set_defaults(command=_run_build)

    refresh = subparsers.add_parser(
        "refresh", help="take newly arrived raw rows into the star"
    )
    refresh.add_argument("--data", required=True, **data_kwargs)
    refresh.add_argument("--out", required=True, **out_kwargs)
    refresh.add_argument("--run", type=int, help="a number to mark the new facts with")
    refresh.set_defaults(command=_run_refresh)

    analyse = subparsers.add_parser(
        "analyse", help="estimate the policy's effect and write all results"
    )
    analyse.add_argument(
        "--data",
        metavar="FOLDER",
        help="folder of warehouse tables; by default the star in --out",
    )
    analyse.add_argument("--out", required=True, **out_kwargs)
    analyse.add_argument(
        "--start",
        type=Period.parse,
        default=PUBLIC_SECTOR_POLICY.start,
        help="such as 2022-S2",
    )
    analyse.add_argument(
        "--treated",
        default=PUBLIC_SECTOR_POLICY.treated,
        help="sector under the policy",
    )
    analyse.add_argument(
        "--control", default=PUBLIC_SECTOR_POLICY.control, help="sector to compare with"
    )
    analyse.set_defaults(command=_run_analyse)

    compact = subparsers.add_parser(
        "compact", help="merge the small files that incremental runs have left"
    )
    compact.add_argument("--out", required=True, **out_kwargs)
    compact.add_argument(
        "--target-mib",
        type=float,
        default=TARGET_BYTES / 2**20,
        metavar="MIB",
        help="size of a file",
    )
    compact.set_defaults(command=_run_compact)

    run = subparsers.add_parser("run", help="run any single job")
    run.add_argument(
        "job", type=_import_job, help="such as plans.marts.students.top_institutions"
    )
    run.add_argument("--data", required=True, **data_kwargs)
    run.add_argument("--out", **out_kwargs)
    run.set_defaults(command=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.set))
    with staging_scope(spark):
        options.command(spark, options).show(options.show, truncate=60)
