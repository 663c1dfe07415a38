"""Incremental quality checks that cover all ingested rows while processing only the latest batch.

Non-null counts are additive, so each run stores its own counts and the checks only need to sum them. Duplicate
detection depends on earlier runs, so a digest of each distinct row is stored. A run probes only the digest
partitions for its own categories and years (see ``operators.probing``) and never rereads earlier raw rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod, when

from rollbook.operators.probing import not_yet_in
from rollbook.operators.rows import union_by_name
from rollbook.outputs.scratch import materialize, staging_scope
from rollbook.outputs.workspace import Workspace
from rollbook.plans.cleaning.categories import ROW_COUNT_KEY
from rollbook.plans.cleaning.increments import RUN_START_DATES, split_into_runs
from rollbook.plans.quality.cells import content_digests, named_cell, usage_by_step
from rollbook.plans.quality.checks import (
    MAX_NULL_PCT,
    MIN_COLUMNS,
    judge_usage,
    write_checks,
)
from rollbook.plans.quality.drift import report_drift
from rollbook.sources.inputs import read_raw

# Hash bucketing bounds the number of partitions, whatever values the year column contains.
_NUM_BUCKETS = 256


class QualityLedger:
    """Persistent quality state for the raw rows of all runs recorded in a workspace.

    A run writes its digests first and its counts last, both tagged with a random ``attempt`` ID. An attempt is
    committed only once its counts exist, so an interrupted run affects no results, whether or not it is retried.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.counts = workspace.control.table("quality_counts")
        self.digests = workspace.control.table("quality_digests")

    def record(self, rows: DataFrame, run: int) -> None:
        """Store a run's digests and counts, scanning ``rows`` twice. Run numbers must increase; reruns are skipped."""
        committed_attempts = self._attempts()
        if run in committed_attempts:
            return
        if run < max(committed_attempts, default=run):
            raise ValueError(
                f"run {run} cannot be recorded after run {max(committed_attempts)}"
            )
        attempt_id = lit(uuid.uuid4().hex).alias("attempt")
        with staging_scope(self.workspace.spark):
            new_digests = self._first_seen(rows, committed_attempts.values())
            self.digests.append(
                new_digests.select("digest", attempt_id, "bucket").hint(
                    "rebalance", "bucket"
                ),
                ["bucket"],
            )

            new_row_counts = new_digests.groupBy("category").agg(
                count("*").alias("originals")
            )
            usage = (
                usage_by_step(rows, lit(run).cast("bigint"))
                .join(new_row_counts, "category", "left")
                .fillna(0)
            )
            duplicate_count = when(
                col("column_name") == ROW_COUNT_KEY, col("users") - col("originals")
            )
            self.counts.append(
                usage.select("*", duplicate_count.alias("duplicates"), attempt_id).drop(
                    "originals"
                )
            )

    def checks(
        self,
        as_of_run: int | None = None,
        max_null_pct: float = MAX_NULL_PCT,
        min_columns: int = MIN_COLUMNS,
    ) -> DataFrame:
        """Return the ``checks.quality_checks`` results for all rows through ``as_of_run`` (default: the latest run)."""
        counts = (
            self.counts.read()
            if as_of_run is None
            else self.counts.read().filter(col("step") <= as_of_run)
        )
        sums = (F.sum(column).alias(column) for column in ("users", "duplicates"))
        return judge_usage(
            counts.groupBy("category", "column_name").agg(*sums),
            None,
            max_null_pct,
            min_columns,
        )

    def report(self) -> DataFrame:
        """Write the per-run schema drift report and the ``raw_quality`` report; return the current check results."""
        report_drift(self.counts.read(), "run", self.workspace)
        return write_checks(self.checks(), self.workspace, "raw_quality")

    def _attempts(self) -> dict[int, str]:
        return (
            dict(self.counts.read().select("step", "attempt").distinct().collect())
            if self.counts.exists()
            else {}
        )

    def _first_seen(self, rows: DataFrame, attempt_ids: Collection[str]) -> DataFrame:
        """Return the distinct ``content_digests`` not already stored by any of the given attempts."""
        bucket = pmod(F.hash("category", named_cell(rows, "ano")), lit(_NUM_BUCKETS))
        batch_digests = materialize(content_digests(rows, bucket).distinct())
        if not attempt_ids:
            return batch_digests
        buckets = batch_digests.agg(collect_set("bucket")).collect()[0][0]
        stored_digests = self.digests.read().filter(
            col("bucket").isin(buckets) & col("attempt").isin(*attempt_ids)
        )
        return not_yet_in(stored_digests, batch_digests, ["digest"])


def quality_in_increments(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_starts: Sequence[date] = RUN_START_DATES,
) -> DataFrame:
    """Process the raw rows incrementally and return the cumulative results of the four standard checks per run."""
    ledger = QualityLedger(Workspace(spark, out))
    runs = split_into_runs(read_raw(spark, data_dir), run_starts)
    for run, rows in runs.items():
        ledger.record(rows, run)
    ledger.report()
    return union_by_name(
        [ledger.checks(run).selectExpr(f"{run} AS run", "*") for run in runs]
    )
