"""Incremental deduplication: rows seen in any earlier batch are skipped, regardless of formatting differences.

A control table stores a digest of every row received. Duplicates share a category and year, so the digests are
partitioned by a hash bucket of those columns and each batch reads only its own buckets. The batch's digests are
then looked up without shuffling the stored ones (see ``operators.probing``).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod

from rollbook.model.raw import UNIFIED_SUFFIX, get_data_columns
from rollbook.operators.probing import not_yet_in
from rollbook.operators.rows import union_by_name
from rollbook.outputs.scratch import staging_scope
from rollbook.outputs.store import Table
from rollbook.outputs.workspace import Workspace
from rollbook.plans.cleaning.categories import profile_category_columns, select_category
from rollbook.plans.cleaning.unify import (
    UNIFIED_DIGESTS,
    conform,
    read_unified,
    compute_row_digest,
    stage_deduplicated,
)
from rollbook.session import map_concurrently, create_local_df
from rollbook.sources.inputs import read_raw

RUN_START_DATES = (date(2024, 1, 1), date(2025, 1, 1))

# Hash bucketing bounds the number of partitions, whatever values the year column contains.
_NUM_BUCKETS = 1024
_LOAD_STATS_SCHEMA = "category string, rows_in bigint, duplicates bigint, received_before bigint, rows_added bigint"


def with_digests(conformed_df: DataFrame) -> DataFrame:
    """Add the ``__digest`` and ``__bucket`` columns required by ``filter_new_rows`` and ``remember``."""
    bucket = pmod(F.hash("category", col("ano").cast("bigint")), lit(_NUM_BUCKETS))
    return conformed_df.withColumns(
        {"__digest": compute_row_digest(conformed_df), "__bucket": bucket}
    )


def filter_new_rows(df: DataFrame, digest_table: Table) -> DataFrame:
    """Return the rows whose digest is not in ``digest_table``. Expects materialized ``with_digests`` output."""
    if not digest_table.exists():
        return df
    buckets = df.agg(collect_set("__bucket")).collect()[0][0]
    history_df = (
        digest_table.read()
        .filter(col("bucket").isin(buckets))
        .selectExpr("digest AS __digest")
    )
    return not_yet_in(history_df, df, ["__digest"])


def remember(df: DataFrame, digest_table: Table) -> None:
    """Append the digests of new rows. Call this last, so that a failed run reprocesses the rows on retry."""
    digest_table.append(
        df.selectExpr("__digest AS digest", "__bucket AS bucket").hint(
            "rebalance", "bucket"
        ),
        ["bucket"],
    )


def append_unified(raw: DataFrame, workspace: Workspace) -> DataFrame:
    """Append new raw rows to the unified layer, deduplicating against all batches loaded so far.

    Returns per-category counts that split the non-empty ``rows_in`` into ``duplicates`` within the batch, distinct
    rows ``received_before`` and ``rows_added``. Existing rows are never updated, so ``copies`` only counts
    occurrences in a row's original batch. A raw table must not reuse ids across runs. To continue from a layer
    written by ``write_unified``, pass all of its raw rows to the first run. A failed run is safe to retry.
    """
    spark = workspace.spark
    digest_table = workspace.control.table(UNIFIED_DIGESTS)
    with staging_scope(spark):
        text_columns = [
            column for column in get_data_columns(raw.columns) if column != "ano"
        ]
        deduped_df = stage_deduplicated(
            with_digests(conform(raw)), text_columns, "__digest"
        )
        batch_stats = (
            deduped_df.groupBy("category")
            .agg(F.sum("copies"), count("*"), F.min("id"))
            .collect()
        )
        new_df = inserts_df = filter_new_rows(deduped_df, digest_table)
        if workspace.unified.names():
            # Ids increase across runs, so Parquet min/max statistics let this filter skip most existing files.
            existing_df = read_unified(workspace).filter(
                col("id") >= min((row[-1] for row in batch_stats), default=0)
            )
            inserts_df = not_yet_in(existing_df, new_df, ["source", "id"])
        column_stats = profile_category_columns(inserts_df).collect()
        insert_counts = Counter({row.category: row.row_count for row in column_stats})

        def append_category(category: str) -> None:
            populated_columns = {
                row.column_name for row in column_stats if row.category == category
            } - {"ano"}
            output_columns = [
                "id",
                "source",
                "copies",
                "ano",
                *(
                    name
                    for name in get_data_columns(raw.columns)
                    if name in populated_columns
                ),
            ]
            workspace.unified.table(category + UNIFIED_SUFFIX).append(
                select_category(inserts_df, category, output_columns)
            )

        map_concurrently(spark, append_category, insert_counts)
        remember(new_df, digest_table)
    load_stats = [
        (
            name,
            total,
            total - distinct,
            distinct - insert_counts[name],
            insert_counts[name],
        )
        for name, total, distinct, _ in batch_stats
    ]
    return create_local_df(spark, load_stats, _LOAD_STATS_SCHEMA)


def split_into_runs(raw: DataFrame, run_starts: Sequence[date]) -> dict[int, DataFrame]:
    """Split raw rows by ``loaded_at`` into runs numbered from 1. Each date in ``run_starts`` begins a new run."""
    run_number = sum(
        ((col("loaded_at") >= lit(start)).cast("int") for start in run_starts), lit(1)
    )
    return {run: raw.filter(run_number == run) for run in range(1, len(run_starts) + 2)}


def unify_in_increments(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_starts: Sequence[date] = RUN_START_DATES,
) -> DataFrame:
    """Load the unified layer incrementally, and return new and duplicate row counts per run and category."""
    workspace = Workspace(spark, out)
    runs = split_into_runs(read_raw(spark, data_dir), run_starts)
    return union_by_name(
        [
            append_unified(raw, workspace).selectExpr(f"{run} AS run", "*")
            for run, raw in runs.items()
        ]
    )
