"""Incremental refresh of the star schema that preserves existing ids and does not reload stored data.

In addition to the star schema, each run persists three kinds of state in ``refresh_state``: the top-ranked record
of every dimension member with its rank, the rejected rows pending a missing dimension member, and a digest of every
row received. Every step is idempotent and the digests are written last, so an interrupted run can simply be retried.

The cost scales with the incoming batch rather than the full history. The batch's keys are broadcast, so no stored
table is shuffled (see ``operators.probing``). Digests and facts are read only for the years and periods in the
batch, and new ids are derived from Parquet footers.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollbook.functions.periods import PERIOD_COLUMNS
from rollbook.model.raw import get_data_columns
from rollbook.model.star import FACTS, DIM_INSTITUTION, Fact, StarSchema
from rollbook.operators.joins import aggregate_facts
from rollbook.operators.probing import Probe, not_yet_in, split_repeats
from rollbook.operators.rows import best_record, union_by_name
from rollbook.outputs.footers import get_max_id
from rollbook.outputs.scratch import materialize, staging_scope
from rollbook.outputs.store import Table
from rollbook.outputs.upserts import upsert_rows
from rollbook.outputs.workspace import Workspace
from rollbook.plans.cleaning.increments import (
    RUN_START_DATES,
    split_into_runs,
    remember,
    filter_new_rows,
    with_digests,
)
from rollbook.plans.cleaning.unify import conform
from rollbook.plans.marts.dimensions import attributes, periods
from rollbook.plans.star.checks import warn_of_orphans
from rollbook.plans.star.facts import (
    get_accepted_facts,
    is_awaiting_members,
    select_fact_texts,
    parse_fact_texts,
    get_rejected_rows,
    resolve_fact_rows,
    materialize_resolved,
)
from rollbook.plans.star.layout import as_stored, in_partitions_of, numbered_facts
from rollbook.plans.star.members import build_filtered_lookups, refresh_dimensions
from rollbook.session import map_concurrently, run_concurrently
from rollbook.sources.inputs import read_raw

_RECEIVED_ROWS_TABLE = "received_rows"


def refresh_star(raw: DataFrame, workspace: Workspace, run: int | None = None) -> None:
    """Load new raw rows into the star schema, tagging the appended facts with ``run``.

    The result matches a full build from all rows received so far, except for ids and timestamps.
    Duplicates of earlier rows are ignored, and a row rejected for an unknown dimension key is loaded as soon
    as that key exists. A raw table must not reuse ids across runs. To start refreshing a star schema created
    by a full build, pass all of its raw rows to the first run.
    """
    spark = workspace.spark
    received_table = workspace.refresh_state.table(_RECEIVED_ROWS_TABLE)

    def prepare_rows() -> tuple[DataFrame, dict[Fact, DataFrame]]:
        df = filter_new_rows(_deduplicate_rows(raw), received_table)
        return df, map_concurrently(
            spark,
            lambda fact: materialize(_union_pending_rows(df, fact, workspace)),
            FACTS,
        )

    with staging_scope(spark):
        (new_rows_df, parsed_dfs), _ = run_concurrently(
            spark, prepare_rows, lambda: refresh_dimensions(raw, workspace)
        )
        lookups = build_filtered_lookups(parsed_dfs, workspace)
        map_concurrently(
            spark,
            lambda fact: _append_facts(
                resolve_fact_rows(parsed_dfs[fact], fact, lookups), fact, workspace, run
            ),
            FACTS,
        )
        remember(new_rows_df, received_table)


def aggregate_facts_by_run(star: StarSchema) -> DataFrame:
    """Return the row count and measure total appended by each run, per fact table, institution and period."""

    def aggregate_fact_table(fact: Fact) -> DataFrame:
        measures_df = star[fact.name].withColumns(
            {"row_count": lit(1), "total": col(fact.measure)}
        )
        dimensions = {
            "institucion_id": attributes(star, DIM_INSTITUTION, "codigo_ies"),
            "tiempo_id": periods(star),
        }
        return aggregate_facts(
            measures_df, ["row_count", "total"], ["run"], **dimensions
        ).select(
            "run",
            lit(fact.name).alias("fact_table"),
            "codigo_ies",
            *PERIOD_COLUMNS,
            "row_count",
            "total",
        )

    return union_by_name(map(aggregate_fact_table, FACTS))


def _deduplicate_rows(raw: DataFrame) -> DataFrame:
    """Deduplicate rows by digest and drop data columns that no fact uses. Unique rows are not shuffled."""
    unused_columns = set(get_data_columns(raw.columns)).difference(
        *(fact.raw_columns for fact in FACTS)
    )
    candidates_df, unique_df = split_repeats(
        materialize(with_digests(conform(raw)).drop(*unused_columns)), ["__digest"]
    )
    return unique_df.unionByName(
        materialize(best_record(candidates_df, ["__digest"], ["id", "source"]))
    )


def _get_pending_table(fact: Fact, workspace: Workspace) -> Table:
    return workspace.refresh_state.table(f"waiting_{fact.name}")


def _union_pending_rows(df: DataFrame, fact: Fact, workspace: Workspace) -> DataFrame:
    """Union and parse a fact's new and pending rows. After an interrupted run, a row may be in both inputs."""
    unparsed_df = select_fact_texts(df, fact)
    pending_table = _get_pending_table(fact, workspace)
    if pending_table.exists():
        unparsed_df = unparsed_df.unionByName(
            Probe.of(unparsed_df.select("source_id")).others(pending_table.read())
        )
    return parse_fact_texts(unparsed_df, fact)


def _append_facts(
    df: DataFrame, fact: Fact, workspace: Workspace, run: int | None
) -> None:
    """Append accepted rows that are not already stored, then update the quarantine and pending tables."""
    table = workspace.star.table(fact.name)
    resolved_df = materialize_resolved(df)
    new_df = get_accepted_facts(resolved_df, fact)
    max_id = 0
    if table.exists():
        new_df = not_yet_in(
            table.read().filter(in_partitions_of(new_df, fact)), new_df, ["source_id"]
        )
        max_id = get_max_id(table)
    table.append(
        as_stored(numbered_facts(new_df, max_id, run), fact), fact.partition_by
    )

    # Update the pending table last, so that a retried run still removes newly accepted rows from quarantine.
    processed_keys = Probe.of(resolved_df.select("source_id"))
    pending_df = resolved_df.filter(is_awaiting_members(fact))
    upsert_rows(
        workspace.quarantine.table(fact.name),
        processed_keys,
        get_rejected_rows(resolved_df),
        ignoring=["created_at"],
    )
    _get_pending_table(fact, workspace).replace(
        pending_df.select("source_id", "category", "delivered.*")
    )


def star_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_starts: Sequence[date] = RUN_START_DATES,
) -> DataFrame:
    """Load the star schema incrementally, splitting raw rows into runs by load date at each of ``run_starts``.

    Then check referential integrity and return a summary of what each run appended, computed from the stored tables.
    """
    workspace = Workspace(spark, out)
    for run, raw in split_into_runs(read_raw(spark, data_dir), run_starts).items():
        refresh_star(raw, workspace, run)
    star = workspace.star.read()
    workspace.write_json("star_references", warn_of_orphans(star))
    return aggregate_facts_by_run(star)
