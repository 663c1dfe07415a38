"""Incrementally load new batches into an existing warehouse while keeping its surrogate keys stable.

The jobs operate on their workspace's star layer, seeding it from the given warehouse if it is
empty. Facts are committed in a single atomic write after the dimension members they reference
have been added, so an interrupted job is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct, when

from rollbook.functions.periods import PERIOD_COLUMNS, utc_now
from rollbook.model.star import (
    DIM_INSTITUTION,
    DIM_PERIOD,
    STUDENT_FACTS,
    Dimension,
    StarSchema,
)
from rollbook.operators.joins import SideTable, aggregate_facts
from rollbook.operators.numbering import add_sequential_ids
from rollbook.operators.probing import Probe
from rollbook.operators.rows import union_by_name
from rollbook.outputs.footers import read_max_from_footers, get_max_id
from rollbook.outputs.scratch import materialize, staging_scope
from rollbook.outputs.store import Table
from rollbook.outputs.workspace import Workspace
from rollbook.plans.star.checks import ConstraintError, keeps_ids
from rollbook.plans.star.dimensions import best_records, prepare_dimension_input
from rollbook.plans.star.facts import (
    resolve_raw_facts,
    lookups_from_stored,
    add_surrogate_keys,
)
from rollbook.plans.star.layout import (
    as_stored,
    in_partitions_of,
    numbered_facts,
    stamped_members,
    stored_columns,
)
from rollbook.session import map_concurrently, run_concurrently
from rollbook.sources.inputs import read_raw, read_warehouse

_SLICE_KEY = ["tipo_evento", *PERIOD_COLUMNS]
_BUSINESS_GRAIN = ["tipo_evento", *(code.name for code in STUDENT_FACTS.codes)]


def upsert_members(
    stored_df: DataFrame, incoming_df: DataFrame, dimension: Dimension, after: int
) -> DataFrame:
    """Upsert dimension members on their business key; ``action`` marks each as kept, updated or inserted.

    Incoming nulls do not overwrite stored values. New surrogate keys continue from ``after``.
    """
    business_key, now = list(dimension.key), utc_now()
    attributes = [
        column for column in incoming_df.columns if column not in business_key
    ]
    updates_df = incoming_df.select(*business_key, struct(*attributes).alias("offer"))
    merged_columns = {
        name: expr(f"coalesce(offer.{name}, {name})") for name in attributes
    }
    is_unchanged = expr(
        " AND ".join(
            f"coalesce(offer.{name}, {name}) <=> {name}" for name in attributes
        )
    )
    existing_df = (
        stored_df.join(updates_df, business_key, "left")
        .withColumn("action", when(is_unchanged, "keep").otherwise("update"))
        .withColumns(
            merged_columns
            | {
                "updated_at": when(col("action") == "update", now).otherwise(
                    col("updated_at")
                )
            }
        )
    )
    inserts_df = _build_new_members(
        stored_df, incoming_df, dimension, after
    ).withColumn("action", lit("insert"))
    return existing_df.select(*stored_df.columns, "action").unionByName(inserts_df)


def append_new_slices(
    dimension_dfs: StarSchema, incoming_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Append incoming facts for each (event type, period) slice not yet stored; return one summary row per slice."""
    fact_table = workspace.star.table(STUDENT_FACTS.name)
    periods_df = (
        workspace.star.table(DIM_PERIOD.name).read().select("id", *PERIOD_COLUMNS)
    )
    measures_df = fact_table.read().withColumns(
        {"stored_rows": lit(1), "stored_total": col("cantidad")}
    )
    stored_totals_df = aggregate_facts(
        measures_df,
        ["stored_rows", "stored_total"],
        by=["tipo_evento"],
        tiempo_id=periods_df,
    )
    incoming_totals_df = incoming_df.groupBy(*_SLICE_KEY).agg(
        count("*").alias("new_rows"), F.sum("cantidad").alias("new_total")
    )
    summary_df = materialize(
        stored_totals_df.join(incoming_totals_df, _SLICE_KEY, "full").selectExpr(
            *_SLICE_KEY,
            "if(stored_rows IS NULL, 'append', 'keep') AS action",
            "if(stored_rows IS NULL, 0, coalesce(new_rows, 0)) AS rows_skipped",
            "coalesce(stored_rows, new_rows) AS row_count",
            "coalesce(stored_total, new_total) AS total",
        )
    )
    new_slices_df = summary_df.filter("action = 'append'").select(*_SLICE_KEY)
    if not new_slices_df.isEmpty():
        new_facts_df = SideTable.measure(new_slices_df).join_to(
            incoming_df, _SLICE_KEY, spread_by="source_id", how="left_semi"
        )
        inserts_df = _numbered_after(
            _assign_warehouse_ids(materialize(new_facts_df), dimension_dfs, workspace),
            fact_table,
        )
        fact_table.append(
            as_stored(inserts_df, STUDENT_FACTS), STUDENT_FACTS.partition_by
        )
    return summary_df


def merge_restatements(
    dimension_dfs: StarSchema, incoming_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Upsert incoming facts at their grain, keeping the latest record; return one row per incoming grain key.

    Only the event type and period partitions with updates or inserts are rewritten. Their stored facts are
    first split with a Bloom filter, so that non-matching rows are copied without a shuffle.
    """
    latest_df = incoming_df.groupBy(*_BUSINESS_GRAIN).agg(
        F.max("source_id").alias("source_id"),
        max_by("cantidad", "source_id").alias("cantidad"),
    )
    resolved_df = _assign_warehouse_ids(
        materialize(latest_df), dimension_dfs, workspace
    )
    fact_table = workspace.star.table(STUDENT_FACTS.name)
    grain = STUDENT_FACTS.grain
    stored_df = fact_table.read()
    candidates_df, _ = _split_by_grain(
        stored_df.filter(in_partitions_of(resolved_df, STUDENT_FACTS)), resolved_df
    )
    previous_df = candidates_df.groupBy(*grain).agg(F.sum("cantidad").alias("previous"))
    action_sql = "CASE WHEN previous IS NULL THEN 'insert' WHEN previous = cantidad THEN 'same' ELSE 'update' END"
    actions_df = materialize(
        resolved_df.join(previous_df.hint("merge"), grain, "left").withColumn(
            "action", expr(action_sql)
        )
    )

    upserts_df = actions_df.filter("action != 'same'")
    updates_df = actions_df.filter("action = 'update'")
    if not upserts_df.isEmpty():
        update_candidates_df, passthrough_df = _split_by_grain(
            stored_df.filter(in_partitions_of(upserts_df, STUDENT_FACTS)), updates_df
        )
        unchanged_df = SideTable.measure(updates_df.select(*grain)).join_to(
            update_candidates_df, grain, spread_by="id", how="left_anti"
        )
        merged_df = as_stored(
            unchanged_df.unionByName(_numbered_after(upserts_df, fact_table)),
            STUDENT_FACTS,
        )
        fact_table.replace_partitions(
            merged_df.unionByName(stored_columns(passthrough_df, STUDENT_FACTS)),
            STUDENT_FACTS.partition_by,
        )
    return actions_df.select(*_BUSINESS_GRAIN, "cantidad", "previous", "action")


def prepare_incoming_facts(raw: DataFrame) -> tuple[StarSchema, DataFrame]:
    """Return a batch's dimensions and its accepted student facts, identified by business keys."""
    dimension_dfs, resolved_dfs = resolve_raw_facts(
        raw, [STUDENT_FACTS], keep_texts=False
    )
    programme_municipality = expr(
        "coalesce(nullif(municipio_programa, 0), municipio_ies)"
    )
    accepted_df = (
        resolved_dfs[STUDENT_FACTS]
        .filter("accepted")
        .withColumn("municipio_programa", programme_municipality)
    )
    return dimension_dfs, materialize(
        accepted_df.select("source_id", *_BUSINESS_GRAIN, "cantidad")
    )


def seed_from_warehouse(
    warehouse: StarSchema, workspace: Workspace, names: Iterable[str] | None = None
) -> None:
    """Copy warehouse tables into the star layer, skipping any that already exist.

    Raises ``ConstraintError`` if the facts' foreign keys would point to different members in the existing dimensions.
    """
    names = list(names or warehouse)
    stored_names = workspace.star.names()
    if STUDENT_FACTS.name in names and STUDENT_FACTS.name not in stored_names:
        for dimension in STUDENT_FACTS.dimensions:
            table = workspace.star.table(dimension.name)
            if table.exists() and not keeps_ids(
                warehouse[dimension.name], table.read(), dimension
            ):
                raise ConstraintError(
                    f"the stored {dimension.name} does not fit the warehouse's facts"
                )

    def copy_table(name: str) -> None:
        table = workspace.star.table(name)
        if table.exists():
            return
        if name == STUDENT_FACTS.name:
            table.replace(
                as_stored(warehouse[name], STUDENT_FACTS), STUDENT_FACTS.partition_by
            )
        else:
            table.replace(warehouse[name])

    map_concurrently(workspace.spark, copy_table, names)


def _split_by_grain(
    stored_df: DataFrame, new_facts_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stored facts into those that may match a new fact's grain key and those that definitely do not."""
    return Probe.of(
        new_facts_df.to(stored_df.select(*STUDENT_FACTS.grain).schema)
    ).split(stored_df)


def _build_new_members(
    stored_df: DataFrame, incoming_df: DataFrame, dimension: Dimension, after: int
) -> DataFrame:
    unmatched_df = incoming_df.join(stored_df, list(dimension.key), "left_anti")
    return stamped_members(add_sequential_ids(unmatched_df, dimension.key, after=after))


def _assign_warehouse_ids(
    new_facts_df: DataFrame, dimension_dfs: StarSchema, workspace: Workspace
) -> DataFrame:
    """Insert missing referenced members into the stored dimensions, then look up the facts' surrogate keys.

    New ids start above every foreign key in the stored facts, so orphaned facts never match a new member by accident.
    """
    references = STUDENT_FACTS.references
    fact_table = workspace.star.table(STUDENT_FACTS.name)
    foreign_key_columns = [reference.column for reference in references]
    max_referenced_ids = read_max_from_footers(
        fact_table, foreign_key_columns, STUDENT_FACTS.partition_by
    ).collect()[0]

    def insert_missing_members(dimension: Dimension) -> None:
        table = workspace.star.table(dimension.name)
        foreign_keys = [
            reference for reference in references if reference.dimension is dimension
        ]
        referenced_keys_df = union_by_name(
            new_facts_df.select(*fk.code_columns).toDF(*dimension.key)
            for fk in foreign_keys
        ).distinct()
        referenced_members_df = (
            dimension_dfs[dimension.name]
            .drop("id")
            .join(referenced_keys_df, list(dimension.key), "left_semi")
        )
        max_id = max(
            get_max_id(table), *(max_referenced_ids[fk.column] for fk in foreign_keys)
        )
        table.append(
            _build_new_members(table.read(), referenced_members_df, dimension, max_id)
        )

    map_concurrently(workspace.spark, insert_missing_members, STUDENT_FACTS.dimensions)
    updated_dimensions = workspace.star.read(
        [dimension.name for dimension in STUDENT_FACTS.dimensions]
    )
    return add_surrogate_keys(
        new_facts_df,
        STUDENT_FACTS,
        lookups_from_stored(updated_dimensions, STUDENT_FACTS.dimensions),
    )


def _numbered_after(new_facts_df: DataFrame, fact_table: Table) -> DataFrame:
    return numbered_facts(
        new_facts_df.select(*STUDENT_FACTS.columns), after=get_max_id(fact_table)
    )


def _prepare_incremental_load(
    spark: SparkSession, data_dir: str, out: str | None
) -> tuple[StarSchema, DataFrame, Workspace]:
    workspace = Workspace(spark, out)
    (dimension_dfs, incoming_df), _ = run_concurrently(
        spark,
        lambda: prepare_incoming_facts(read_raw(spark, data_dir)),
        lambda: seed_from_warehouse(read_warehouse(spark, data_dir), workspace),
    )
    return dimension_dfs, incoming_df, workspace


def dim_institution_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert incoming institutions into the stored dimension while keeping its surrogate keys stable."""
    workspace = Workspace(spark, out)
    table = workspace.star.table(DIM_INSTITUTION.name)
    with staging_scope(spark) as persist_result:
        institutions_df, _ = run_concurrently(
            spark,
            lambda: materialize(
                best_records(
                    prepare_dimension_input(read_raw(spark, data_dir)), DIM_INSTITUTION
                )
            ),
            lambda: seed_from_warehouse(
                read_warehouse(spark, data_dir), workspace, [DIM_INSTITUTION.name]
            ),
        )
        incoming_df = institutions_df.select(*DIM_INSTITUTION.columns).filter(
            "codigo_ies != 0"
        )
        merged_df = persist_result(
            upsert_members(
                table.read(), incoming_df, DIM_INSTITUTION, after=get_max_id(table)
            )
        )
    table.replace(merged_df.drop("action"))
    return merged_df.drop("created_at", "updated_at")


def fact_append_new_periods(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append student facts only for periods that have not been loaded yet."""
    with staging_scope(spark) as persist_result:
        return persist_result(
            append_new_slices(*_prepare_incremental_load(spark, data_dir, out))
        )


def fact_merge_restatements(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert restated student counts into the stored facts at their grain."""
    with staging_scope(spark) as persist_result:
        return persist_result(
            merge_restatements(*_prepare_incremental_load(spark, data_dir, out))
        )
