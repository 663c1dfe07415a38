"""Incremental dimension upserts and surrogate key lookups for an incoming batch.

All seven dimensions are processed in one plan, unioned and identified by their ``dimension`` index and their
natural ``key`` as an array. The stored tables are filtered to the incoming keys, and unchanged dimensions are
not written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, get, inline, lit, struct

from rollbook.functions.periods import utc_now
from rollbook.model.star import DIMENSIONS, Dimension, Fact
from rollbook.operators.numbering import add_sequential_ids
from rollbook.operators.probing import Probe
from rollbook.operators.rows import fingerprint, union_by_name
from rollbook.outputs.footers import get_max_id
from rollbook.outputs.scratch import materialize
from rollbook.outputs.upserts import apply_changes, upsert_rows
from rollbook.outputs.workspace import Workspace
from rollbook.plans.star.dimensions import (
    BuiltDimension,
    prepare_dimension_input,
    extract_members,
    deduplicate_records,
    select_best_records,
)
from rollbook.plans.star.facts import Lookups, lookups_from_built
from rollbook.session import map_concurrently, create_local_df, run_concurrently

_BEST_RECORDS_TABLE = "best_records"
_MEMBER_KEY = ["dimension", "key"]
_STORED_MEMBER_SCHEMA = "dimension int, key array<bigint>, id bigint, created_at timestamp_ntz, stored_content binary"


def refresh_dimensions(raw_df: DataFrame, workspace: Workspace) -> None:
    """Rank incoming records against the stored best record for each key, and upsert the top-ranked one.

    Existing members keep their id and ``created_at``. New members get sequential ids after the maximum, in key order.
    """
    best_records_table = workspace.refresh_state.table(_BEST_RECORDS_TABLE)
    best_df = materialize(
        select_best_records(prepare_dimension_input(raw_df), DIMENSIONS)
    )
    incoming_keys = Probe.of(best_df.select(*_MEMBER_KEY))
    if best_records_table.exists():
        best_df = materialize(
            deduplicate_records(
                best_df.unionByName(incoming_keys.matches(best_records_table.read()))
            )
        )
    run_concurrently(
        workspace.spark,
        lambda: upsert_rows(best_records_table, incoming_keys, best_df),
        lambda: _write_changed_dimensions(
            best_df, incoming_keys.matches(_read_stored_members(workspace)), workspace
        ),
    )


def build_filtered_lookups(
    typed_dfs: Mapping[Fact, DataFrame], workspace: Workspace
) -> Lookups:
    """Build lookups for only the members the fact rows reference, which are few even in a large dimension."""

    def explode_member_keys(fact: Fact) -> Column:
        return inline(
            array(
                *(
                    struct(*_build_member_key(ref.dimension, ref.code_columns))
                    for ref in fact.references
                )
            )
        )

    referenced_keys = Probe.stage(
        union_by_name(
            df.select(explode_member_keys(fact)) for fact, df in typed_dfs.items()
        ).distinct()
    )
    ids_df = materialize(
        referenced_keys.matches(_read_stored_members(workspace))
        .groupBy(*_MEMBER_KEY)
        .agg(F.min("id").alias("id"))
    )

    def select_members(dimension: Dimension) -> BuiltDimension:
        key_columns = (
            get("key", index).alias(name) for index, name in enumerate(dimension.key)
        )
        return BuiltDimension(
            ids_df.filter(col("dimension") == DIMENSIONS.index(dimension)).select(
                "id", *key_columns
            ),
            referenced_keys.count,
        )

    return lookups_from_built(
        {dimension: select_members(dimension) for dimension in DIMENSIONS}
    )


def _write_changed_dimensions(
    best_df: DataFrame, stored_df: DataFrame, workspace: Workspace
) -> None:
    hashes_df = union_by_name(
        extract_members(best_df, dim).select(
            *_build_member_key(dim), _hash_attributes(dim)
        )
        for dim in DIMENSIONS
    )
    changed_keys_df = hashes_df.join(stored_df, _MEMBER_KEY, "left").filter(
        "NOT content <=> stored_content"
    )
    # Null ids sort first, so new members get the lowest sequence numbers within each dimension.
    changes_df = add_sequential_ids(
        changed_keys_df.join(best_df, _MEMBER_KEY),
        ["dimension", "id", "key"],
        name="place",
    )
    change_stats = {
        row[0]: row[1:]
        for row in changes_df.groupBy("dimension")
        .agg(F.min("place"), count("id"))
        .collect()
    }

    def write_dimension(dimension: Dimension) -> None:
        table = workspace.star.table(dimension.name)
        first_position, update_count = change_stats.get(
            DIMENSIONS.index(dimension), (0, 0)
        )
        if table.exists() and not first_position:
            return
        id_offset = (get_max_id(table) if table.exists() else 0) + 1 - first_position
        members_df = extract_members(
            changes_df,
            dimension,
            f"coalesce(id, place + {id_offset}) AS id",
            "created_at AS since",
        )
        timestamped_df = members_df.withColumns(
            {"created_at": coalesce("since", utc_now()), "updated_at": utc_now()}
        )
        if update_count:
            apply_changes(
                table,
                timestamped_df.drop("since"),
                removed_keys=timestamped_df.select("id"),
            )
        else:
            table.append(timestamped_df.drop("since"))

    map_concurrently(workspace.spark, write_dimension, DIMENSIONS)


def _read_stored_members(workspace: Workspace) -> DataFrame:
    tables = {
        dimension: workspace.star.table(dimension.name) for dimension in DIMENSIONS
    }
    stored_dfs = (
        table.read().select(
            *_build_member_key(dimension),
            "id",
            "created_at",
            _hash_attributes(dimension).alias("stored_content"),
        )
        for dimension, table in tables.items()
        if table.exists()
    )
    return union_by_name(
        [create_local_df(workspace.spark, [], _STORED_MEMBER_SCHEMA), *stored_dfs]
    )


def _build_member_key(
    dimension: Dimension, key_columns: list[str] | None = None
) -> list[Column]:
    return [
        lit(DIMENSIONS.index(dimension)).alias("dimension"),
        array(*(key_columns or dimension.key)).alias("key"),
    ]


def _hash_attributes(dimension: Dimension) -> Column:
    return fingerprint(struct(*dimension.columns)).alias("content")
