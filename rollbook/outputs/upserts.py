"""Row-level upserts and deletes, with cost proportional to the size of the change where Parquet allows it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from rollbook.operators.probing import Probe
from rollbook.operators.rows import fingerprint
from rollbook.outputs.scratch import materialize
from rollbook.outputs.store import Table


def apply_changes(table: Table, inserts_df: DataFrame, removed_keys: DataFrame) -> None:
    """Delete the rows matching ``removed_keys`` and insert ``inserts_df`` in one atomic write.

    With no deletes, the rows are appended. Otherwise the table is rewritten, but not shuffled.
    """
    delete_probe = Probe.of(removed_keys)
    if delete_probe.count:
        table.replace(delete_probe.others(table.read()).unionByName(inserts_df))
    elif not inserts_df.isEmpty():
        table.append(inserts_df)


def upsert_rows(
    table: Table, probe: Probe, updates_df: DataFrame, ignoring: Sequence[str] = ()
) -> None:
    """Replace the rows matching the probe's keys with ``updates_df``. Keys must be unique on both sides.

    An existing row is left unchanged if it differs from its update only in the ``ignoring`` columns.
    """
    if not table.exists():
        table.replace(updates_df)
        return
    row_hash = fingerprint(struct(*updates_df.drop(*ignoring).columns)).alias(
        "__content"
    )
    existing_df = materialize(
        probe.matches(table.read()).select(*probe.keys.columns, row_hash)
    )
    incoming_df = updates_df.select("*", row_hash)
    inserts_df = incoming_df.join(existing_df, "__content", "left_anti").drop(
        "__content"
    )
    apply_changes(
        table,
        inserts_df,
        existing_df.join(incoming_df, "__content", "left_anti").select(
            *probe.keys.columns
        ),
    )
