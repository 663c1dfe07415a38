"""Joins against multiple lookup tables that may be too large to broadcast.

A large table is joined in two parts: a broadcast join for its few hot keys, so that their rows are not shuffled,
and a shuffle join for the remaining rows. A single pass over the input detects the hot keys for all tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from rollbook.operators.joins import HOT_KEY_THRESHOLD, SideTable
from rollbook.outputs.scratch import materialize


class LookupTable(NamedTuple):
    """A lookup table and its join keys. ``members`` has at most one narrow row per value of the ``on`` columns."""

    members: SideTable
    on: list[str]


def join_lookups(df: DataFrame, lookups: Sequence[LookupTable]) -> DataFrame:
    """Left join every lookup table to ``df``, with nulls for unmatched keys. No rows are dropped or duplicated.

    With a large table, ``df`` is scanned once to detect hot keys and once per part, so materialize expensive inputs.
    """
    large_lookups = [lookup for lookup in lookups if not lookup.members.fits_broadcast]
    for lookup, is_hot in zip(
        large_lookups, _find_hot_keys(df, large_lookups), strict=True
    ):
        lookup_table = lookup.members.table
        hot_df = df.filter(is_hot).join(
            broadcast(lookup_table.filter(is_hot)), lookup.on, "left"
        )
        shuffled_df = df.filter(~is_hot).join(
            lookup_table.hint("merge"), lookup.on, "left"
        )
        # The next lookup splits the rows again, so materialize to avoid recomputing this shuffle.
        df = hot_df.unionByName(
            shuffled_df if lookup is large_lookups[-1] else materialize(shuffled_df)
        )
    for lookup_table, join_keys in lookups:
        if lookup_table.fits_broadcast:
            df = df.join(broadcast(lookup_table.table), join_keys, "left")
    return df


def _find_hot_keys(df: DataFrame, lookups: Sequence[LookupTable]) -> list[Column]:
    """Return a predicate per table that matches every key reaching ``HOT_KEY_THRESHOLD``, and at most 1,000 keys."""
    if not lookups:
        return []
    dtypes = dict(df.dtypes)
    hash_exprs = [
        f"xxhash64({', '.join(f'CAST({name} AS {dtypes[name]})' for name in join_keys)})"
        for _, join_keys in lookups
    ]
    hashed_df = df.selectExpr(
        *(f"{hash_expr} AS key_{i}" for i, hash_expr in enumerate(hash_exprs))
    )
    hot_hashes = hashed_df.stat.freqItems(
        hashed_df.columns, HOT_KEY_THRESHOLD
    ).collect()[0]
    return [
        expr(
            f"{hash_expr} IN ({', '.join(f'{value}L' for value in values)})"
            if values
            else "false"
        )
        for hash_expr, values in zip(hash_exprs, hot_hashes, strict=True)
    ]
