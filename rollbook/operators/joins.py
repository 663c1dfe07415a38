"""Joins between a large, skewed table and tables that may be too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rollbook.operators.sizing import (
    ROW_OVERHEAD_BYTES,
    estimate_plan_bytes,
    estimate_memory_bytes,
    is_auto_broadcastable,
)
from rollbook.outputs.scratch import materialize

BROADCAST_LIMIT_KEY = "spark.rollbook.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# A key is hot if it accounts for at least this fraction of the rows, so there are at most 1,000 hot keys.
HOT_KEY_THRESHOLD = 0.001


@dataclass(frozen=True)
class SideTable:
    """A table with few rows per join key, whose size has been checked against the broadcast limit."""

    table: DataFrame
    fits_broadcast: bool

    @classmethod
    def measure(cls, df: DataFrame) -> SideTable:
        """Measure a table that is cheap to scan. Repetitive text is many times larger in memory than on disk."""
        limit = get_broadcast_limit(df)
        size_df = df.agg(estimate_memory_bytes(df.columns))
        return cls(
            df, estimate_plan_bytes(df) <= limit and size_df.collect()[0][0] <= limit
        )

    @classmethod
    def stage(cls, df: DataFrame) -> SideTable:
        """Materialize a table that is expensive to compute, and measure its size in the same pass."""
        observation = Observation()
        staged_df = materialize(
            df.observe(observation, estimate_memory_bytes(df.columns).alias("bytes"))
        )
        return cls(staged_df, observation.get["bytes"] <= get_broadcast_limit(df))

    @classmethod
    def of_numbers(cls, df: DataFrame, row_count: int) -> SideTable:
        """Estimate the size of an all-numeric table with at most ``row_count`` rows, without running a job."""
        return cls(
            df,
            row_count * (ROW_OVERHEAD_BYTES + 8 * len(df.columns))
            <= get_broadcast_limit(df),
        )

    def renamed(self, *columns: str) -> SideTable:
        return SideTable(self.table.toDF(*columns), self.fits_broadcast)

    def join_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        spread_by: str,
        how: str = "left",
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` with this table; ``how`` is inner, left, left_semi or left_anti.

        The table is broadcast if it fits. Otherwise both sides are shuffled, and each hot key, including
        null, is salted across all partitions using the ``spread_by`` column. Pass ``keys_from`` to detect
        hot keys on a DataFrame that has the same keys as ``df`` but is cheaper to compute.
        """
        if self.fits_broadcast:
            return df.join(broadcast(self.table), list(on), how)
        key_hash = xxhash64(
            *(col(column).cast(df.schema[column].dataType) for column in on)
        )
        is_hot = _is_hot_key(df if keys_from is None else keys_from, key_hash)
        num_salts = when(
            is_hot, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ).otherwise(1)
        salted_df = df.withColumn("__salt", pmod(F.hash(spread_by), num_salts))
        replicated_df = self.table.withColumn(
            "__salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df.hint("merge"), [*on, "__salt"], how).drop(
            "__salt"
        )


def aggregate_facts(
    facts_df: DataFrame,
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
    max_cols: Sequence[str] = (),
    **dimensions: DataFrame,
) -> DataFrame:
    """Compute sums and maxima of fact columns, grouped by the ``by`` columns and dimension attributes.

    Each keyword maps a foreign key column to a dimension with ``id`` and the attributes to group by.
    Facts that have no match in one of the dimensions are dropped.

    If the planner will broadcast all dimensions, the facts are joined map-side and only partial aggregates
    are shuffled. Otherwise they are pre-aggregated by foreign keys, which reduces a hot key
    to a few rows before any shuffle join.
    """
    agg_exprs = [
        *(F.sum(name).alias(name) for name in sum_cols),
        *(F.max(name).alias(name) for name in max_cols),
    ]
    if not all(is_auto_broadcastable(dim_df) for dim_df in dimensions.values()):
        facts_df = facts_df.groupBy(*by, *dimensions).agg(*agg_exprs)
    for foreign_key, dim_df in dimensions.items():
        facts_df = facts_df.join(
            dim_df.withColumnRenamed("id", foreign_key), foreign_key
        )
    attribute_cols = [
        column
        for dim_df in dimensions.values()
        for column in dim_df.columns
        if column != "id"
    ]
    return facts_df.groupBy(*by, *attribute_cols).agg(*agg_exprs)


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the maximum in-memory broadcast size, in bytes, for the DataFrame's session."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )


def _is_hot_key(df: DataFrame, key: Column) -> Column:
    """Return a predicate matching every hot key, found in one bounded-memory pass. False positives are harmless."""
    hot_keys = (
        df.select(key.alias("key"))
        .stat.freqItems(["key"], HOT_KEY_THRESHOLD)
        .first()[0]
    )
    return key.isin(hot_keys) if hot_keys else lit(False)
