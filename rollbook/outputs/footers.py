"""Maximum ids of a persisted table, read from its Parquet footer statistics.

No rows are scanned, and unlike a counter stored alongside the table, the result cannot be stale.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.outputs.store import Table

# Only the DataSource V2 Parquet reader supports aggregate pushdown to footer statistics.
_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def read_max_from_footers(
    table: Table, columns: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row with the maximum of each integer column, or 0 for an empty table. Columns must not contain nulls.

    At least one must be a non-partition column; partition column values come from the directory names.
    """
    max_exprs = [
        F.max(column).alias(column) for column in columns if column not in partition_by
    ]
    partition_max_df = (
        Table(_create_pushdown_session(table.spark), table.path)
        .read()
        .groupBy(*partition_by)
        .agg(*max_exprs)
    )
    return partition_max_df.agg(
        *(F.max(column).alias(column) for column in columns)
    ).fillna(0)


def get_max_id(table: Table) -> int:
    """Return the table's maximum ``id``, the high-water mark for assigning new ids."""
    return read_max_from_footers(table, ["id"]).collect()[0].id


@lru_cache(maxsize=1)
def _create_pushdown_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with aggregate pushdown enabled, leaving the caller's configuration unchanged."""
    session = spark.newSession()
    for key, value in _PUSHDOWN_SETTINGS.items():
        session.conf.set(key, value)
    return session
