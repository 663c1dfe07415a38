"""Split documents into contiguous shards of nearly equal size using global prefix sums of their byte sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    octet_length,
)

from rollbook.llm.prefix_sums import with_prefix_sums
from rollbook.llm.rows import unnest_columns, nest_columns


def stored_bytes() -> Column:
    """Return a document's size in a shard: its UTF-8 bytes plus one separator. A null text counts as empty."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def assign_shards(
    docs_df: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order: Column | None = None,
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot``, a consecutive 0-based index within the shard.

    Rows are sorted by ``order`` (``doc_id`` by default; pass a hash to randomise the order), and their
    cumulative size is split into ``num_shards`` equal ranges. Each row goes to the range containing its
    midpoint, so a shard deviates from the target size by less than the largest row. ``size`` defaults to
    ``stored_bytes``; values that are null or below 1 count as 1. All input columns are shuffled with the
    rows, so select only the needed ones first.

    Null keys sort first. Ties are broken by ``doc_id`` and then size, which makes reruns deterministic and
    spreads a skewed key across tasks. Duplicate rows each get their own slot. Shards can be empty if there
    are too few rows or a row exceeds the target shard size. Empty input produces no rows. Existing columns
    with the three output names are overwritten.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    size = greatest((stored_bytes() if size is None else size).cast("bigint"), lit(1))
    sort_keys = {} if order is None else {"key": order}
    offsets_df, totals = with_prefix_sums(
        nest_columns(docs_df, "doc_id", size=size, **sort_keys),
        [*sort_keys, "doc_id", "size"],
        bytes_before=col("size"),
        position=lit(1),
    )
    shard_sql = f"CAST(2 * bytes_before + size AS DECIMAL(20)) * {num_shards} DIV {2 * max(totals['bytes_before'], 1)}"
    sharded_df = offsets_df.withColumn("shard", expr(shard_sql).cast("int"))

    shard_starts_df = broadcast(
        sharded_df.groupBy("shard").agg(F.min("position").alias("first"))
    )
    return unnest_columns(
        sharded_df.join(shard_starts_df, "shard"),
        "size",
        "shard",
        slot=col("position") - col("first"),
    )


def write_shards(
    docs_df: DataFrame, path: str, num_shards: int, order: Column | None = None
) -> None:
    """Write the documents, sorted by ``order``, as Parquet under ``<path>/shard=N``. ``path`` must not already exist.

    Multiple tasks can write to one shard; each file contains a sorted range of consecutive slots.
    """
    sharded_df = assign_shards(docs_df, num_shards, order=order)
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
