"""Helpers to start streaming queries, merge micro-batches into stored tables, and replay tables as streams.

No stream uses a watermark, because data can arrive years late and must still be processed.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rollbook.outputs.scratch import materialize, staging_scope
from rollbook.outputs.store import Table
from rollbook.outputs.workspace import Workspace
from rollbook.session import WIDE_ROW_SETTINGS, with_default_settings
from rollbook.sources.inputs import (
    SCHEMAS,
    read_with_inferred_schema,
    read_table,
    get_table_path,
)

REPLAY_BATCHES = 3

# A batch rewrites only the buckets containing its keys. The bucket count must not change once a summary is stored.
BUCKETS_SETTING = "spark.rollbook.summaryBuckets"
DEFAULT_BUCKETS = 16

# Unbounded state would outgrow the heap. RocksDB keeps it on disk and checkpoints only the changes.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the key count for progress metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, using an explicit schema."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(path)


def replay_table(
    spark: SparkSession, data_dir: str, name: str, max_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream an input table in place, splitting its files across at most ``max_batches`` micro-batches.

    A stream restarted from its checkpoint reads only the files added since.
    """
    df = (read_table if name in SCHEMAS else read_with_inferred_schema)(
        spark, data_dir, name
    )
    # A streaming source path must be a directory or a glob. Braces make a glob that also matches a single file.
    path_glob = get_table_path(data_dir, f"{{{name}}}")
    return read_parquet_stream(
        spark, path_glob, df.schema, math.ceil(len(df.inputFiles()) / max_batches)
    )


def start(
    writer: DataStreamWriter, name: str, workspace: Workspace, interval: str | None
) -> StreamingQuery:
    """Start a query from its checkpoint. Without a trigger ``interval`` such as "1 minute", stop once caught up."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session settings when it starts.
    with _QUERY_START_LOCK, with_default_settings(
        workspace.spark, _STATE_SETTINGS | WIDE_ROW_SETTINGS
    ):
        return triggered_writer.option(
            "checkpointLocation", workspace.stream_checkpoint(name)
        ).start()


def make_summary_writer(
    table: Table,
    key_columns: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that incrementally updates a summary table, which is its only state.

    ``summarize`` aggregates a batch into summary rows, and ``combine`` merges rows with the same key. The table
    is partitioned by a hash of ``key_columns``. Each row stores the id of the batch that wrote it, so a batch
    replayed after a restart is counted only once.
    """
    num_buckets = int(table.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    bucket = pmod(F.hash(*key_columns), lit(num_buckets))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(batch_df.sparkSession):
            summary_df = materialize(summarize(batch_df))
            if table.exists():
                affected_buckets = summary_df.agg(collect_set(bucket)).first()[0]
                stored_df = table.read().filter(col("bucket").isin(affected_buckets))
                if not stored_df.filter(col("batch") == batch_id).isEmpty():
                    return
                summary_df = combine(
                    summary_df.unionByName(stored_df.drop("bucket", "batch"))
                )
            output_df = summary_df.withColumns(
                {"batch": lit(batch_id).cast("bigint"), "bucket": bucket}
            )
            table.replace_partitions(output_df.hint("rebalance", "bucket"), ["bucket"])

    return merge_batch


def read_live_table(table: Table) -> DataFrame:
    """Read a table maintained by a stream, dropping the internal ``bucket`` and ``batch`` columns."""
    return table.read().drop("bucket", "batch")
