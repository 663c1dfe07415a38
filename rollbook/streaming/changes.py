"""A merge-on-read table with one row per key, maintained by a stream through a change log.

The stream holds each key's row in Spark's state store and emits it whenever a batch updates the key. Those rows
go to an append-only *log* partitioned by batch, so a batch replayed after a restart overwrites its own partition.
The log is compacted into a *snapshot* with one row per key once it has as many unmerged rows as the snapshot has
rows. Compaction therefore writes at most two rows per change, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit

from rollbook.operators.probing import Probe
from rollbook.operators.rows import best_record
from rollbook.outputs.footers import read_max_from_footers
from rollbook.outputs.scratch import staging_scope
from rollbook.outputs.store import Layer


class KeyedTable:
    """A ``snapshot`` table ``name`` and its ``log`` table ``<name>_changes``. Each row stores its batch id."""

    def __init__(self, layer: Layer, name: str, key: Sequence[str]):
        self.snapshot = layer.table(name)
        self.log = layer.table(f"{name}_changes")
        self._key = list(key)
        self._changes_until_merge: int | None = None

    def record(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write an update-mode micro-batch to the log and compact it when due. Use with ``foreachBatch``."""
        observation = Observation()
        observed_df = changes_df.hint("rebalance").observe(
            observation, count("*").alias("rows")
        )
        self.log.replace_partitions(
            observed_df.withColumn("batch", lit(batch_id).cast("bigint")), ["batch"]
        )
        if self._changes_until_merge is None:
            self._changes_until_merge = (
                self._snapshot_rows().count() - self._unmerged().count()
            )
        else:
            self._changes_until_merge -= observation.get["rows"]
        if self._changes_until_merge <= 0:
            self.merge()

    def read(self) -> DataFrame:
        """Return the latest row for each key, including unmerged changes."""
        return self._current().drop("batch")

    def merge(self) -> None:
        """Compact the log into the snapshot, for readers that access it directly. Snapshot rows are not shuffled."""
        if not self.snapshot.exists() or not self._unmerged().isEmpty():
            with staging_scope(self.snapshot.spark):
                self.snapshot.replace(self._current())
        self._changes_until_merge = None

    def _current(self) -> DataFrame:
        changes_df = self._unmerged()
        unchanged_df = Probe.of(changes_df.select(*self._key)).others(
            self._snapshot_rows()
        )
        return unchanged_df.unionByName(
            best_record(changes_df, self._key, [-col("batch")])
        )

    def _snapshot_rows(self) -> DataFrame:
        return (
            self.snapshot.read() if self.snapshot.exists() else self.log.read().limit(0)
        )

    def _unmerged(self) -> DataFrame:
        if self._snapshot_rows().isEmpty():
            return self.log.read()
        return self.log.read().filter(
            col("batch")
            > read_max_from_footers(self.snapshot, ["batch"]).collect()[0].batch
        )
