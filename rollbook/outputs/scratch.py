"""Intermediate results stored in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rollbook.outputs.files import FileSystem
from rollbook.session import WIDE_ROW_SETTINGS, with_default_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()
_staging_dir: ContextVar[str | None] = ContextVar("stage_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
            checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Apply ``WIDE_ROW_SETTINGS`` to jobs in this block, and delete on exit everything ``materialize`` wrote in it.

    Yields a function that materializes results that must outlive the block.
    """
    scope_dir = new_scratch_path(spark, "stages")
    outer_dir = _staging_dir.get()
    with FileSystem(spark, scope_dir).new_folder(
        scope_dir, keep=False
    ), with_default_settings(spark, WIDE_ROW_SETTINGS):
        token = _staging_dir.set(scope_dir)
        try:
            yield lambda rows, partition_by=None: _write_and_reload(
                rows, outer_dir, partition_by
            )
        finally:
            _staging_dir.reset(token)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute ``rows`` once, write them as Parquet under the checkpoint directory and read them back.

    Like ``checkpoint()``, this truncates the lineage. Unlike it, downstream plans get accurate size
    statistics, column pruning and partition pruning.
    """
    return _write_and_reload(rows, _staging_dir.get(), partition_by)


def _write_and_reload(
    rows: DataFrame, parent_dir: str | None, partition_by: str | None
) -> DataFrame:
    path = f"{parent_dir or get_checkpoint_dir(rows.sparkSession)}/stage-{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
