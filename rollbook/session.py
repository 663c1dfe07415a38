"""Spark session setup and session-level utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Wide text tables compile to many classes, and the default cache of 100 evicts them between stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# On wide rows, whole-stage codegen can generate a method over 8,000 bytes, which the JVM will not JIT-compile.
# This limit makes Spark fall back to compiling the operators of such a stage individually.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("rollbook").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Submit one Spark job per item concurrently, so that small tables don't leave executors idle.

    All jobs run to completion before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in order."""
    return list(
        map_concurrently(spark, lambda index: jobs[index](), range(len(jobs))).values()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker and has a size known to the planner."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
