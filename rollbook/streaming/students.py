"""Streaming jobs that write incoming student rows exactly once, as unified rows and as facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.periods import utc_now
from rollbook.model.raw import MEASURE_COLUMNS, Source
from rollbook.model.star import STUDENT_FACTS, StarSchema
from rollbook.operators.rows import union_by_name
from rollbook.outputs.scratch import staging_scope
from rollbook.outputs.workspace import Workspace
from rollbook.plans.cleaning.unify import conform, compute_row_digest
from rollbook.plans.star.facts import (
    get_accepted_facts,
    resolve_fact_rows,
    materialize_resolved,
    lookups_from_stored,
    build_typed_rows,
)
from rollbook.session import run_concurrently
from rollbook.sources.inputs import read_warehouse, add_source_columns
from rollbook.streaming.runner import replay_table, start

UNIFIED_STUDENTS = "unified_students"
STREAMED_FACTS = "streamed_student_facts"


def deduplicate_students(raw_students: DataFrame) -> DataFrame:
    """Conform and deduplicate rows, keeping the first occurrence. The state holds one digest per distinct row."""
    conformed_df = conform(add_source_columns(raw_students, Source.STUDENTS))
    return (
        conformed_df.withColumn("__digest", compute_row_digest(conformed_df))
        .dropDuplicates(["__digest"])
        .drop("__digest")
    )


def unify_students(
    raw_students: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated rows to the Parquet directory given by ``get_unified_students_path``."""
    writer = deduplicate_students(raw_students).writeStream.format("parquet")
    return start(
        writer.option("path", get_unified_students_path(workspace)),
        UNIFIED_STUDENTS,
        workspace,
        interval,
    )


def get_unified_students_path(workspace: Workspace) -> str:
    """Return the output path. Spark's file sink keeps its commit log here, which ``spark.read.parquet`` honours."""
    return f"{workspace.live.path}/{UNIFIED_STUDENTS}"


def load_student_facts(
    raw_students: DataFrame,
    star: StarSchema,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Resolve incoming rows against stored dimensions, appending accepted facts and quarantining rejected rows.

    Both tables are partitioned by batch, so a batch replayed after a restart overwrites its own partitions.
    """
    lookups = lookups_from_stored(star, STUDENT_FACTS.dimensions)
    fact_table = workspace.live.table(STREAMED_FACTS)
    quarantine_table = workspace.quarantine.table(STREAMED_FACTS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        audit_columns = {"created_at": utc_now(), "batch": lit(batch_id).cast("bigint")}
        with staging_scope(batch_df.sparkSession):
            resolved_df = materialize_resolved(
                resolve_fact_rows(batch_df, STUDENT_FACTS, lookups)
            )
            rejected_df = resolved_df.filter("NOT accepted").select(
                *STUDENT_FACTS.columns, "reasons", "delivered"
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: fact_table.replace_partitions(
                    get_accepted_facts(resolved_df, STUDENT_FACTS).withColumns(
                        audit_columns
                    ),
                    ["batch"],
                ),
                lambda: quarantine_table.replace_partitions(
                    rejected_df.withColumns(audit_columns), ["batch"]
                ),
            )

    typed_df = build_typed_rows(
        conform(
            add_source_columns(raw_students, Source.STUDENTS),
            keep=STUDENT_FACTS.raw_columns,
        ),
        STUDENT_FACTS,
    )
    return start(
        typed_df.writeStream.foreachBatch(write_batch),
        STREAMED_FACTS,
        workspace,
        interval,
    )


def stream_unify_students(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the raw student rows as a stream, and count and sum the unified rows per category and year."""
    workspace = Workspace(spark, out)
    stream_df = replay_table(spark, data_dir, Source.STUDENTS.table)
    unify_students(stream_df, workspace).awaitTermination()
    unified_df = spark.read.schema(deduplicate_students(stream_df).schema).parquet(
        get_unified_students_path(workspace)
    )
    aggregations = [
        count("*").alias("row_count"),
        coalesce(F.sum("cantidad"), lit(0)).alias("total"),
    ]
    measure_columns = [
        column for column in MEASURE_COLUMNS if column in unified_df.columns
    ]
    measures_df = unified_df.select("id", "source", "category", "ano", *measure_columns)
    return (
        build_typed_rows(measures_df, STUDENT_FACTS)
        .groupBy("category", "ano")
        .agg(*aggregations)
    )


def stream_fact_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the raw student rows as a stream against the warehouse; return the facts and the quarantined rows."""
    workspace = Workspace(spark, out)
    stream_df = replay_table(spark, data_dir, Source.STUDENTS.table)
    load_student_facts(
        stream_df, read_warehouse(spark, data_dir), workspace
    ).awaitTermination()
    return union_by_name(
        layer.table(STREAMED_FACTS)
        .read()
        .select(*STUDENT_FACTS.columns, lit(accepted).alias("accepted"))
        for layer, accepted in ((workspace.live, True), (workspace.quarantine, False))
    )
