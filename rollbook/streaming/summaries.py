"""Streaming jobs that maintain one row per key for source files, institutions and sector totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.periods import PERIOD_COLUMNS
from rollbook.model.raw import Source
from rollbook.model.star import DIM_INSTITUTION, STUDENT_FACTS, StarSchema
from rollbook.operators.joins import aggregate_facts
from rollbook.operators.probing import not_yet_in
from rollbook.outputs.scratch import materialize, staging_scope
from rollbook.outputs.workspace import Workspace
from rollbook.plans.cleaning.unify import exclude_legacy_unified
from rollbook.plans.ingest.raw_layer import FILE_KEY_COLUMNS
from rollbook.plans.marts.dimensions import periods, get_institution_sectors
from rollbook.plans.star.dimensions import best_records
from rollbook.sources.inputs import (
    WAREHOUSE_TABLES,
    read_table,
    read_warehouse,
    add_source_columns,
)
from rollbook.streaming.changes import KeyedTable
from rollbook.streaming.runner import (
    make_summary_writer,
    read_live_table,
    replay_table,
    start,
)

FILE_REGISTRY = "file_registry"
INSTITUTION_RECORDS = "institution_records"
SECTOR_TOTALS = "sector_totals"


def file_registry(workspace: Workspace) -> KeyedTable:
    return KeyedTable(workspace.live, FILE_REGISTRY, FILE_KEY_COLUMNS)


def institution_records(workspace: Workspace) -> KeyedTable:
    return KeyedTable(workspace.live, INSTITUTION_RECORDS, DIM_INSTITUTION.key)


def register_files(
    source_files: DataFrame,
    import_log: DataFrame,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert one ``file_registry`` row per category, name and hash that is not in the import log."""
    registry = file_registry(workspace)
    file_stats_df = source_files.groupBy(*FILE_KEY_COLUMNS).agg(
        count("*").alias("deliveries"),
        F.min("file_id").alias("first_file_id"),
        F.max("size_bytes").alias("max_size_bytes"),
    )

    def write_batch(changes_df: DataFrame, batch_id: int) -> None:
        with staging_scope(changes_df.sparkSession):
            registry.record(
                not_yet_in(import_log, materialize(changes_df), FILE_KEY_COLUMNS),
                batch_id,
            )

    return start(
        file_stats_df.writeStream.outputMode("update").foreachBatch(write_batch),
        FILE_REGISTRY,
        workspace,
        interval,
    )


def track_institutions(
    raw_students: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Upsert each institution's most complete record into ``institution_records``, ranked as in the batch build."""
    best_df = best_records(
        exclude_legacy_unified(add_source_columns(raw_students, Source.STUDENTS)),
        DIM_INSTITUTION,
    )
    writer = best_df.select(
        *DIM_INSTITUTION.columns, "completeness", "source_id"
    ).writeStream.outputMode("update")
    return start(
        writer.foreachBatch(institution_records(workspace).record),
        INSTITUTION_RECORDS,
        workspace,
        interval,
    )


def track_sector_totals(
    facts_df: DataFrame,
    star: StarSchema,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain totals per event type, sector and period. Late-arriving facts update the period they belong to."""

    def summarize(batch_df: DataFrame) -> DataFrame:
        dimensions = {
            "institucion_id": get_institution_sectors(star),
            "tiempo_id": periods(star),
        }
        return aggregate_facts(
            batch_df,
            ["fact_rows", "total"],
            ["tipo_evento"],
            ["last_created_at"],
            **dimensions,
        )

    def combine(summary_df: DataFrame) -> DataFrame:
        return aggregate_facts(
            summary_df,
            ["fact_rows", "total"],
            ["tipo_evento", "sector", *PERIOD_COLUMNS],
            ["last_created_at"],
        )

    measure_exprs = [
        "1L AS fact_rows",
        "cantidad AS total",
        "created_at AS last_created_at",
    ]
    measures_df = facts_df.selectExpr(
        "tipo_evento", "institucion_id", "tiempo_id", *measure_exprs
    )
    merge_batch = make_summary_writer(
        workspace.live.table(SECTOR_TOTALS), ["tipo_evento"], summarize, combine
    )
    return start(
        measures_df.writeStream.foreachBatch(merge_batch),
        SECTOR_TOTALS,
        workspace,
        interval,
    )


def _drain_and_read(query: StreamingQuery, table: KeyedTable, merge: bool) -> DataFrame:
    query.awaitTermination()
    if merge:
        table.merge()
    return table.read()


def stream_file_registry(
    spark: SparkSession, data_dir: str, out: str | None = None, merge: bool = True
) -> DataFrame:
    """Replay the source files as a stream and return the registry of new files.

    ``merge`` compacts the change log into a snapshot with one row per file; frequent small runs can skip it.
    """
    workspace = Workspace(spark, out)
    import_log = read_table(spark, data_dir, "import_log")
    query = register_files(
        replay_table(spark, data_dir, "source_files"), import_log, workspace
    )
    return _drain_and_read(query, file_registry(workspace), merge)


def stream_institution_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None, merge: bool = True
) -> DataFrame:
    """Replay the raw student rows as a stream and return each institution's most complete record.

    ``merge`` compacts the change log into a snapshot with one row per code; frequent small runs can skip it.
    """
    workspace = Workspace(spark, out)
    query = track_institutions(
        replay_table(spark, data_dir, Source.STUDENTS.table), workspace
    )
    return _drain_and_read(query, institution_records(workspace), merge)


def stream_sector_totals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the warehouse facts as a stream and return the totals per event type, sector and semester."""
    workspace = Workspace(spark, out)
    star = read_warehouse(spark, data_dir)
    facts_df = replay_table(spark, data_dir, WAREHOUSE_TABLES[STUDENT_FACTS.name])
    track_sector_totals(facts_df, star, workspace).awaitTermination()
    return read_live_table(workspace.live.table(SECTOR_TOTALS))
