"""Schemas and readers for the input tables: source files, raw text tables and an existing warehouse."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollbook.functions.periods import strip_year_suffix
from rollbook.model.raw import Source
from rollbook.model.star import (
    DIM_INSTITUTION,
    DIM_PERIOD,
    DIM_GEOGRAPHY,
    DIM_PROGRAMME,
    DIM_SEX,
    STUDENT_FACTS,
    CodeAttribute,
    Dimension,
    StarSchema,
)
from rollbook.operators.rows import union_by_name
from rollbook.session import map_concurrently

FILE_TABLES = ("source_files", "sheet_rows", "import_log")

# Maps star schema table names to the input tables of the existing warehouse.
WAREHOUSE_TABLES = {
    STUDENT_FACTS.name: "wh_estudiantes",
    DIM_INSTITUTION.name: "wh_institucion",
    DIM_PROGRAMME.name: "wh_programa",
    DIM_GEOGRAPHY.name: "wh_geografia",
    DIM_PERIOD.name: "wh_tiempo",
    DIM_SEX.name: "wh_sexo",
}


def _build_dimension_schema(dimension: Dimension, *derived_fields: str) -> str:
    attribute_fields = [
        f"{attr.name} {'bigint' if isinstance(attr, CodeAttribute) else 'string'}"
        for attr in dimension.attributes
    ]
    return ", ".join(
        [
            "id bigint",
            *attribute_fields,
            *derived_fields,
            "created_at timestamp_ntz",
            "updated_at timestamp_ntz",
        ]
    )


# Tables with a fixed schema. The raw tables are omitted because their schemas drift from year to year.
SCHEMAS = {
    "source_files": (
        "file_id bigint, category string, file_name string, file_hash string, size_bytes bigint, "
        "arrived_at timestamp_ntz, manifest_at timestamp_ntz, content binary"
    ),
    "workbook_files": (
        "file_id bigint, category string, file_name string, file_hash string, size_bytes bigint, content binary"
    ),
    "sheet_rows": "file_id bigint, sheet_idx int, sheet_name string, row_idx int, cells array<string>",
    "import_log": (
        "id bigint, category string, file_name string, file_hash string, rows_imported bigint, "
        "imported_at timestamp_ntz"
    ),
    "wh_estudiantes": (
        "id bigint, tipo_evento string, institucion_id bigint, programa_id bigint, geografia_ies_id bigint, "
        "geografia_programa_id bigint, sexo_id bigint, tiempo_id bigint, cantidad bigint, created_at timestamp_ntz"
    ),
    "wh_institucion": _build_dimension_schema(DIM_INSTITUTION),
    "wh_programa": _build_dimension_schema(DIM_PROGRAMME),
    "wh_geografia": _build_dimension_schema(DIM_GEOGRAPHY),
    "wh_tiempo": _build_dimension_schema(DIM_PERIOD, "ano_semestre string"),
    "wh_sexo": _build_dimension_schema(DIM_SEX),
}


def get_table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read an input table, merging the schemas of its files."""
    return spark.read.option("mergeSchema", True).parquet(
        get_table_path(data_dir, table)
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))


def read_warehouse(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the existing warehouse tables, keyed by their star schema names."""
    return {
        name: read_table(spark, data_dir, table)
        for name, table in WAREHOUSE_TABLES.items()
    }


def add_source_columns(table: DataFrame, source: Source) -> DataFrame:
    """Add a ``source`` column and a ``category`` column derived from ``tabla`` to a raw table."""
    return table.withColumns(
        {"source": lit(source.value), "category": strip_year_suffix(col("tabla"))}
    )


def read_raw(
    spark: SparkSession, data_dir: str, sources: Iterable[Source] = Source
) -> DataFrame:
    """Read the raw tables and union them by name. Filtering on ``source`` prunes the other tables from the plan."""
    source_dfs = map_concurrently(
        spark,
        lambda source: add_source_columns(
            read_with_inferred_schema(spark, data_dir, source.table), source
        ),
        sources,
    )
    return union_by_name(source_dfs.values())
