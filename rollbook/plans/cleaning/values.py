"""Mappings from each distinct raw value to its cleaned or parsed form, for auditing the cleaning and parsing rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, when

from rollbook.functions.literals import string_array_literal
from rollbook.functions.numbers import to_integer, to_rounded_integer
from rollbook.functions.sql import register_sql_functions
from rollbook.functions.text import (
    nullify_missing_markers,
    clean_text,
    strip,
    title_if_upper,
)
from rollbook.model.raw import MEASURE_COLUMNS, Source, get_data_columns
from rollbook.operators.columns import build_array
from rollbook.operators.profile import value_counts
from rollbook.sources.inputs import read_raw

NUMERIC_COLUMNS = (
    "codigo_de_la_institucion",
    "ies_padre",
    "ano",
    "semestre",
    *MEASURE_COLUMNS,
)

_MERGED_SPELLINGS = """
    SELECT table_name, column_name, cleaned, sum(occurrences) AS occurrences, count(*) AS spellings,
           min_by(value, struct(-occurrences, value)) AS usual_spelling
    FROM (SELECT *, clean_text(value) AS cleaned FROM {counts})
    GROUP BY table_name, column_name, cleaned
"""


def build_text_mapping(df: DataFrame) -> DataFrame:
    """Map each distinct string in the data columns to its cleaned form, label and display text."""
    values_df = df.select(
        explode(build_array(get_data_columns(df.columns))).alias("raw_value")
    )
    counts_df = (
        values_df.filter("raw_value IS NOT NULL")
        .groupBy("raw_value")
        .agg(count("*").alias("occurrences"))
    )
    return (
        counts_df.withColumns(
            {
                "cleaned": clean_text(col("raw_value")),
                "stripped": strip(col("raw_value")),
            }
        )
        .withColumn("label", nullify_missing_markers(col("cleaned")))
        .withColumn(
            "display_text",
            when(col("label").isNotNull(), title_if_upper(col("stripped"))),
        )
        .drop("stripped")
    )


def build_numeric_mapping(df: DataFrame) -> DataFrame:
    """Map each distinct string in the code, period and count columns to its truncated and rounded integer values."""
    counts_df = value_counts(
        df, [column for column in NUMERIC_COLUMNS if column in df.columns]
    )
    return counts_df.select(
        "column_name",
        col("value").alias("raw_value"),
        "occurrences",
        to_integer(col("value")).alias("truncated"),
        to_rounded_integer(col("value")).alias("rounded"),
    )


def summarize_merged_spellings(df: DataFrame) -> DataFrame:
    """Count occurrences and distinct spellings per raw table, column and cleaned value, with the most frequent spelling."""
    register_sql_functions(df.sparkSession)
    table_name = string_array_literal([source.table for source in Source])[
        col("source")
    ]
    counts_df = value_counts(df, get_data_columns(df.columns), ["source"]).withColumn(
        "table_name", table_name
    )
    return df.sparkSession.sql(_MERGED_SPELLINGS, counts=counts_df)


def sql_text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``clean_text`` as a SQL function, and use it to report which raw spellings normalize to the same value."""
    return summarize_merged_spellings(read_raw(spark, data_dir))


def normalize_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every distinct raw string to its cleaned form, label and display text."""
    return build_text_mapping(read_raw(spark, data_dir))


def parse_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse code, period and count strings as truncated and rounded integers, without failing on malformed input."""
    return build_numeric_mapping(read_raw(spark, data_dir))
