"""Text cleaning exposed as a SQL function for use in Spark SQL queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rollbook.functions.text import VALUE_ACCENTS


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``clean_text(text)`` in the session. Spark inlines SQL functions, so codegen still applies."""
    accented, unaccented = VALUE_ACCENTS
    stripped = r"regexp_replace(text, r'(?U)^\s++|(?<!\s)\s++\z', '')"
    collapsed = rf"regexp_replace(translate(lower({stripped}), '{accented}', '{unaccented}'), r'(?U)\s\s+', ' ')"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION clean_text(text STRING) RETURN nullif({collapsed}, '')"
    )
