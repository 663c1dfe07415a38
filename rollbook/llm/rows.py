"""Helpers for passing arbitrary input columns through an operator.

The input columns are nested in a struct named ``row`` to avoid name collisions with the operator's working columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def nest_columns(
    input_df: DataFrame, *cols: Column | str, **named_cols: Column
) -> DataFrame:
    """Nest all input columns in a ``row`` struct and select the given working columns alongside it."""
    return input_df.select(
        struct("*").alias("row"),
        *cols,
        *(value.alias(name) for name, value in named_cols.items()),
    )


def unnest_columns(nested_df: DataFrame, *kept: str, **named_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append the given columns, overwriting any with the same name."""
    row = col("row")
    for name, value in ({name: col(name) for name in kept} | named_cols).items():
        row = row.withField(name, value)
    return nested_df.select(row.alias("row")).select("row.*")
