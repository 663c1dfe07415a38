"""Bulk column operations for wide tables.

Columns are packed into a single array and processed together. Repeating an expression per column
slows down plan analysis and generates methods that are too large for the JIT compiler.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exists, expr, inline, struct, transform


def quote_identifier(column: str) -> str:
    """Quote a column name with backticks for use in SQL."""
    return "`" + column.replace("`", "``") + "`"


def build_array(columns: Iterable[str], template: str = "{}") -> Column:
    """Build an array with one SQL expression per column. A single parse is much faster than per-column API calls."""
    return expr(
        f"array({', '.join(template.format(quote_identifier(column)) for column in columns)})"
    )


def build_string_array(columns: Iterable[str]) -> Column:
    return build_array(columns).cast("array<string>")


def coalesce_existing(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the first non-null value among ``columns``, ignoring any that are missing from ``df``."""
    existing_columns = [
        quote_identifier(column) for column in columns if column in df.columns
    ]
    return expr(
        f"coalesce({', '.join(existing_columns)})"
        if existing_columns
        else "string(NULL)"
    )


def unpack_array(df: DataFrame, array_column: str, names: Sequence[str]) -> DataFrame:
    """Expand an array into one column per element. Existing columns are replaced in place; new ones are appended."""
    element_exprs = {
        name: f"{array_column}[{index}] AS {quote_identifier(name)}"
        for index, name in enumerate(names)
    }
    passthrough_exprs = {
        column: quote_identifier(column)
        for column in df.columns
        if column != array_column
    }
    return df.selectExpr(*(passthrough_exprs | element_exprs).values())


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive columns to block predicate pushdown, which would evaluate them again in later filters."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def transform_columns(
    df: DataFrame, columns: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Apply the same expression to each of the given string columns."""
    transformed = with_pushdown_barrier(
        __mapped=transform(build_string_array(columns), func)
    )
    return unpack_array(df.select("*", transformed), "__mapped", columns)


def has_non_null(array_column: Column | str) -> Column:
    """Return true if the array has at least one non-null element."""
    return exists(array_column, lambda x: x.isNotNull())


def is_sparse(null_count: Column, row_count: Column, max_null_pct: float) -> Column:
    """Return true if strictly more than ``max_null_pct`` percent of the rows are null."""
    return null_count * 100 > row_count * max_null_pct
