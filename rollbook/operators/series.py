"""Operators for time series and panel data. A series has one row per period, so its window partition stays small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lag,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from rollbook.functions.periods import PERIOD_COLUMNS, Period


def with_period_index(panel_df: DataFrame) -> DataFrame:
    """Add ``t``, a 1-based index over the periods that occur in the panel.

    Only the distinct periods are ranked, not the full panel. The panel is scanned twice, so materialize it first.
    """
    periods_df = panel_df.agg(
        sort_array(collect_set(struct(*PERIOD_COLUMNS))).alias("periods")
    )
    index_df = periods_df.select(posexplode("periods")).selectExpr(
        "col.*", "pos + 1 AS t"
    )
    return panel_df.join(index_df, list(PERIOD_COLUMNS)).select(*panel_df.columns, "t")


def get_period_index(period: Period, by: Sequence[str]) -> Column:
    """Return the index ``t`` of ``period`` within each group, or null if the group does not contain it."""
    return F.max(when(period.matches(), col("t"))).over(Window.partitionBy(*by))


def percent_change(value_col: str, keys: Sequence[str], rows_back: int) -> Column:
    """Return the percent change from the value ``rows_back`` rows earlier, or null if that is missing or zero."""
    lagged_value = lag(value_col, rows_back).over(
        Window.partitionBy(*keys).orderBy("t")
    )
    return 100 * (try_divide(value_col, lagged_value) - 1)
