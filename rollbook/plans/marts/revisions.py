"""Head count revisions from late-arriving and revised reports, showing when a period's totals become reliable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, trunc

from rollbook.functions.numbers import percent
from rollbook.functions.periods import PERIOD_COLUMNS
from rollbook.model.star import StarSchema
from rollbook.operators.joins import aggregate_facts
from rollbook.plans.marts.dimensions import periods, get_institution_sectors
from rollbook.plans.marts.students import get_student_counts
from rollbook.sources.inputs import read_warehouse

_REVISION_KEYS = ["tipo_evento", "sector", *PERIOD_COLUMNS]


def build_revision_history(star: StarSchema) -> DataFrame:
    """Return one row per event type, sector, period and load month.

    Each row has the head count ``added`` that month, the running ``known_total`` and its percentage of the final
    total, and the number of institutions with a first or a revised report. Facts are pre-aggregated by
    institution and month before the window functions run, so large institutions cause no skew.
    """
    load_columns = {
        "load_month": trunc(col("created_at").cast("date"), "month"),
        "reporter": col("institucion_id"),
    }
    dimensions = {
        "institucion_id": get_institution_sectors(star),
        "tiempo_id": periods(star),
    }
    reports = aggregate_facts(
        get_student_counts(star).withColumns(load_columns),
        ["total"],
        ["tipo_evento", *load_columns],
        **dimensions,
    )
    is_first = col("load_month") == F.min("load_month").over(
        Window.partitionBy(*_REVISION_KEYS, "reporter")
    )
    monthly_totals = (
        reports.withColumn("is_first", is_first)
        .groupBy(*_REVISION_KEYS, "load_month")
        .agg(
            F.sum("total").alias("added"),
            count_if("is_first").alias("first_reports"),
            count_if(~col("is_first")).alias("revised_reports"),
        )
    )
    revision_window = Window.partitionBy(*_REVISION_KEYS)
    running_total = F.sum("added").over(revision_window.orderBy("load_month"))
    return monthly_totals.select(
        *_REVISION_KEYS,
        "load_month",
        "added",
        running_total.alias("known_total"),
        percent(running_total, F.sum("added").over(revision_window)).alias("known_pct"),
        "first_reports",
        "revised_reports",
    )


def late_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly changes from late and revised reports to the head count per sector and half-year."""
    return build_revision_history(read_warehouse(spark, data_dir))
