"""Sector-level time series used as input by most estimators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.marts.students import build_sector_series
from rollbook.sources.inputs import read_warehouse

KIND_KEYS = ["tipo_evento"]
SERIES_KEYS = ["tipo_evento", "sector"]


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_sector_series(read_warehouse(spark, data_dir))
