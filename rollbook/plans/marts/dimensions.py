"""Dimension tables projected to the attributes that reports group by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollbook.functions.periods import PERIOD_COLUMNS
from rollbook.functions.text import capitalize
from rollbook.model.star import DIM_INSTITUTION, DIM_PERIOD, Dimension, StarSchema


def attributes(star: StarSchema, dimension: Dimension, *columns: str) -> DataFrame:
    return star[dimension.name].select("id", *columns)


def periods(star: StarSchema) -> DataFrame:
    return attributes(star, DIM_PERIOD, *PERIOD_COLUMNS)


def get_institution_sectors(star: StarSchema, *columns: str) -> DataFrame:
    """Return institutions with their ``sector``, capitalised once here so that case variants group together."""
    return star[DIM_INSTITUTION.name].select(
        "id", *columns, capitalize(col("sector_ies")).alias("sector")
    )
