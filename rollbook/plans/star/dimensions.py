"""Build the conformed dimensions by selecting a single source record per business key.

All dimensions share one scan, two aggregations and one sort. To allow this, records use a common
schema: a ``dimension`` index, an array of ``codes`` and an array of ``labels``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, transform, when

from rollbook.functions.numbers import to_integer
from rollbook.functions.periods import period_label
from rollbook.functions.text import (
    nullify_missing_markers,
    canonicalize_label,
    clean_text,
    has_content,
)
from rollbook.model import star
from rollbook.model.raw import COLUMN_ALIASES
from rollbook.model.star import Dimension, DimensionSource
from rollbook.operators.columns import with_pushdown_barrier, coalesce_existing
from rollbook.operators.numbering import add_sequential_ids
from rollbook.operators.rows import best_record
from rollbook.plans.cleaning.unify import with_year, exclude_legacy_unified
from rollbook.sources.inputs import read_raw

_RECORD_COLUMNS = ("dimension", "feed", "code_texts", "label_texts")


class BuiltDimension(NamedTuple):
    """A built dimension and its row count, which determines whether it can be broadcast."""

    members: DataFrame
    row_count: int


def prepare_dimension_input(raw_df: DataFrame) -> DataFrame:
    """Prepare raw rows so that they produce the same dimensions as the unified rows.

    The duplicate with the lowest id is kept either way, so dimension builds can skip the expensive
    part of unification: cleaning and shuffling every column of every row.
    """
    return with_year(exclude_legacy_unified(raw_df))


def build_dimensions(
    df: DataFrame, dimensions: Sequence[Dimension] = star.DIMENSIONS
) -> dict[Dimension, BuiltDimension]:
    """Build dimensions from unified rows or from the output of ``prepare_dimension_input``.

    Surrogate keys start at 1 and follow business key order, so rebuilds are deterministic.
    """
    deduplicated_df = select_best_records(df, dimensions).select(
        "dimension", "key", "codes", "labels"
    )
    numbered_df = add_sequential_ids(
        deduplicated_df, ["dimension", "key"], name="place"
    )
    row_counts = dict(numbered_df.groupBy("dimension").count().collect())
    built_dimensions, id_offset = {}, 0
    for index, dimension in enumerate(dimensions):
        members = _expand_attributes(
            numbered_df.filter(f"dimension = {index}"),
            dimension,
            f"place - {id_offset} AS id",
        )
        built_dimensions[dimension] = BuiltDimension(members, row_counts.get(index, 0))
        id_offset += built_dimensions[dimension].row_count
    return built_dimensions


def best_records(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one dimension's members without surrogate keys, including the columns used by ``get_dedup_order``."""
    return _expand_attributes(
        select_best_records(df, [dimension]),
        dimension,
        "completeness",
        "source",
        "source_id",
        "feed",
    )


def get_dedup_order() -> list[Column | str]:
    """Return the deduplication order: most complete, then first seen. Completeness is 0 if a dimension ignores it."""
    return [-col("completeness"), "source", "source_id", "feed"]


def select_best_records(df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Return the highest-ranked valid record for each dimension and business key."""

    def build_case_expr(build_sql: Callable[[Dimension], str]) -> Column:
        branches = (
            f"WHEN {index} THEN {build_sql(dimension)}"
            for index, dimension in enumerate(dimensions)
        )
        return expr(f"CASE dimension {' '.join(branches)} END")

    parsed_columns = with_pushdown_barrier(
        codes=transform(transform("code_texts", clean_text), to_integer),
        labels=transform(transform("label_texts", clean_text), nullify_missing_markers),
    )
    records = (
        _extract_distinct_records(df, dimensions)
        .select("dimension", "feed", "source", "source_id", parsed_columns)
        .filter(build_case_expr(_build_validity_sql))
        .withColumns(
            {
                "key": build_case_expr(_key),
                "completeness": build_case_expr(_build_completeness_sql),
            }
        )
    )
    return deduplicate_records(records)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate common-schema records, keeping the highest-ranked one per dimension and business key."""
    return best_record(records, ["dimension", "key"], get_dedup_order())


def extract_members(
    records: DataFrame, dimension: Dimension, *leading_exprs: str
) -> DataFrame:
    """Select ``leading_exprs`` and one dimension's attributes from ``select_best_records`` run on all dimensions."""
    return _expand_attributes(
        records.filter(f"dimension = {star.DIMENSIONS.index(dimension)}"),
        dimension,
        *leading_exprs,
    )


def _extract_distinct_records(
    df: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return each distinct source record with its lowest id, so a few records are cleaned instead of millions.

    Streaming input keeps its duplicates: its one stateful aggregation is reserved for ``deduplicate_records``.
    """
    sources = {source.value for dimension in dimensions for source in dimension.sources}
    required_columns = {
        column
        for dimension in dimensions
        for feed in dimension.feeds
        for column in feed.columns.values()
    }
    source_df = df.filter(col("source").isin(sorted(sources)))
    text_df = source_df.select(
        "source",
        "id",
        *(
            _get_raw_text(source_df, column).alias(column)
            for column in sorted(required_columns)
        ),
    )
    record_exprs = [
        _build_record_sql(dimension, dimension_index, feed, feed_index)
        for dimension_index, dimension in enumerate(dimensions)
        for feed_index, feed in enumerate(dimension.feeds)
    ]
    unpivot_sql = f"stack({len(record_exprs)}, {', '.join(record_exprs)}) AS ({', '.join(_RECORD_COLUMNS)})"
    records = text_df.selectExpr("source", "id AS source_id", unpivot_sql).filter(
        "dimension IS NOT NULL"
    )
    if df.isStreaming:
        return records
    return records.groupBy("source", *_RECORD_COLUMNS).agg(
        F.min("source_id").alias("source_id")
    )


def _get_raw_text(df: DataFrame, column: str) -> Column:
    """Return a raw column as a string, falling back to its alias when it is missing or blank."""
    text = coalesce_existing(df, [column]).cast("string")
    if column not in COLUMN_ALIASES:
        return text
    return when(has_content(text), text).otherwise(
        coalesce_existing(df, [COLUMN_ALIASES[column]])
    )


def _expand_attributes(
    records: DataFrame, dimension: Dimension, *leading_exprs: str
) -> DataFrame:
    """Expand one dimension's records into a column per attribute and canonicalize the labels."""
    canonical_labels = {
        label.name: canonicalize_label(col(label.name), label.spellings, label.default)
        for label in dimension.labels
        if label.spellings
    }
    derived_columns = (
        {"ano_semestre": period_label("-")} if dimension is star.DIM_PERIOD else {}
    )
    attribute_exprs = (
        f"{_build_attribute_sql(dimension, name)} AS {name}"
        for name in dimension.columns
    )
    return records.selectExpr(*leading_exprs, *attribute_exprs).withColumns(
        canonical_labels | derived_columns
    )


# Dimension-specific logic, expressed as SQL over the common schema.


def _build_record_sql(
    dimension: Dimension, dimension_index: int, feed: DimensionSource, feed_index: int
) -> str:
    """Build the SQL values for ``_RECORD_COLUMNS``; ``dimension`` is null for rows from tables outside the feed."""
    source_filter = (
        f"source IN ({', '.join(str(source.value) for source in feed.sources)})"
    )
    codes, labels = (
        f"CAST(array({', '.join(feed.columns[attribute.name] for attribute in attributes)}) AS array<string>)"
        for attributes in (dimension.codes, dimension.labels)
    )
    return (
        f"if({source_filter}, {dimension_index}, NULL), {feed_index}, {codes}, {labels}"
    )


def _build_attribute_sql(dimension: Dimension, name: str) -> str:
    codes = [code.name for code in dimension.codes]
    labels = [label.name for label in dimension.labels]
    return (
        f"get(codes, {codes.index(name)})"
        if name in codes
        else f"get(labels, {labels.index(name)})"
    )


def _build_validity_sql(dimension: Dimension) -> str:
    not_null_checks = [
        f"{_build_attribute_sql(dimension, name)} IS NOT NULL"
        for name in dimension.required
    ]
    accepted_value_checks = [
        f"{_build_attribute_sql(dimension, name)} IN {star.ACCEPTED_VALUES[name]}"
        for name in dimension.key
        if name in star.ACCEPTED_VALUES
    ]
    return " AND ".join([*not_null_checks, *accepted_value_checks])


def _key(dimension: Dimension) -> str:
    return f"array({', '.join(_build_attribute_sql(dimension, name) for name in dimension.key)})"


def _build_completeness_sql(dimension: Dimension) -> str:
    return (
        "size(array_compact(codes)) + size(array_compact(labels))"
        if dimension.prefer_complete
        else "0"
    )


def _build_dimension_from_raw(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    input_df = prepare_dimension_input(read_raw(spark, data_dir, dimension.sources))
    return build_dimensions(input_df, [dimension])[dimension].members


def dim_institution_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the institution dimension, keeping the most complete record for each code."""
    return _build_dimension_from_raw(spark, data_dir, star.DIM_INSTITUTION)


def dim_geography_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single geography dimension from institution and programme locations."""
    return _build_dimension_from_raw(spark, data_dir, star.DIM_GEOGRAPHY)


def dim_programme_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the programme dimension, keeping the most complete record for each code."""
    return _build_dimension_from_raw(spark, data_dir, star.DIM_PROGRAMME)


def dim_period_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from the distinct valid semesters across all categories."""
    return _build_dimension_from_raw(spark, data_dir, star.DIM_PERIOD)


def dim_sex_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sex dimension with canonical labels from student and teacher rows."""
    return _build_dimension_from_raw(spark, data_dir, star.DIM_SEX)


def dim_staff_level_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of teachers' highest degrees, with canonical labels."""
    return _build_dimension_from_raw(spark, data_dir, star.DIM_DEGREE)


def dim_dedication_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of teachers' working time and contract type, with canonical labels and defaults."""
    return _build_dimension_from_raw(spark, data_dir, star.DIM_DEDICATION)
