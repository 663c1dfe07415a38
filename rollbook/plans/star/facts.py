"""Build fact tables from unified rows: parse codes, look up surrogate keys and validate each row."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    size,
    struct,
    when,
)

from rollbook.functions.numbers import to_integer, to_rounded_integer
from rollbook.functions.periods import utc_now
from rollbook.functions.text import canonicalize_label
from rollbook.model.raw import EVENT_KINDS, get_column_and_alias
from rollbook.model.star import (
    ACCEPTED_VALUES,
    ADMIN_STAFF_FACTS,
    STUDENT_FACTS,
    TEACHER_FACTS,
    Dimension,
    Fact,
    ForeignKey,
    StarSchema,
    get_referenced_dimensions,
)
from rollbook.operators.columns import coalesce_existing, transform_columns
from rollbook.operators.joins import SideTable
from rollbook.operators.lookups import LookupTable, join_lookups
from rollbook.operators.rows import union_by_name
from rollbook.outputs.scratch import materialize, staging_scope
from rollbook.outputs.workspace import Workspace
from rollbook.plans.cleaning.unify import unify
from rollbook.plans.star.dimensions import (
    BuiltDimension,
    build_dimensions,
    prepare_dimension_input,
)
from rollbook.session import map_concurrently, run_concurrently
from rollbook.sources.inputs import read_raw

logger = logging.getLogger(__name__)

Lookups = Mapping[Dimension, SideTable]

LOAD_OUTCOMES = ("incomplete", "bad_measure", "unresolved", "inserted")


def find_shared_categories(raw_df: DataFrame) -> dict[str, list[int]]:
    """Map each category that appears in more than one raw table to its sources."""
    category_sources_df = raw_df.groupBy("category").agg(
        collect_set("source").alias("sources")
    )
    return dict(category_sources_df.filter(size("sources") > 1).collect())


def unify_for_fact(
    raw_df: DataFrame, fact: Fact, shared_categories: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Return the unified input rows for a fact table, pruned to the columns it needs.

    Other raw tables are read only for categories shared with the fact's source, since they
    may hold the first occurrence of a duplicate.
    """
    is_fact_source = col("source") == fact.source.value
    categories = [
        category
        for category, sources in shared_categories.items()
        if fact.source in sources
    ]
    return unify(
        raw_df.filter(
            is_fact_source | col("category").isin(categories)
            if categories
            else is_fact_source
        ),
        keep=fact.raw_columns,
    )


def select_fact_texts(unified_df: DataFrame, fact: Fact) -> DataFrame:
    """Select a fact's codes and measures as strings under the fact's column names, resolving column aliases."""
    source_df = unified_df.filter(col("source") == fact.source.value)
    text_columns = {
        code.name: coalesce_existing(source_df, get_column_and_alias(code.raw))
        for code in fact.codes
    }
    text_columns |= {
        part: coalesce_existing(source_df, [part]) for part in fact.parts
    } | {fact.measure: _coalesce_measure_text(source_df, fact)}
    return source_df.select(
        col("id").alias("source_id"),
        *(column for column in ("copies", "category") if column in source_df.columns),
        *(text.cast("string").alias(name) for name, text in text_columns.items()),
    )


def parse_fact_texts(
    text_df: DataFrame,
    fact: Fact,
    read_half: Callable[[Column], Column] = to_rounded_integer,
) -> DataFrame:
    """Parse ``select_fact_texts`` output as integers. ``delivered`` keeps the raw values for fixing rejected rows."""
    column_names = [*(code.name for code in fact.codes), *fact.parts, fact.measure]
    event_type_columns = dict.fromkeys(
        fact.kind, canonicalize_label(col("category"), EVENT_KINDS)
    )
    prepared_df = text_df.withColumns(
        event_type_columns | {"delivered": struct(*column_names)}
    )
    typed_df = transform_columns(
        prepared_df, [name for name in column_names if name != "semestre"], to_integer
    )
    return transform_columns(
        typed_df, ["semestre"], lambda semester: read_half(semester).cast("bigint")
    ).fillna(0, list(fact.parts))


def build_typed_rows(unified_df: DataFrame, fact: Fact) -> DataFrame:
    """Return a fact's rows in a single schema, with codes and measures parsed as integers."""
    return parse_fact_texts(select_fact_texts(unified_df, fact), fact)


def lookups_from_built(built_dimensions: Mapping[Dimension, BuiltDimension]) -> Lookups:
    """Create lookup tables from newly built dimensions, which have unique keys and known row counts."""
    return {
        dimension: SideTable.of_numbers(
            _select_valid_keys(members, dimension), row_count
        )
        for dimension, (members, row_count) in built_dimensions.items()
    }


def lookups_from_stored(star: StarSchema, dimensions: Sequence[Dimension]) -> Lookups:
    """Create lookup tables from stored dimensions. Duplicate keys resolve to the lowest id to avoid join fan-out."""
    union_df = union_by_name(
        star[dimension.name].select(lit(dimension.name).alias("name"))
        for dimension in dimensions
    )
    row_counts = dict(union_df.groupBy("name").count().collect())

    def build_lookup(dimension: Dimension) -> SideTable:
        keys_df = (
            _select_valid_keys(star[dimension.name], dimension)
            .groupBy(*dimension.key)
            .agg(F.min("id"))
        )
        return SideTable.of_numbers(keys_df, row_counts.get(dimension.name, 0))

    return {dimension: build_lookup(dimension) for dimension in dimensions}


def add_surrogate_keys(typed_df: DataFrame, fact: Fact, lookups: Lookups) -> DataFrame:
    """Add the surrogate key for each dimension reference, or null if unmatched. No rows are dropped or duplicated."""

    def build_lookup(reference: ForeignKey) -> LookupTable:
        key_mapping = lookups[reference.dimension].renamed(
            *reference.code_columns, reference.column
        )
        return LookupTable(key_mapping, reference.code_columns)

    joined_df = join_lookups(
        typed_df, [build_lookup(reference) for reference in fact.references]
    )
    for reference in fact.references:
        if reference.fallback:
            fallback_id = when(
                _is_key_missing(reference), col(reference.fallback.column)
            )
            joined_df = joined_df.withColumn(
                reference.column, coalesce(reference.column, fallback_id)
            )
    return joined_df


def resolve_fact_rows(typed_df: DataFrame, fact: Fact, lookups: Lookups) -> DataFrame:
    """Add surrogate keys, an array of all rejection ``reasons`` and an ``accepted`` flag to each row."""
    reject_conditions = {"measure": coalesce(fact.measure, lit(0)) == 0}
    for reference in fact.references:
        is_unresolved = col(reference.column).isNull()
        reject_conditions[reference.fault] = (
            is_unresolved & ~_is_key_missing(reference)
            if reference.fallback
            else is_unresolved
        )
    reasons = array_compact(
        array(
            *(
                when(condition, reason)
                for reason, condition in reject_conditions.items()
            )
        )
    )
    return add_surrogate_keys(typed_df, fact, lookups).withColumns(
        {"reasons": reasons, "accepted": ~reduce(or_, reject_conditions.values())}
    )


def materialize_resolved(resolved_df: DataFrame) -> DataFrame:
    """Materialize resolved rows for reuse, keeping the raw values only for rejected rows."""
    return materialize(
        resolved_df.withColumn("delivered", when(~col("accepted"), col("delivered")))
    )


def get_accepted_facts(resolved_df: DataFrame, fact: Fact) -> DataFrame:
    return resolved_df.filter("accepted").select(*fact.columns)


def get_rejected_rows(resolved_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their rejection reasons, raw values and a timestamp."""
    rejected_df = resolved_df.filter("NOT accepted")
    return rejected_df.select(
        "source_id", "category", "reasons", "delivered.*", utc_now().alias("created_at")
    )


def is_awaiting_members(fact: Fact) -> Column:
    """Return whether a resolved row was rejected only for keys that late-arriving dimension members could match."""
    required_references = [
        reference for reference in fact.references if not reference.fallback
    ]
    permanent_failures = [
        array_contains("reasons", "measure"),
        *map(_is_key_missing, required_references),
    ]
    permanent_failures += [
        ~col(code.name).isin(*ACCEPTED_VALUES[code.name])
        for code in fact.codes
        if code.name in ACCEPTED_VALUES
    ]
    return ~col("accepted") & ~reduce(or_, permanent_failures)


def count_load_outcomes(resolved_df: DataFrame, fact: Fact) -> DataFrame:
    """Count rows per category by the first of ``LOAD_OUTCOMES`` that applies, and sum the measure of accepted rows."""
    required_codes = [
        code
        for reference in fact.references
        if not reference.fallback
        for code in reference.code_columns
    ]
    incomplete_sql = " OR ".join(
        f"delivered.{name} IS NULL" for name in (*required_codes, fact.measure)
    )
    outcome = (
        when(col("accepted"), "inserted")
        .when(expr(incomplete_sql), "incomplete")
        .when(array_contains("reasons", "measure"), "bad_measure")
        .otherwise("unresolved")
    )
    return (
        resolved_df.withColumn("outcome", outcome)
        .groupBy(lit(fact.name).alias("fact_table"), "category")
        .agg(
            count("*").alias("rows_read"),
            *(count_if(col("outcome") == name).alias(name) for name in LOAD_OUTCOMES),
            F.sum(when(col("accepted"), col(fact.measure)).otherwise(0)).alias("total"),
        )
    )


def resolve_raw_facts(
    raw_df: DataFrame, facts: Sequence[Fact], keep_texts: bool = True
) -> tuple[StarSchema, dict[Fact, DataFrame]]:
    """Build the referenced dimensions and each fact's resolved rows from raw data.

    The dimensions are built concurrently with the cleaning and deduplication of the fact rows.
    """

    def stage_fact(
        shared_categories: Mapping[str, Sequence[int]], fact: Fact
    ) -> DataFrame:
        typed_df = build_typed_rows(
            unify_for_fact(raw_df, fact, shared_categories), fact
        )
        return materialize(typed_df if keep_texts else typed_df.drop("delivered"))

    built_dimensions, typed_dfs = run_concurrently(
        raw_df.sparkSession,
        lambda: build_dimensions(
            prepare_dimension_input(raw_df), get_referenced_dimensions(facts)
        ),
        lambda: map_concurrently(
            raw_df.sparkSession,
            partial(stage_fact, find_shared_categories(raw_df)),
            facts,
        ),
    )
    lookups = lookups_from_built(built_dimensions)
    resolved_dfs = {
        fact: resolve_fact_rows(df, fact, lookups) for fact, df in typed_dfs.items()
    }
    return {
        dimension.name: members for dimension, (members, _) in built_dimensions.items()
    }, resolved_dfs


def derive_star(raw_df: DataFrame, *facts: Fact) -> StarSchema:
    """Build the given fact tables and their dimensions without writing to the star layer."""
    dimensions, resolved_dfs = resolve_raw_facts(raw_df, facts, keep_texts=False)
    return {
        **dimensions,
        **{
            fact.name: get_accepted_facts(df, fact) for fact, df in resolved_dfs.items()
        },
    }


def _select_valid_keys(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Select business keys and their ids. Code 0 means "missing", so it never matches, even if a member has it."""
    return members.selectExpr(*dimension.key, "id").filter(
        " AND ".join(f"{column} != 0" for column in dimension.key)
    )


def _coalesce_measure_text(df: DataFrame, fact: Fact) -> Column:
    """Return the first non-null measure column, limited to the row's own category if the table holds several."""
    measure_by_category = {
        category: coalesce_existing(df, columns)
        for category, columns in fact.measure_columns.items()
    }
    if not fact.kind:
        return coalesce(*measure_by_category.values())
    return coalesce(
        *(
            when(col("category") == category, text)
            for category, text in measure_by_category.items()
        )
    )


def _is_key_missing(reference: ForeignKey) -> Column:
    return expr(
        " OR ".join(f"coalesce({code}, 0) = 0" for code in reference.code_columns)
    )


def unified_student_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the five student categories to one typed schema without rejecting any rows."""
    unified_df = unify(
        read_raw(spark, data_dir, [STUDENT_FACTS.source]),
        keep=STUDENT_FACTS.raw_columns,
    )
    columns = [
        "source_id",
        "copies",
        "tipo_evento",
        *(code.name for code in STUDENT_FACTS.codes),
        "cantidad",
    ]
    return parse_fact_texts(
        select_fact_texts(unified_df, STUDENT_FACTS),
        STUDENT_FACTS,
        read_half=to_integer,
    ).select(*columns)


def fact_students_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the student fact table from five categories, resolving six dimension keys."""
    return derive_star(read_raw(spark, data_dir), STUDENT_FACTS)[STUDENT_FACTS.name]


def fact_staff_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the teacher fact table, resolving six dimension keys, two of them composite."""
    return derive_star(read_raw(spark, data_dir), TEACHER_FACTS)[TEACHER_FACTS.name]


def fact_admin_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the administrative staff fact table with its five measures."""
    return derive_star(read_raw(spark, data_dir), ADMIN_STAFF_FACTS)[
        ADMIN_STAFF_FACTS.name
    ]


def fact_student_rejects(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine the student rows rejected by the fact load and report counts per category and reason."""
    workspace = Workspace(spark, out)
    quarantine_table = workspace.quarantine.table(STUDENT_FACTS.name)
    with staging_scope(spark):
        _, resolved_dfs = resolve_raw_facts(read_raw(spark, data_dir), [STUDENT_FACTS])
        quarantine_table.replace(get_rejected_rows(resolved_dfs[STUDENT_FACTS]))
    rejected_df = quarantine_table.read().select("source_id", "category", "reasons")
    counts_df = (
        rejected_df.select("category", explode("reasons").alias("reason"))
        .groupBy("category", "reason")
        .count()
    )
    workspace.write_json("reject_counts", counts_df)
    logger.info("rejected student rows are in %s", quarantine_table.path)
    return rejected_df
