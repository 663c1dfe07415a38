"""Teacher and administrative staff counts, and student-to-staff ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from rollbook.functions.numbers import ratio
from rollbook.functions.periods import PERIOD_COLUMNS, period_label
from rollbook.model.policy import ENROLLED
from rollbook.model.star import (
    DIM_DEDICATION,
    DIM_DEGREE,
    FACTS,
    DIM_INSTITUTION,
    ADMIN_STAFF_FACTS,
    DIM_PERIOD,
    TEACHER_FACTS,
    StarSchema,
)
from rollbook.operators.joins import aggregate_facts
from rollbook.operators.rows import union_by_name
from rollbook.plans.marts.dimensions import attributes, periods, get_institution_sectors
from rollbook.plans.marts.students import get_student_counts
from rollbook.plans.star.facts import derive_star
from rollbook.sources.inputs import read_raw


def count_teachers_by_sector(star: StarSchema) -> DataFrame:
    """Count teachers by period and sector, taking the sector from the institution dimension."""
    totals = aggregate_facts(
        _get_teacher_facts(star),
        ["total_docentes"],
        institucion_id=get_institution_sectors(star),
        tiempo_id=periods(star),
    )
    return totals.select(
        "sector", *PERIOD_COLUMNS, period_label().alias("periodo"), "total_docentes"
    )


def count_teachers_by_level(star: StarSchema) -> DataFrame:
    """Count teachers by period, degree, working time and contract type. Codes that share a label are combined."""
    return aggregate_facts(
        _get_teacher_facts(star),
        ["total_docentes"],
        tiempo_id=attributes(star, DIM_PERIOD, "ano_semestre"),
        nivel_formacion_docente_id=attributes(
            star, DIM_DEGREE, "nivel_formacion_docente"
        ),
        dedicacion_docente_id=attributes(
            star, DIM_DEDICATION, "tiempo_dedicacion", "tipo_contrato"
        ),
    )


def compute_staffing_ratios(star: StarSchema) -> DataFrame:
    """Compute student-to-staff ratios, unioning the three fact tables because a join would fan out their rows."""
    measure_sources = {
        "matriculados": (get_student_counts(star, ENROLLED), "total"),
        "docentes": (star[TEACHER_FACTS.name], TEACHER_FACTS.measure),
        "administrativos": (star[ADMIN_STAFF_FACTS.name], ADMIN_STAFF_FACTS.measure),
    }
    all_facts = union_by_name(
        facts.select("institucion_id", "tiempo_id", col(measure).alias(name))
        for name, (facts, measure) in measure_sources.items()
    )
    institutions = attributes(star, DIM_INSTITUTION, "codigo_ies")
    return aggregate_facts(
        all_facts,
        list(measure_sources),
        institucion_id=institutions,
        tiempo_id=periods(star),
    ).withColumns(
        {
            "students_per_teacher": ratio(col("matriculados"), col("docentes")),
            "students_per_admin": ratio(col("matriculados"), col("administrativos")),
        }
    )


def _get_teacher_facts(star: StarSchema) -> DataFrame:
    return star[TEACHER_FACTS.name].withColumnRenamed(
        TEACHER_FACTS.measure, "total_docentes"
    )


def staff_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of teachers per sector and half-year, from the raw tables."""
    return count_teachers_by_sector(
        derive_star(read_raw(spark, data_dir), TEACHER_FACTS)
    ).orderBy("sector", *PERIOD_COLUMNS)


def staff_by_level_dedication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of teachers per half-year, highest degree, working time and contract type."""
    totals = count_teachers_by_level(
        derive_star(read_raw(spark, data_dir), TEACHER_FACTS)
    )
    return totals.orderBy("ano_semestre", desc("total_docentes"))


def students_per_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each institution's enrolled students per teacher and per administrative employee."""
    return compute_staffing_ratios(derive_star(read_raw(spark, data_dir), *FACTS))
