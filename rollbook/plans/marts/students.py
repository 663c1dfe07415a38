"""Student head counts by sector, location, programme and sex.

All reports sum the facts as stored, including duplicates and negative counts. A fact is excluded
only if it has no matching row in a dimension that the report joins to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    expr,
    percentile_approx,
    when,
)

from rollbook.functions.numbers import percent
from rollbook.functions.periods import PERIOD_COLUMNS, period_label
from rollbook.model.policy import ENROLLED
from rollbook.model.raw import EVENT_KINDS
from rollbook.model.star import (
    DIM_INSTITUTION,
    DIM_PERIOD,
    DIM_GEOGRAPHY,
    DIM_PROGRAMME,
    DIM_SEX,
    STUDENT_FACTS,
    StarSchema,
)
from rollbook.operators.joins import aggregate_facts
from rollbook.operators.rows import top_n_rows
from rollbook.operators.series import with_period_index
from rollbook.outputs.scratch import materialize
from rollbook.plans.marts.dimensions import attributes, periods, get_institution_sectors
from rollbook.sources.inputs import read_warehouse

COUNT_QUANTILES = {"q025": 0.025, "q500": 0.5, "q975": 0.975}

# Accuracy for percentile_approx: the relative rank error within a group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def get_student_counts(star: StarSchema, *event_types: str) -> DataFrame:
    """Return the student facts with their count renamed to ``total``, optionally filtered by event type."""
    facts = star[STUDENT_FACTS.name].withColumnRenamed("cantidad", "total")
    return facts.filter(col("tipo_evento").isin(*event_types)) if event_types else facts


def aggregate_by_event_type(facts: DataFrame) -> DataFrame:
    """Return the fact row count and total head count per event type."""
    return facts.groupBy("tipo_evento").agg(
        count("*").alias("fact_rows"), F.sum("cantidad").alias("total")
    )


def sector_totals(star: StarSchema, *event_types: str) -> DataFrame:
    """Sum head counts by event type, sector and period."""
    facts = get_student_counts(star, *event_types)
    return aggregate_facts(
        facts,
        ["total"],
        ["tipo_evento"],
        institucion_id=get_institution_sectors(star),
        tiempo_id=periods(star),
    )


def build_sector_series(star: StarSchema, *event_types: str) -> DataFrame:
    """Build a time series per event type and sector. ``t`` indexes the periods in which the event type has facts."""
    period_index = dense_rank().over(
        Window.partitionBy("tipo_evento").orderBy(*PERIOD_COLUMNS)
    )
    return sector_totals(star, *event_types).select(
        "tipo_evento",
        "sector",
        *PERIOD_COLUMNS,
        period_label().alias("periodo"),
        period_index.alias("t"),
        "total",
    )


def build_panel_totals(
    star: StarSchema,
    *event_types: str,
    institution_columns: tuple[str, ...] = (),
    place: str = "nombre_departamento",
) -> DataFrame:
    """Sum head counts by event type, institution, period and the ``place`` column (the department by default)."""
    return aggregate_facts(
        get_student_counts(star, *event_types),
        ["total"],
        ["tipo_evento"],
        institucion_id=get_institution_sectors(
            star, "codigo_ies", *institution_columns
        ),
        geografia_ies_id=attributes(star, DIM_GEOGRAPHY, place),
        tiempo_id=periods(star),
    )


def aggregate_by_institution(star: StarSchema, event_type: str = ENROLLED) -> DataFrame:
    """Sum head counts by institution and period, including the institution's sector."""
    institutions = get_institution_sectors(star, "codigo_ies")
    return aggregate_facts(
        get_student_counts(star, event_type),
        ["total"],
        institucion_id=institutions,
        tiempo_id=periods(star),
    )


def aggregate_by_programme(star: StarSchema, event_type: str = ENROLLED) -> DataFrame:
    """Sum head counts by programme and period."""
    programmes = attributes(star, DIM_PROGRAMME, "codigo_snies_programa")
    return aggregate_facts(
        get_student_counts(star, event_type),
        ["total"],
        programa_id=programmes,
        tiempo_id=periods(star),
    )


def aggregate_by_department(star: StarSchema, event_type: str = ENROLLED) -> DataFrame:
    """Sum head counts by sector, period and the institution's department."""
    return aggregate_facts(
        get_student_counts(star, event_type),
        ["total"],
        geografia_ies_id=attributes(
            star, DIM_GEOGRAPHY, "codigo_departamento", "nombre_departamento"
        ),
        institucion_id=get_institution_sectors(star),
        tiempo_id=periods(star),
    )


def aggregate_by_field_of_study(star: StarSchema, event_type: str) -> DataFrame:
    """Sum head counts by year, field of study and the department where the programme is offered."""
    return aggregate_facts(
        get_student_counts(star, event_type),
        ["total"],
        geografia_programa_id=attributes(star, DIM_GEOGRAPHY, "nombre_departamento"),
        programa_id=attributes(star, DIM_PROGRAMME, "area_conocimiento"),
        tiempo_id=attributes(star, DIM_PERIOD, "ano"),
    )


def aggregate_by_teaching_mode(
    star: StarSchema, event_type: str = ENROLLED
) -> DataFrame:
    """Sum head counts by teaching mode, year and sex."""
    return aggregate_facts(
        get_student_counts(star, event_type),
        ["total"],
        programa_id=attributes(star, DIM_PROGRAMME, "metodologia"),
        tiempo_id=attributes(star, DIM_PERIOD, "ano"),
        sexo_id=attributes(star, DIM_SEX, "sexo"),
    )


def compute_count_quantiles(star: StarSchema) -> DataFrame:
    """Compute the exact min and max and approximate ``COUNT_QUANTILES`` of head counts per event type and period."""
    approx_quantiles = percentile_approx(
        "total", list(COUNT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_student_counts(star)
        .join(periods(star).withColumnRenamed("id", "tiempo_id"), "tiempo_id")
        .groupBy("tipo_evento", *PERIOD_COLUMNS)
        .agg(
            count("*").alias("fact_rows"),
            F.min("total").alias("min_value"),
            F.max("total").alias("max_value"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(COUNT_QUANTILES)
            ),
        )
    )


def get_top_institutions(
    star: StarSchema, event_type: str = ENROLLED, limit: int = 5
) -> DataFrame:
    """Return the institution names with the highest totals. Institutions that share a name are combined."""
    institution_names = attributes(star, DIM_INSTITUTION, "nombre_ies")
    totals = aggregate_facts(
        get_student_counts(star, event_type),
        ["total"],
        institucion_id=institution_names,
    )
    return top_n_rows(totals, [desc("total"), "nombre_ies"], limit)


def compute_funnel_rates(totals: DataFrame) -> DataFrame:
    """Pivot ``sector_totals`` to one column per event type and add the conversion rates between stages."""
    stage_totals = (
        F.sum(when(col("tipo_evento") == event_type, col("total"))).alias(event_type)
        for event_type in EVENT_KINDS.values()
    )
    rates = {
        "tasa_admision": percent(col("admitidos"), col("inscritos")),
        "tasa_matriculacion": percent(col("matriculados"), col("admitidos")),
    }
    return (
        totals.groupBy("sector", *PERIOD_COLUMNS).agg(*stage_totals).withColumns(rates)
    )


def rank_by_admission_rate(star: StarSchema, limit: int = 20) -> DataFrame:
    """Rank programme half-years by admission rate, using decimal arithmetic so that halves round exactly."""
    event_types = ("inscritos", "admitidos")
    pivot_columns = {
        event_type: expr(f"if(tipo_evento = '{event_type}', total, 0)")
        for event_type in event_types
    }
    facts = get_student_counts(star, *event_types).withColumns(pivot_columns)
    programmes = star[DIM_PROGRAMME.name].withColumn("programme", col("id"))
    totals = aggregate_facts(
        facts,
        event_types,
        programa_id=programmes.select("id", "programme", "codigo_snies_programa"),
        tiempo_id=attributes(star, DIM_PERIOD, *PERIOD_COLUMNS, "ano_semestre"),
    )
    rate = expr(
        "round(CAST(100 * admitidos AS decimal(19,0)) / CAST(inscritos AS decimal(19,0)), 2)"
    )
    rates = totals.filter("inscritos > 0").withColumn(
        "tasa_admision_pct", rate.cast("double")
    )
    top_rates = top_n_rows(
        rates,
        [desc("tasa_admision_pct"), "codigo_snies_programa", *PERIOD_COLUMNS],
        limit,
    )
    # Programme names can be very long, so join them to the top rows only.
    with_names = top_rates.join(
        programmes.select("programme", "nombre_programa"), "programme"
    )
    return with_names.select(
        "ranking",
        "codigo_snies_programa",
        "nombre_programa",
        "ano_semestre",
        *event_types,
        "tasa_admision_pct",
    ).orderBy("ranking")


def event_kind_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the student facts per event type."""
    return aggregate_by_event_type(read_warehouse(spark, data_dir)[STUDENT_FACTS.name])


def top_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five institution names with the most enrolled students over all periods."""
    return get_top_institutions(read_warehouse(spark, data_dir))


def enrolment_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head count per event type, sector and half-year, with a sequential period index."""
    return build_sector_series(read_warehouse(spark, data_dir)).orderBy(
        "tipo_evento", "sector", "t"
    )


def institution_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel of enrolled students per institution, department and half-year."""
    totals = build_panel_totals(
        read_warehouse(spark, data_dir),
        ENROLLED,
        institution_columns=("nombre_ies", "caracter_ies"),
    )
    panel_columns = [
        "codigo_ies",
        "nombre_ies",
        "sector",
        "caracter_ies",
        "nombre_departamento",
        *PERIOD_COLUMNS,
    ]
    return with_period_index(materialize(totals)).select(
        *panel_columns, period_label().alias("periodo"), "t", "total"
    )


def enrolment_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of enrolled students per department, sector and half-year."""
    keys = ["codigo_departamento", "nombre_departamento", "sector", *PERIOD_COLUMNS]
    totals = aggregate_by_department(read_warehouse(spark, data_dir))
    return totals.select(*keys, period_label().alias("periodo"), "total").orderBy(*keys)


def student_funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the five student counts into columns per sector and half-year, with admission and enrolment rates."""
    return compute_funnel_rates(sector_totals(read_warehouse(spark, data_dir))).orderBy(
        "sector", *PERIOD_COLUMNS
    )


def top_admission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twenty programme half-years with the highest admission rate."""
    return rank_by_admission_rate(read_warehouse(spark, data_dir))


def graduates_by_department_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of graduates per year, field of study and the department where the programme is offered."""
    totals = aggregate_by_field_of_study(
        read_warehouse(spark, data_dir), "graduados"
    ).withColumnRenamed("total", "graduados")
    return totals.orderBy(desc("ano"), desc("graduados"))


def gender_gap_by_methodology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of enrolled students per teaching mode, year and sex."""
    return aggregate_by_teaching_mode(read_warehouse(spark, data_dir)).orderBy(
        "metodologia", "ano", "sexo"
    )


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the central 95% range of head counts per event type and half-year."""
    return compute_count_quantiles(read_warehouse(spark, data_dir))
