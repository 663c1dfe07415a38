"""Declarative star schema definition that drives the table builders, checks and incremental loads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollbook.model import labels
from rollbook.model.raw import (
    CATEGORY_SOURCES,
    EVENT_KINDS,
    MEASURES,
    ADMIN_STAFF_GRADES,
    Source,
    get_column_and_alias,
)

StarSchema = Mapping[str, DataFrame]
"""Dimension and fact DataFrames, keyed by table name."""


@dataclass(frozen=True, eq=False)
class Attribute:
    """A dimension column and its source column in the raw layer."""

    name: str
    raw: str
    required: bool = False


class CodeAttribute(Attribute):
    """An attribute parsed as an integer."""


@dataclass(frozen=True, eq=False)
class LabelAttribute(Attribute):
    """An attribute read as normalized text and optionally mapped to a canonical label."""

    spellings: Mapping[str, str] | None = None
    default: str | None = None


@dataclass(frozen=True)
class DimensionSource:
    """Raw tables that populate a dimension, with the mapping from attribute name to raw column."""

    sources: tuple[Source, ...]
    columns: Mapping[str, str]


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table, deduplicated on its business ``key`` by keeping the first or most complete record."""

    name: str
    key: tuple[str, ...]
    attributes: tuple[Attribute, ...]
    sources: tuple[Source, ...] = tuple(Source)
    prefer_complete: bool = False
    other_feeds: tuple[DimensionSource, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def codes(self) -> list[CodeAttribute]:
        return [
            attribute
            for attribute in self.attributes
            if isinstance(attribute, CodeAttribute)
        ]

    @property
    def labels(self) -> list[LabelAttribute]:
        return [
            attribute
            for attribute in self.attributes
            if isinstance(attribute, LabelAttribute)
        ]

    @property
    def required(self) -> list[str]:
        """Required attributes. Raw records missing any of them are skipped."""
        return [
            attribute.name
            for attribute in self.attributes
            if attribute.required or attribute.name in self.key
        ]

    @property
    def nullable(self) -> list[str]:
        """Attributes that may be null in the stored table."""
        columns_with_default = {label.name for label in self.labels if label.default}
        return [
            column
            for column in self.columns
            if column not in self.required and column not in columns_with_default
        ]

    @property
    def feeds(self) -> tuple[DimensionSource, ...]:
        return (
            DimensionSource(
                self.sources,
                {attribute.name: attribute.raw for attribute in self.attributes},
            ),
            *self.other_feeds,
        )

    @property
    def raw_columns(self) -> list[str]:
        """All raw columns that the dimension may read."""
        return [
            name
            for feed in self.feeds
            for column in feed.columns.values()
            for name in get_column_and_alias(column)
        ]


@dataclass(frozen=True)
class ForeignKey:
    """A fact column that holds a dimension's surrogate key, looked up by joining on ``codes``.

    ``fault`` is the error label for a failed lookup. If the code is missing, the ``fallback`` key's value is used.
    """

    column: str
    dimension: Dimension
    codes: tuple[CodeAttribute, ...]
    fault: str
    fallback: ForeignKey | None = None

    @property
    def code_columns(self) -> list[str]:
        return [code.name for code in self.codes]


@dataclass(frozen=True)
class Fact:
    """A fact table with one row per valid row in the unified table of ``source``."""

    name: str
    source: Source
    references: tuple[ForeignKey, ...]
    measure: str
    parts: tuple[str, ...] = ()
    kind: tuple[str, ...] = ()

    @property
    def dimensions(self) -> list[Dimension]:
        return list(
            dict.fromkeys(foreign_key.dimension for foreign_key in self.references)
        )

    @property
    def codes(self) -> list[CodeAttribute]:
        return [code for foreign_key in self.references for code in foreign_key.codes]

    @property
    def measure_columns(self) -> dict[str, tuple[str, ...]]:
        """The raw measure columns of each category that feeds the fact table."""
        return {
            category: MEASURES[category]
            for category, source in CATEGORY_SOURCES.items()
            if source == self.source
        }

    @property
    def raw_columns(self) -> list[str]:
        """All raw columns that the fact table may read."""
        code_columns = [
            name for code in self.codes for name in get_column_and_alias(code.raw)
        ]
        return [
            *code_columns,
            *self.parts,
            *(name for columns in self.measure_columns.values() for name in columns),
        ]

    @property
    def grain(self) -> list[str]:
        return [*self.kind, *(foreign_key.column for foreign_key in self.references)]

    @property
    def columns(self) -> list[str]:
        return ["source_id", *self.grain, *self.parts, self.measure]

    @property
    def partition_by(self) -> list[str]:
        """Partition columns. Source data arrives and is restated by event type and period."""
        return [*self.kind, "tiempo_id"]


DIM_INSTITUTION = Dimension(
    "dim_institucion",
    key=("codigo_ies",),
    attributes=(
        CodeAttribute("codigo_ies", "codigo_de_la_institucion"),
        CodeAttribute("codigo_ies_padre", "ies_padre"),
        LabelAttribute(
            "nombre_ies", "institucion_de_educacion_superior_ies", required=True
        ),
        LabelAttribute("principal_o_seccional", "principal_o_seccional"),
        CodeAttribute("id_sector_ies", "id_sector_ies"),
        LabelAttribute("sector_ies", "sector_ies"),
        CodeAttribute("id_caracter", "id_caracter"),
        LabelAttribute("caracter_ies", "caracter_ies"),
    ),
    prefer_complete=True,
)

DIM_GEOGRAPHY = Dimension(
    "dim_geografia",
    key=("codigo_municipio",),
    attributes=(
        CodeAttribute(
            "codigo_departamento", "codigo_del_departamento_ies", required=True
        ),
        LabelAttribute(
            "nombre_departamento", "departamento_de_domicilio_de_la_ies", required=True
        ),
        CodeAttribute("codigo_municipio", "codigo_del_municipio_ies"),
        LabelAttribute(
            "nombre_municipio", "municipio_de_domicilio_de_la_ies", required=True
        ),
    ),
    other_feeds=(
        DimensionSource(
            (Source.STUDENTS,),
            {
                "codigo_departamento": "codigo_del_departamento_programa",
                "nombre_departamento": "departamento_de_oferta_del_programa",
                "codigo_municipio": "codigo_del_municipio_programa",
                "nombre_municipio": "municipio_de_oferta_del_programa",
            },
        ),
    ),
)

DIM_PROGRAMME = Dimension(
    "dim_programa",
    key=("codigo_snies_programa",),
    attributes=(
        CodeAttribute("codigo_snies_programa", "codigo_snies_del_programa"),
        LabelAttribute("nombre_programa", "programa_academico", required=True),
        CodeAttribute("id_nivel_academico", "id_nivel_academico"),
        LabelAttribute("nivel_academico", "nivel_academico"),
        CodeAttribute("id_nivel_formacion", "id_nivel_de_formacion"),
        LabelAttribute("nivel_formacion", "nivel_de_formacion"),
        CodeAttribute("id_metodologia", "id_metodologia"),
        LabelAttribute("metodologia", "metodologia"),
        CodeAttribute("id_area", "id_area"),
        LabelAttribute("area_conocimiento", "area_de_conocimiento"),
        CodeAttribute("id_nucleo", "id_nucleo"),
        LabelAttribute("nucleo_basico", "nucleo_basico_del_conocimiento_nbc"),
    ),
    sources=(Source.STUDENTS,),
    prefer_complete=True,
)

DIM_PERIOD = Dimension(
    "dim_tiempo",
    key=("ano", "semestre"),
    attributes=(CodeAttribute("ano", "ano"), CodeAttribute("semestre", "semestre")),
)

DIM_SEX = Dimension(
    "dim_sexo",
    key=("id_sexo",),
    attributes=(
        CodeAttribute("id_sexo", "id_sexo"),
        LabelAttribute("sexo", "sexo", required=True, spellings=labels.SEX_LABELS),
    ),
    sources=(Source.STUDENTS, Source.TEACHERS),
)

DIM_DEGREE = Dimension(
    "dim_nivel_formacion_docente",
    key=("id_nivel_formacion_docente",),
    attributes=(
        CodeAttribute(
            "id_nivel_formacion_docente", "id_maximo_nivel_de_formacion_del_docente"
        ),
        LabelAttribute(
            "nivel_formacion_docente",
            "maximo_nivel_de_formacion_del_docente",
            required=True,
            spellings=labels.DEGREE_LABELS,
        ),
    ),
    sources=(Source.TEACHERS,),
)

DIM_DEDICATION = Dimension(
    "dim_dedicacion_docente",
    key=("id_tiempo_dedicacion", "id_tipo_contrato"),
    attributes=(
        CodeAttribute("id_tiempo_dedicacion", "id_tiempo_de_dedicacion"),
        LabelAttribute(
            "tiempo_dedicacion",
            "tiempo_de_dedicacion_del_docente",
            spellings=labels.WORKING_TIME_LABELS,
            default=labels.UNKNOWN,
        ),
        CodeAttribute("id_tipo_contrato", "id_tipo_de_contrato"),
        LabelAttribute(
            "tipo_contrato",
            "tipo_de_contrato_del_docente",
            spellings=labels.CONTRACT_LABELS,
            default=labels.UNKNOWN,
        ),
    ),
    sources=(Source.TEACHERS,),
)

DIMENSIONS = (
    DIM_INSTITUTION,
    DIM_GEOGRAPHY,
    DIM_PROGRAMME,
    DIM_PERIOD,
    DIM_SEX,
    DIM_DEGREE,
    DIM_DEDICATION,
)


def _build_foreign_key(
    column: str, dimension: Dimension, error_label: str
) -> ForeignKey:
    key_codes = tuple(code for code in dimension.codes if code.name in dimension.key)
    return ForeignKey(column, dimension, key_codes, error_label)


_INSTITUTION_FK = _build_foreign_key("institucion_id", DIM_INSTITUTION, "institution")
_SEX_FK = _build_foreign_key("sexo_id", DIM_SEX, "sex")
_PERIOD_FK = _build_foreign_key("tiempo_id", DIM_PERIOD, "period")
_INSTITUTION_GEOGRAPHY_FK = ForeignKey(
    "geografia_ies_id",
    DIM_GEOGRAPHY,
    (CodeAttribute("municipio_ies", "codigo_del_municipio_ies"),),
    "institution_place",
)

STUDENT_FACTS = Fact(
    "fact_estudiantes",
    Source.STUDENTS,
    references=(
        _INSTITUTION_FK,
        ForeignKey(
            "programa_id",
            DIM_PROGRAMME,
            (CodeAttribute("codigo_programa", "codigo_snies_del_programa"),),
            "programme",
        ),
        _INSTITUTION_GEOGRAPHY_FK,
        ForeignKey(
            "geografia_programa_id",
            DIM_GEOGRAPHY,
            (CodeAttribute("municipio_programa", "codigo_del_municipio_programa"),),
            "programme_place",
            fallback=_INSTITUTION_GEOGRAPHY_FK,
        ),
        _SEX_FK,
        _PERIOD_FK,
    ),
    measure="cantidad",
    kind=("tipo_evento",),
)

TEACHER_FACTS = Fact(
    "fact_docentes",
    Source.TEACHERS,
    references=(
        _INSTITUTION_FK,
        _INSTITUTION_GEOGRAPHY_FK,
        _SEX_FK,
        _build_foreign_key("nivel_formacion_docente_id", DIM_DEGREE, "degree"),
        _build_foreign_key("dedicacion_docente_id", DIM_DEDICATION, "dedication"),
        _PERIOD_FK,
    ),
    measure="cantidad_docentes",
)

ADMIN_STAFF_FACTS = Fact(
    "fact_administrativos",
    Source.OFFICE_STAFF,
    references=(_INSTITUTION_FK, _INSTITUTION_GEOGRAPHY_FK, _PERIOD_FK),
    measure="total",
    parts=ADMIN_STAFF_GRADES,
)

FACTS = (STUDENT_FACTS, TEACHER_FACTS, ADMIN_STAFF_FACTS)

# All raw columns that the star schema may read.
RAW_COLUMNS = sorted(
    {column for table in (*DIMENSIONS, *FACTS) for column in table.raw_columns}
)

# Accepted values per column, applied to every star schema table that has the column.
ACCEPTED_VALUES = {"semestre": (1, 2), "tipo_evento": tuple(EVENT_KINDS.values())}


def get_referenced_dimensions(facts: Iterable[Fact]) -> list[Dimension]:
    return list(
        dict.fromkeys(dimension for fact in facts for dimension in fact.dimensions)
    )


def get_base_columns(category: str) -> list[str]:
    """Return the columns the star schema reads from a category, used for raw tables that have no files yet."""
    if category not in CATEGORY_SOURCES:
        return list(DIM_PERIOD.key)
    fact = next(fact for fact in FACTS if fact.source == CATEGORY_SOURCES[category])
    feeds = [
        feed
        for dimension in fact.dimensions
        for feed in dimension.feeds
        if fact.source in feed.sources
    ]
    return [
        *(column for feed in feeds for column in feed.columns.values()),
        *fact.parts,
        MEASURES[category][0],
    ]
