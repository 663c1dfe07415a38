"""Tables, categories, measures and column names of the raw layer."""

from __future__ import annotations

from collections.abc import Iterable
from enum import IntEnum


class Source(IntEnum):
    """The three raw tables. The lower value takes precedence when records tie."""

    STUDENTS = 0
    TEACHERS = 1
    OFFICE_STAFF = 2

    @property
    def table(self) -> str:
        return ("raw_estudiantes", "raw_docentes", "raw_administrativos")[self]


# Measure columns of each category, in priority order; column names differ in some years.
STUDENT_MEASURES = {
    "inscritos": ("inscritos", "inscripciones_2018"),
    "admitidos": ("admitidos", "admisiones_2018"),
    "matriculados": ("matriculados", "matriculados_2018"),
    "matriculados_primer_curso": (
        "matriculados_primer_curso",
        "primer_curso",
        "primer_curso_2018",
        "primer_curso_2019",
    ),
    "graduados": ("graduados",),
}
MEASURES = {
    **STUDENT_MEASURES,
    "docentes": ("no_de_docentes", "docentes"),
    "administrativos": ("total",),
}
MEASURE_COLUMNS = tuple(column for columns in MEASURES.values() for column in columns)
ADMIN_STAFF_GRADES = ("auxiliar", "tecnico", "profesional", "directivo")

# The raw table for each of the seven categories.
CATEGORY_SOURCES = {
    **dict.fromkeys(STUDENT_MEASURES, Source.STUDENTS),
    "docentes": Source.TEACHERS,
    "administrativos": Source.OFFICE_STAFF,
}

# Categories that are expected to have similar schemas.
CATEGORY_GROUPS = {
    "students": tuple(STUDENT_MEASURES),
    "staff": ("docentes", "administrativos"),
}

# The event type that each student category counts.
EVENT_KINDS = {category: category for category in STUDENT_MEASURES} | {
    "matriculados_primer_curso": "primer_curso"
}

# Alternative column names used in some years. The alias is the fallback when the primary column is null.
COLUMN_ALIASES = {
    "id_caracter": "id_caracter_ies",
    "codigo_del_municipio_ies": "codigo_del_municipio",
    "codigo_del_municipio_programa": "cdigo_del_municipio_programa",
    "sexo": "sexo_del_docente",
    "tipo_de_contrato_del_docente": "tipo_de_contrato",
}

UNIFIED_SUFFIX = "_unified"

# Map column for source fields that were not promoted to columns, mostly from files without a valid header.
OVERFLOW_COLUMN = "other_cells"

# Lineage columns plus the overflow map. All other columns are data columns.
METADATA_COLUMNS = (
    *("id", "tabla", "loaded_at", "source", "category", "copies"),
    *("file_id", "file_name", "file_hash", "row_idx", OVERFLOW_COLUMN),
)

# Appended to source column names that collide with a metadata column. Never occurs in a normalized name.
COLLISION_SUFFIX = "#"


def get_data_columns(columns: Iterable[str]) -> list[str]:
    return [column for column in columns if column not in METADATA_COLUMNS]


def escape_column_name(source_name: str) -> str:
    """Return the stored name of a source column, adding a suffix if it collides with a metadata column."""
    return (
        source_name + COLLISION_SUFFIX
        if source_name in METADATA_COLUMNS
        else source_name
    )


def unescape_column_name(stored: str) -> str:
    return stored.removesuffix(COLLISION_SUFFIX)


def get_column_and_alias(column: str) -> tuple[str, ...]:
    """Return the raw column name, followed by its alias if it has one."""
    return (column, COLUMN_ALIASES[column]) if column in COLUMN_ALIASES else (column,)
