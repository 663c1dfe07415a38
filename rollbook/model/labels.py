"""Canonical labels for the small dimensions, keyed by normalized text."""

from __future__ import annotations

UNKNOWN = "Sin informacion"


def _build_label_map(*canonical_labels: str, **synonyms: str) -> dict[str, str]:
    return {label.lower(): label for label in canonical_labels} | synonyms


SEX_LABELS = _build_label_map(
    "Masculino",
    "Femenino",
    "No binario",
    "Trans",
    "No informa",
    UNKNOWN,
    hombre="Masculino",
    mujer="Femenino",
)

DEGREE_LABELS = _build_label_map(
    "Posdoctorado",
    "Doctorado",
    "Maestria",
    "Especializacion Universitaria",
    "Especializacion Tecnico Profesional",
    "Especializacion Tecnologica",
    "Especializacion Medico Quirurgica",
    "Universitaria",
    "Tecnologica",
    "Formacion Tecnica Profesional",
    "Docente sin titulo",
    universitario="Universitaria",
    tecnologico="Tecnologica",
)

WORKING_TIME_LABELS = _build_label_map(
    "Tiempo Completo o Exclusiva", "Medio Tiempo", "Catedra", UNKNOWN
)

CONTRACT_LABELS = _build_label_map(
    "Termino Indefinido",
    "Termino Fijo",
    "Horas (profesores de catedra)",
    "Ocasional",
    "Ad honorem",
    UNKNOWN,
)
