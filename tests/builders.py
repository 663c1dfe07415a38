"""Builders for small synthetic test inputs."""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rollbook.session import create_local_df
from tests.support import get_data_dir

INPUT_TABLES = (
    "source_files",
    "workbook_files",
    "sheet_rows",
    "import_log",
    "raw_estudiantes",
    "raw_docentes",
    "raw_administrativos",
    "wh_estudiantes",
    "wh_institucion",
    "wh_programa",
    "wh_geografia",
    "wh_tiempo",
    "wh_sexo",
)

_TIMESTAMPS = dict.fromkeys(
    ("loaded_at", "arrived_at", "created_at", "updated_at"),
    datetime(2024, 1, 2, 3, 4, 5, 6),
)

_INSTITUTION = {
    "codigo_de_la_institucion": "10",
    "institucion_de_educacion_superior_ies": "Universidad Uno",
    "sector_ies": "OFICIAL",
    "codigo_del_departamento_ies": "5",
    "departamento_de_domicilio_de_la_ies": "Norte",
    "codigo_del_municipio_ies": "501",
    "municipio_de_domicilio_de_la_ies": "Río Alto",
    "ano": "2020",
    "semestre": "1",
}


def make_student(**overrides: str | None) -> dict:
    """Build the data columns of a student row that passes fact load validation."""
    programme = {"codigo_snies_del_programa": "70", "programa_academico": "Cerámica"}
    return (
        _INSTITUTION
        | programme
        | {"id_sexo": "1", "sexo": "HOMBRE", "matriculados": "12"}
        | overrides
    )


def make_office_staff(**overrides: str | None) -> dict:
    """Build an administrative staff row that passes fact load validation."""
    return _INSTITUTION | {"tabla": "administrativos", "total": "9"} | overrides


def make_raw_student(**overrides: object) -> dict:
    return {"tabla": "matriculados"} | make_student() | overrides


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables, leaving unspecified ones empty. Rows get a default one-based ``id`` and timestamps."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        schema = pq.read_schema(f"{get_data_dir('sf0.001')}/{name}.parquet")
        rows = [
            _TIMESTAMPS | {"id": row_id} | dict(row)
            for row_id, row in enumerate(tables.get(name, ()), start=1)
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_sheet_rows(
    file_id: int, rows: Sequence[Sequence | None], sheet_idx: int = 0
) -> list[dict]:
    sheet_fields = {
        "file_id": file_id,
        "sheet_idx": sheet_idx,
        "sheet_name": f"Hoja {sheet_idx}",
    }
    return [
        sheet_fields | {"row_idx": row_idx, "cells": cells}
        for row_idx, cells in enumerate(rows)
    ]


def delivery(
    file_id: int, name: str, category: str = "matriculados", **overrides: object
) -> dict:
    return {
        "file_id": file_id,
        "category": category,
        "file_name": name,
        "file_hash": "00",
    } | overrides


def make_csv_delivery(
    file_id: int, name: str, content: bytes | None, **overrides: object
) -> dict:
    digest = hashlib.md5(content or b"").hexdigest()
    return (
        delivery(file_id, name, "plan", content=content, file_hash=digest) | overrides
    )


def make_series_df(
    spark: SparkSession, series: Mapping[tuple[str, str | None], Sequence[int | None]]
) -> DataFrame:
    """Build time series by event type and sector from 2018-S1. The tenth total is 2022-S2; None skips a period."""
    rows = [
        (event_type, sector, 2018 + index // 2, index % 2 + 1, index + 1, total)
        for (event_type, sector), totals in series.items()
        for index, total in enumerate(totals)
        if total is not None
    ]
    return create_local_df(
        spark,
        rows,
        "tipo_evento string, sector string, ano long, semestre long, t int, total long",
    )


def make_workbook_bytes(
    sheets: Mapping[str, str],
    shared_strings: Sequence[str] | None = (),
    styles: str = "",
    settings: str = "",
) -> bytes:
    """Build a minimal XLSX workbook from XML fragments for its sheet rows, shared strings, styles and settings."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    relationships = {
        f"r{index}": ("worksheet", f"worksheets/sheet{index}.xml")
        for index in range(len(sheets))
    }
    relationships["strings"] = ("sharedStrings", "/xl/sharedStrings.xml")
    relationships["styles"] = ("styles", "styles.xml")
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{index}"/>' for index, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{rels_namespace}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        workbook_xml = f"{settings}<sheets>{sheets_xml}</sheets>"
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{rels_namespace}">{workbook_xml}</workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        if shared_strings is not None:
            strings_xml = "".join(f"<si>{text}</si>" for text in shared_strings)
            archive.writestr(
                "xl/sharedStrings.xml", f"<sst {main_xmlns}>{strings_xml}</sst>"
            )
        if styles:
            archive.writestr(
                "xl/styles.xml", f"<styleSheet {main_xmlns}>{styles}</styleSheet>"
            )
        for index, rows_xml in enumerate(sheets.values()):
            archive.writestr(
                f"xl/worksheets/sheet{index}.xml",
                f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
    return buffer.getvalue()


def make_text_rows_xml(rows: Iterable[Iterable[str]]) -> str:
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'
    return "".join(
        f"<row>{''.join(cell_template.format(escape(text)) for text in row)}</row>"
        for row in rows
    )
