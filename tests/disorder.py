"""Fuzzed copies of the smallest dataset. All data quality issues injected here are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import INPUT_TABLES, write_tables

TEXTS = [
    None,
    "",
    " ",
    "\xa0\t",
    "NaN",
    "None",
    "0",
    "-0.4",
    "1",
    "1.5",
    "2",
    "2E0",
    "1É1",
    "1e30",
    "Ñ  x",
    "a\tB",
]
TABLES = [
    "docentes",
    "matriculados_2021",
    "otros-2019",
    "Inscritos",
    "_2020",
    "a/b c",
    "x_unified",
    "x_unified_2020",
]
HEADER_CELLS = [
    None,
    "",
    "AÑO",
    "año",
    "ano_1",
    "Unnamed: 2",
    "IES",
    "Total",
    "Value",
    "Cells",
    "2020",
]
SECTORS = [None, "", " oficial", "OFICIAL", "privada", "Mixta"]


def write_fuzzed_tables(source_dir: str, output_dir: Path, seed: int = 1) -> str:
    """Write randomly corrupted copies of the input tables, keeping required columns non-null and IDs unique."""
    rng = random.Random(seed)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in INPUT_TABLES
    }

    def fuzz_column(table: str, column: str, values: list, probability: float) -> None:
        for row in tables[table]:
            if rng.random() < probability:
                row[column] = rng.choice(values)

    for name in ("raw_estudiantes", "raw_docentes", "raw_administrativos"):
        rows = tables[name]
        for column in list(rows[0])[3:]:
            fuzz_column(name, column, TEXTS, 0.03)
        fuzz_column(name, "tabla", TABLES, 0.1)
        rows += [rows[0] | {"id": -i} for i in range(1, len(rows) // 2)]

    files = tables["source_files"]
    for column in ("category", "file_name", "file_hash"):
        fuzz_column("source_files", column, [files[0][column], "Otro nombre"], 0.25)
    fuzz_column("source_files", "size_bytes", [None, 10**9], 0.2)
    for row in tables["sheet_rows"]:
        cells = row["cells"] or ()
        row["cells"] = [
            rng.choice(HEADER_CELLS) if rng.random() < 0.1 else cell for cell in cells
        ]
    fuzz_column("sheet_rows", "cells", [None, [], [None], [" "]], 0.1)

    institution_codes = [row["codigo_ies"] for row in tables["wh_institucion"]]
    fuzz_column(
        "wh_institucion", "codigo_ies_padre", [None, -1, *institution_codes], 0.8
    )
    fuzz_column("wh_institucion", "sector_ies", SECTORS, 0.3)
    fuzz_column("wh_institucion", "nombre_ies", ["mismo nombre"], 0.3)
    fuzz_column("wh_estudiantes", "tipo_evento", ["Matriculados", "o'tro"], 0.01)
    fuzz_column("wh_estudiantes", "cantidad", [0, -500, 2**31 - 1], 0.02)
    fuzz_column("wh_estudiantes", "institucion_id", [1], 0.33)
    return write_tables(output_dir, **tables)
