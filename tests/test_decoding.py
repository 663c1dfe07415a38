"""Tests for decoding binary workbooks into text cells. The workbooks are synthetic; some are deliberately corrupted."""

from __future__ import annotations

import hashlib

import pyarrow.parquet as pq
import pytest

from rollbook.plans.ingest import decoding
from tests.builders import make_text_rows_xml, make_workbook_bytes
from tests.support import collect_sorted_tuples

STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm"/><numFmt numFmtId="165" formatCode="0;[Red]0"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def test_decodes_folder_and_reports_corrupt_workbooks(tmp_path, workspace):
    cells = (
        '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="C3"><v>7.5</v></c><c r="D3" t="b"><v>1</v></c></row>'
        '<row><c r="AA4" t="s"><v>0</v></c></row>'
    )
    shared_strings = [
        "<t>a_x000D_b</t>",
        "<r><t>Có</t></r><r><t>digo</t></r><rPh><t>ignored</t></rPh>",
    ]
    valid_workbook = make_workbook_bytes(
        {"Portada": "", "Datos": cells}, shared_strings
    )
    corrupt_workbooks = {
        "cut.xlsx": valid_workbook[:200],
        "late.xlsx": make_workbook_bytes(
            {"a": make_text_rows_xml([["x"]]), "b": "<row>"}
        ),
    }
    folder = tmp_path / "in" / "docentes"
    folder.mkdir(parents=True)
    for name, content in {
        "sound one.xlsx": valid_workbook,
        "notes.csv": b"a",
        **corrupt_workbooks,
    }.items():
        (folder / name).write_bytes(content)

    assert collect_sorted_tuples(
        decoding.decode_folder(str(folder.parent), workspace).drop("file_id")
    ) == [
        *[(False, None, None, None, None)] * 2,
        (True, 1, "Datos", 2, ["Código", None, "7.5", "True"]),
        (True, 1, "Datos", 3, [None] * 26 + ["a\rb"]),
    ]
    report = workspace.reports().table(decoding.UNREADABLE_WORKBOOKS).read()
    assert collect_sorted_tuples(
        report.selectExpr("file_name", "file_hash", "substring_index(reason, ':', 1)")
    ) == [
        (
            "cut.xlsx",
            hashlib.md5(corrupt_workbooks["cut.xlsx"]).hexdigest(),
            "BadZipFile",
        ),
        (
            "late.xlsx",
            hashlib.md5(corrupt_workbooks["late.xlsx"]).hexdigest(),
            "ParseError",
        ),
    ]
