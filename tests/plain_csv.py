"""Reference CSV parser built on the standard library, used to cross-check rollbook's readers."""

from __future__ import annotations

import csv
import hashlib
import io
import re
import unicodedata
from collections.abc import Iterator

import pyarrow.parquet as pq


def read_csv(content: bytes) -> tuple[str, list[list[str | None]]]:
    """Return the detected encoding and all records, with empty fields as None."""
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding = "cp1252" if re.search(rb"[\x80-\x9f]", content) else "latin-1"
        text = content.decode(encoding)
    return encoding, [
        [field or None for field in row]
        for row in csv.reader(io.StringIO(text, newline=""))
        if row
    ]


def iter_valid_deliveries(data_dir: str) -> Iterator[dict]:
    """Yield CSV files with a valid checksum in ``file_id`` order, deduplicated by category, name and hash."""
    seen = set()
    for file in (
        pq.read_table(f"{data_dir}/source_files.parquet").sort_by("file_id").to_pylist()
    ):
        content = file["content"]
        dedup_key = (file["category"], file["file_name"], file["file_hash"])
        checksum_matches = (
            content is not None
            and hashlib.md5(content).hexdigest() == file["file_hash"]
        )
        if (
            checksum_matches
            and file["file_name"].endswith(".csv")
            and dedup_key not in seen
        ):
            seen.add(dedup_key)
            yield file


def parse_delivered_csv(data_dir: str) -> Iterator[tuple[dict, int, str, dict]]:
    """Yield (file, row number, encoding, fields) per well-formed record; ``file["names"]`` holds the column names."""
    for file in iter_valid_deliveries(data_dir):
        encoding, (header, *rows) = read_csv(file["content"])
        normalized = (
            re.sub(r"[\s.-]+", "_", unicodedata.normalize("NFD", cell.strip().lower()))
            for cell in header
        )
        columns = file["names"] = [
            re.sub("[^a-z0-9_]", "", name) for name in normalized
        ]
        for row_number, row in enumerate(rows, start=1):
            if len(row) == len(columns):
                yield file, row_number, encoding, {
                    name: value
                    for name, value in zip(columns, row, strict=True)
                    if value
                }
