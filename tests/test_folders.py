"""Tests for loading files from a folder. All files are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import csv
import io
import os
import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from rollbook import cli
from tests.support import collect_sorted_tuples

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "in [1]" / "plan").mkdir(parents=True)
    return tmp_path / "in [1]"


@pytest.fixture
def opened(monkeypatch) -> list[str]:
    """Record the file names passed to a reader as an explicit path list, which is the only way files are opened."""
    file_names = []
    original_load = DataFrameReader.load

    def spy_load(reader, path=None, *args, **options):
        file_names.extend(
            Path(file_path).name
            for file_path in (path if isinstance(path, list) else ())
        )
        return original_load(reader, path, *args, **options)

    monkeypatch.setattr(DataFrameReader, "load", spy_load)
    return file_names


def write_inbox_files(inbox: Path, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        (inbox / "plan" / name).write_bytes(content)


def corrupt_preserving_metadata(inbox: Path) -> None:
    """Overwrite every file while preserving its size and timestamps."""
    for file in inbox.rglob("*.*"):
        original_stat = file.stat()
        file.write_bytes(
            b"?\n" * (original_stat.st_size // 2) + b"?" * (original_stat.st_size % 2)
        )
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_cli_loads_csv_files(spark, inbox, workspace, capsys):
    write_inbox_files(inbox, {"a.csv": b"x,y\n\xf1,2\n"})
    cli.main(["load-csv", "--files", str(inbox), "--out", workspace.root])
    assert "latin-1" in capsys.readouterr().out
    assert collect_sorted_tuples(
        workspace.datasets.table("plan").read().select("x", "y")
    ) == [("ñ", "2")]
