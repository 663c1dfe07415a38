from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from rollbook.outputs.files import FileSystem
from rollbook.outputs.scratch import (
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
    staging_scope,
)
from rollbook.outputs.store import Layer, Table
from rollbook.session import create_local_df, run_concurrently
from tests.support import collect_dicts, collect_sorted_tuples


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


def test_append_evolves_schema_and_replace_overwrites_it(spark, table):
    assert not table.exists()
    table.append(spark.range(1))
    table.append(spark.range(1, 2).withColumn("note", lit("new")))
    assert collect_sorted_tuples(table.read()) == [(0, None), (1, "new")]
    with pytest.raises(TypeError, match="note"):
        table.append(spark.range(1).withColumn("note", lit(1)))

    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_sorted_tuples(table.read()) == [(10,), (11,)]


def test_direct_parquet_read_returns_current_version_and_old_version_is_archived(
    spark, table, tmp_path
):
    Table(spark, table.path).replace(spark.range(1))
    for num_rows in (2, 3, 4):
        table.replace(spark.range(num_rows))
    assert collect_sorted_tuples(spark.read.parquet(table.path)) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    (archived_dir,) = (tmp_path / "_retired" / "table").iterdir()
    assert collect_sorted_tuples(spark.read.parquet(str(archived_dir))) == [(0,)]
    assert not any((tmp_path / "_writes" / "table").iterdir())


def test_failed_write_leaves_table_unchanged_and_removes_staging_files(
    spark, table, tmp_path
):
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(5)
            .coalesce(1)
            .selectExpr("if(id = 4, raise_error('made-up failure'), id) AS id")
        )
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    assert not any((tmp_path / "_writes" / "table").iterdir())


def test_uncommitted_files_from_killed_writer_are_ignored(spark, table, tmp_path):
    table.append(spark.range(1))
    spark.range(50, 60).write.parquet(
        str(tmp_path / "_writes" / "table" / "killed" / "draft")
    )
    table.append(spark.range(1, 2))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


@pytest.mark.parametrize(
    ("write", "after"),
    [
        ("replace", [4, 5]),
        ("replace_partitions", [3, 4, 5]),
        ("append", [1, 2, 3, 4, 5]),
    ],
)
def test_write_is_atomic_when_interrupted_between_moves(
    spark, tmp_path, monkeypatch, write, after
):
    old_df = create_local_df(
        spark, [(1, "a"), (2, "b"), (3, None)], "id int, kind string"
    ).coalesce(1)
    new_df = create_local_df(
        spark, [(4, "a"), (5, "b")], "id int, kind string"
    ).coalesce(1)
    for num_moves in range(3):
        layer, move_fns = Layer(spark, str(tmp_path / str(num_moves))), iter(
            [FileSystem.move] * num_moves + [lambda *_: 1 / 0]
        )
        layer.table("t").replace(old_df, ["kind"])
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(
                FileSystem,
                "move",
                lambda *args, move_fns=move_fns: next(move_fns)(*args),
            )
            getattr(layer.table("t"), write)(new_df, ["kind"])
        assert [row[0] for row in collect_sorted_tuples(layer.read()["t"])] == (
            after if num_moves else [1, 2, 3]
        )


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_text_formats_round_trip_losslessly(spark, tmp_path, file_format):
    timestamp = datetime(2024, 2, 29, 23, 59, 59, 123456)
    rows = [
        (2**63 - 1 - i, text, timestamp)
        for i, text in enumerate([None, "", " ñ\t", 'a,"b"\nc', "\\"])
    ]
    table = Table(spark, str(tmp_path), file_format)
    table.replace(
        create_local_df(spark, rows, "id long, text string, at timestamp_ntz").coalesce(
            1
        )
    )
    assert collect_sorted_tuples(table.read()) == sorted(rows)


def test_unsafe_table_names_cannot_escape_layer_directory(spark, tmp_path):
    names = ["", "..", "../up", "a b%", "año*", "_retired"]
    layer = Layer(spark, str(tmp_path / "layer"))
    for i, name in enumerate(names):
        layer.table(name).replace(spark.range(i, i + 1).coalesce(1))
    assert [path.name for path in tmp_path.iterdir()] == ["layer"]
    assert [collect_sorted_tuples(layer.read()[name]) for name in names] == [
        [(i,)] for i in range(len(names))
    ]
    layer.retire_all(but=[".."])
    assert layer.names() == [".."]


def test_write_json_rounds_top_level_and_nested_fields(spark, workspace):
    workspace.write_json(
        "r",
        spark.sql(
            "SELECT 0.125D AS x, array(named_struct('y', 1 / 3, 'n', 7)) AS deep"
        ),
        digits=2,
    )
    assert collect_dicts(workspace.reports().table("r").read()) == [
        {"x": 0.12, "deep": [{"y": 0.33, "n": 7}]}
    ]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_staging_scope_removes_only_temporary_data(spark):
    unscoped_df = materialize(spark.range(3))
    with staging_scope(spark) as retain:
        (staged_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        temp_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        retained_df = retain(staged_df)
        assert temp_file.exists()
    assert not temp_file.exists()
    assert unscoped_df.count() == retained_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
