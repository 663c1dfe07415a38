from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from rollbook.operators.hierarchy import find_roots
from rollbook.operators.joins import BROADCAST_LIMIT_KEY, SideTable
from rollbook.operators.numbering import add_sequential_ids
from rollbook.operators.rows import best_record, top_n_per_group
from rollbook.session import create_local_df, run_concurrently
from tests.support import collect_sorted_tuples


def test_sequential_ids_have_no_gaps_across_partitions(spark, as_if_huge):
    codes_df = spark.range(1000).selectExpr("(id * 7919) % 1000 * 3 - 50 AS code")
    assert collect_sorted_tuples(add_sequential_ids(codes_df, ["code"], after=10)) == [
        (11 + n, 3 * n - 50) for n in range(1000)
    ]
    assert (
        collect_sorted_tuples(add_sequential_ids(codes_df.filter("false"), ["code"]))
        == []
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_huge, how):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    )
    side_df = spark.range(1500).selectExpr("int(id) AS key", "id * 2 AS value")
    joined_df = SideTable.measure(side_df).join_to(
        skewed_df, ["key"], spread_by="id", how=how
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(side_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_huge, configure):
    configure("spark.sql.shuffle.partitions", 16)
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    joined_df = SideTable.measure(spark.range(30_000).toDF("key")).join_to(
        skewed_df, ["key"], spread_by="id"
    )
    max_partition_rows = max(
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    )
    assert max_partition_rows < 5000


def test_broadcast_threshold_uses_in_memory_size_not_disk_size(spark, configure):
    configure(BROADCAST_LIMIT_KEY, 100_000)
    compressible = SideTable.stage(
        spark.range(1000).withColumn("text", lit("x" * 1000))
    )
    assert not compressible.fits_broadcast
    assert not SideTable.measure(compressible.table).fits_broadcast
    assert SideTable.measure(compressible.table.select("id")).fits_broadcast
    assert SideTable.stage(
        compressible.table.filter("id < 0").distinct()
    ).fits_broadcast


def walk_to_root(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    last_parent = parents[path[-1]]
    root = min(path[path.index(last_parent) :]) if last_parent in path else path[-1]
    return node, root, path.index(root)


def test_find_roots_handles_chains_cycles_and_random_edges(spark):
    rng = random.Random(3)
    parents = {
        node: rng.choice([None, node, -1, *rng.sample(range(200), 9)])
        for node in range(200)
    }
    parents |= {node: node + 1 for node in range(1000, 1070)}
    for start, length in ((2000, 2), (2010, 3), (2020, 4), (2030, 16)):
        parents |= {
            start + offset: start + (offset + 1) % length for offset in range(length)
        } | {start - 1: start + 1}
    edges_df = create_local_df(spark, parents.items(), "node long, parent long")
    assert collect_sorted_tuples(find_roots(edges_df)) == sorted(
        walk_to_root(parents, node) for node in parents
    )


def test_best_record_preserves_whole_rows(spark):
    df = create_local_df(
        spark,
        [(1, 2, "b", None), (1, 1, None, "x"), (None, 5, "c", "y")],
        "k int, id int, a string, b string",
    )
    assert collect_sorted_tuples(best_record(df, ["k"], ["id"])) == [
        (None, 5, "c", "y"),
        (1, 1, None, "x"),
    ]


def test_top_n_per_group_applies_limit_before_shuffle(spark, capsys):
    top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS k", "id"), ["k"], ["id"], 3
    ).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.index("Partial")


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
