"""Tests for deduplicating wide tables without shuffling unique rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from rollbook.operators.joins import BROADCAST_LIMIT_KEY
from rollbook.outputs.scratch import staging_scope
from rollbook.plans.cleaning import unify
from tests.support import collect_sorted_tuples


def test_compares_only_duplicate_candidates(spark, workspace, rows_given_to):
    compared_counts = rows_given_to(unify, "_collapse_copies")
    df = spark.range(1003).selectExpr(
        "id", "0 AS source", "'c' AS tabla", "'c' AS category", "string(id % 1000) AS x"
    )
    assert collect_sorted_tuples(unify.write_unified(df, workspace)) == [
        ("c", 1003, 0, 3, 1000, [])
    ]
    stored = unify.read_unified(workspace).select("id", "copies", "x")
    assert collect_sorted_tuples(stored) == [
        (row_id, 2 if row_id < 3 else 1, str(row_id)) for row_id in range(1000)
    ]
    assert 6 <= sum(compared_counts) < 20


@pytest.mark.parametrize("limit", [2**26, -1], ids=["bloom_filter", "smallest_filter"])
def test_hash_collisions_do_not_merge_distinct_rows(spark, configure, limit):
    configure(BROADCAST_LIMIT_KEY, limit)
    df = spark.range(5).selectExpr(
        "id", "0 AS source", "'' AS category", "nullif(string(id % 3), '0') AS x"
    )
    deduplicated = unify.stage_deduplicated(
        df.withColumn("__hash", lit(7)), ["x"], "__hash"
    )
    result = deduplicated.select("id", "copies", "category", "x")
    assert collect_sorted_tuples(result) == [
        (0, 2, "", None),
        (1, 2, "", "1"),
        (2, 1, "", "2"),
    ]


def test_staging_scope_sets_huge_method_limit_unless_already_configured(
    spark, configure
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    with staging_scope(spark):
        assert spark.conf.get(conf_key) == "8000"
    assert spark.conf.get(conf_key, None) is None
    configure(conf_key, 9000)
    with staging_scope(spark):
        assert spark.conf.get(conf_key) == "9000"
    assert spark.conf.get(conf_key) == "9000"
