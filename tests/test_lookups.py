from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from rollbook.operators.joins import SideTable
from rollbook.operators.lookups import LookupTable, join_lookups
from tests.support import collect_sorted_tuples

ROWS = 30_000


@pytest.fixture
def rows(spark):
    """Build skewed rows: a third share one school and half share one course. Other keys are rare, null or unmatched."""
    school_expr = "if(id % 3 = 0, 7, id % 5003)"
    course_expr = "if(id % 2 = 0, 1, nullif(id % 4001, 5))"
    return spark.range(0, ROWS, numPartitions=2).selectExpr(
        "id", f"int({school_expr}) AS school", f"{course_expr} AS course"
    )


@pytest.fixture
def lookups(spark):
    return [
        LookupTable(
            SideTable(
                spark.range(5000).selectExpr("id AS school", "-id AS school_id"), False
            ),
            ["school"],
        ),
        LookupTable(
            SideTable(spark.range(3).selectExpr("id", "true AS early"), True), ["id"]
        ),
        LookupTable(
            SideTable(
                spark.range(4000).selectExpr("id AS course", "2 * id AS course_id"),
                False,
            ),
            ["course"],
        ),
    ]


def test_join_lookups_matches_plain_left_joins(rows, lookups, as_if_huge):
    expected_df = rows
    for side_table, join_keys in lookups:
        expected_df = expected_df.join(side_table.table, join_keys, "left")
    assert collect_sorted_tuples(
        join_lookups(rows, lookups).select(*expected_df.columns)
    ) == collect_sorted_tuples(expected_df)
    assert join_lookups(rows.limit(0), lookups).isEmpty()


def test_rows_with_hot_keys_are_not_shuffled(rows, lookups, as_if_huge):
    joined = (
        join_lookups(rows, lookups).withColumn("task", spark_partition_id()).toPandas()
    )
    hot_rows = joined[(joined.school == 7) & (joined.course == 1)]
    assert (
        len(hot_rows) >= ROWS // 6
        and (hot_rows.task == hot_rows.id // (ROWS // 2)).all()
    )
    last_shuffle_rows = joined[joined.task > joined.task.max() - 3]
    assert last_shuffle_rows.course.value_counts().max() < 10


def test_detects_hot_keys_for_all_lookups_in_one_pass(rows, lookups, plans):
    join_lookups(rows, lookups)
    assert sum("frequent_items" in plan for plan in plans) == 1
    plans.clear()
    join_lookups(rows, lookups[1:2])
    assert plans == []
