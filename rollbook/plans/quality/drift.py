"""Schema drift per category: columns that are added, dropped or become sparse over time.

The null check evaluates a category as a whole. It fails a column that existed in only one year but was complete
there, and passes one that is missing from the latest batch. A timeline distinguishes the two cases and shows
where a column alias is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, struct, when

from rollbook.functions.periods import extract_year_suffix
from rollbook.operators.columns import is_sparse
from rollbook.outputs.scratch import materialize, staging_scope
from rollbook.outputs.workspace import Workspace
from rollbook.plans.cleaning.categories import ROW_COUNT_KEY
from rollbook.plans.quality.cells import usage_by_step
from rollbook.plans.quality.checks import MAX_NULL_PCT
from rollbook.sources.inputs import read_raw

NO_DRIFT_STATUSES = ("initial", "steady")


def build_column_timeline(
    usage: DataFrame, max_null_pct: float = MAX_NULL_PCT
) -> DataFrame:
    """Return each column's null statistics and ``change`` status per category and step.

    ``usage`` is the materialized output of ``cells.usage_by_step``. Each step is compared with the previous step
    in which its category has rows. Columns in the first step are *initial*. After that, a column is *added* when
    it first has a non-null value, *dropped* in the first step without one, and *returned* when it has one again.
    It is *thinned* if its null percentage rose above ``max_null_pct``, *recovered* if it fell back, and otherwise
    *steady*. A dropped column produces no further rows while it remains absent.
    """
    category_window = Window.partitionBy("category").orderBy("step")
    steps = usage.filter(col("column_name") == ROW_COUNT_KEY).select(
        "category",
        "step",
        col("users").alias("row_count"),
        lag("step").over(category_window).alias("step_before"),
        lead(struct("step", "users")).over(category_window).alias("following"),
    )
    column_window = Window.partitionBy("category", "column_name").orderBy("step")
    null_count = col("row_count") - col("users")
    sparse = is_sparse(null_count, col("row_count"), max_null_pct)
    last_seen = lag("step").over(column_window)
    was_sparse = lag(sparse).over(column_window)
    change = (
        when(col("step_before").isNull(), "initial")
        .when(last_seen.isNull(), "added")
        .when(last_seen < col("step_before"), "returned")
        .when(sparse & ~was_sparse, "thinned")
        .when(was_sparse & ~sparse, "recovered")
        .otherwise("steady")
    )
    present = (
        usage.filter(col("column_name") != ROW_COUNT_KEY)
        .join(steps, ["category", "step"])
        .withColumns(
            {
                "null_count": null_count,
                "change": change,
                "next_seen": lead("step").over(column_window),
            }
        )
    )
    dropped = present.filter(
        ~col("next_seen").eqNullSafe(col("following.step"))
    ).selectExpr(
        "category",
        "following.step",
        "column_name",
        "following.users",
        "following.users",
        "'dropped'",
    )
    output_columns = ["category", "step", "column_name", "row_count", "null_count"]
    null_pct = (100 * col("null_count") / col("row_count")).alias("null_pct")
    return (
        present.select(*output_columns, "change")
        .union(dropped)
        .select(*output_columns, null_pct, "change")
    )


def report_drift(usage: DataFrame, step_name: str, workspace: Workspace) -> DataFrame:
    """Return the full column timeline and write the rows with drift to the ``schema_drift_by_<step_name>`` report."""
    timeline = build_column_timeline(usage).withColumnRenamed("step", step_name)
    workspace.write_json(
        f"schema_drift_by_{step_name}",
        timeline.filter(~col("change").isin(*NO_DRIFT_STATUSES)),
    )
    return timeline


def schema_drift_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track schema drift across the yearly raw tables, using the load year for tables without a year suffix."""
    year = coalesce(extract_year_suffix(col("tabla")), F.year("loaded_at")).cast("int")
    with staging_scope(spark) as keep:
        usage = materialize(usage_by_step(read_raw(spark, data_dir), year))
        return keep(report_drift(usage, "year", Workspace(spark, out)))
