"""Rollups over the institution hierarchy. A family is a root institution and all its descendant branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from rollbook.model.policy import ENROLLED
from rollbook.model.star import DIM_INSTITUTION, StarSchema
from rollbook.operators.hierarchy import find_roots
from rollbook.operators.joins import SideTable
from rollbook.outputs.scratch import materialize
from rollbook.plans.marts.students import get_student_counts
from rollbook.sources.inputs import read_warehouse


def compute_family_totals(star: StarSchema, event_type: str = ENROLLED) -> DataFrame:
    """Return each institution with its root, its own head count, and its family's size and head count."""
    institutions = star[DIM_INSTITUTION.name]
    edges = (
        institutions.groupBy("codigo_ies")
        .agg(min_by("codigo_ies_padre", "id"))
        .toDF("node", "parent")
    )
    roots = find_roots(edges).toDF("codigo_ies", "root_codigo_ies", "depth")
    own_totals = (
        get_student_counts(star, event_type)
        .groupBy(col("institucion_id").alias("id"))
        .agg(F.sum("total").alias("own_total"))
    )
    members = materialize(
        institutions.join(own_totals, "id", "left")
        .join(roots, "codigo_ies")
        .select(*roots.columns, "own_total")
        .fillna(0)
    )
    family_totals = members.groupBy("root_codigo_ies").agg(
        count("*").alias("family_size"), F.sum("own_total").alias("family_total")
    )
    with_family = SideTable.measure(family_totals).join_to(
        members, ["root_codigo_ies"], spread_by="codigo_ies", how="inner"
    )
    return with_family.select(*members.columns, "family_size", "family_total")


def institution_family_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each institution's root from its parent codes and sum enrolment per family."""
    return compute_family_totals(read_warehouse(spark, data_dir))
