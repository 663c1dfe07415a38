"""Absorb high-dimensional two-way fixed effects by alternating projections.

``fixed_effects`` solves for the second set of effects on the driver, which works for calendar periods but does
not scale to, say, municipality-by-period effects. Here, all data of that size stays on the executors. Each
iteration (*sweep*) subtracts the unit means and sums the residuals per level. Plain iteration converges slowly
when few units connect two groups of levels, so it is accelerated with conjugate gradients. Only four sums per
column and sweep are collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, lit, struct

from rollbook.operators.joins import SideTable
from rollbook.outputs.scratch import materialize, staging_scope

logger = logging.getLogger(__name__)

TOLERANCE = 1e-7
MAX_ITERATIONS = 1000

# A column that retains less than this fraction of its sum of squares is collinear with the fixed effects.
_COLLINEARITY_TOLERANCE = 1e-10
_CG_VECTOR_FIELDS = ("effect", "error", "direction", "image")


def demean_two_ways(
    df: DataFrame,
    columns: Sequence[str],
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Replace each of ``columns`` with its residual after removing ``unit`` and ``level`` fixed effects.

    Units and levels must be integers, and nulls are not allowed. The number of observations must be bounded per
    unit, but not per level. Iteration stops once the variation still explained by the levels is within
    ``tolerance`` relative to the column's within-unit variation. Each sweep checkpoints its state to shared
    storage, so losing an executor costs at most one sweep.
    """
    with staging_scope(df.sparkSession) as persist_result:
        demeaned_df = materialize(_demean_by_unit(df, columns))
        within_ss = demeaned_df.agg(
            *(F.sum(col(name) ** 2) for name in columns)
        ).collect()[0]
        solvers = [
            _ConjugateGradientState(name, tolerance**2 * (ss or 0))
            for name, ss in zip(columns, within_ss, strict=True)
        ]
        levels_df = materialize(
            demeaned_df.groupBy("level").agg(
                count("*").alias("size"), *map(_ConjugateGradientState.start, solvers)
            )
        )
        level_count = levels_df.count()

        def join_and_demean(
            rows_df: DataFrame, field: str, state_df: DataFrame
        ) -> DataFrame:
            values_df = state_df.select(
                "level",
                *(col(name)[field].alias(f"{name}_{field}") for name in columns),
            )
            joined_df = SideTable.of_numbers(values_df, level_count).join_to(
                rows_df, ["level"], "unit", how="inner"
            )
            return _demean_by_unit(joined_df, [f"{name}_{field}" for name in columns])

        for sweep in range(1, max_sweeps + 1):
            state_df = levels_df.select(
                "level", "size", *map(_ConjugateGradientState.advance, solvers)
            )
            if all(solver.is_done for solver in solvers):
                logger.info("absorbed %d levels in %d sweeps", level_count, sweep - 1)
                residuals = {
                    name: col(name) - col(f"{name}_effect") for name in columns
                }
                return persist_result(
                    join_and_demean(demeaned_df, "effect", state_df)
                    .withColumns(residuals)
                    .select(demeaned_df.columns)
                )
            directions_by_level = join_and_demean(
                demeaned_df.select("unit", "level"), "direction", state_df
            ).groupBy("level")
            matvec_df = directions_by_level.agg(
                *(F.sum(f"{name}_direction").alias(f"{name}_image") for name in columns)
            )
            matvec_updates = {
                name: col(name).withField("image", col(f"{name}_image"))
                for name in columns
            }
            state_df, metrics = (
                state_df.join(matvec_df, "level")
                .withColumns(matvec_updates)
                .select(state_df.columns),
                Observation(),
            )
            levels_df = materialize(
                state_df.observe(
                    metrics, *map(_ConjugateGradientState.products, solvers)
                )
            )
            for solver in solvers:
                solver.plan_step(*metrics.get[solver.column])
    raise ArithmeticError(
        f"the fixed effects were not absorbed within {max_sweeps} sweeps"
    )


def fit_by_projections(df: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Regress ``y`` on ``x`` with ``unit`` and ``level`` fixed effects. Always returns exactly one row.

    The statistics match ``fit_fixed_effects``: ``estimate`` (null if not identified), ``variance`` and
    ``clustered_variance`` (no small-sample correction), ``n_units``, ``n_levels``, ``n_obs`` and ``perfect``.
    """
    numeric_df = df.selectExpr("unit", "level", "double(x) AS x", "double(y) AS y")
    demeaned_df = demean_two_ways(
        numeric_df.selectExpr("*", "x * x AS x_square", "y * y AS y_square"),
        ["x", "y"],
        tolerance,
    )
    totals = demeaned_df.selectExpr(
        "sum(x * x)", "sum(x * y)", "sum(x_square)", "count(DISTINCT level)"
    ).collect()[0]
    sum_xx, sum_xy, raw_sum_xx, n_levels = (value or 0 for value in totals)
    bread = lit(
        1 / sum_xx if sum_xx > _COLLINEARITY_TOLERANCE * raw_sum_xx else None
    ).cast("double")
    residual = col("y") - coalesce(bread * sum_xy, lit(0)) * col("x")
    score = bread * col("x") * residual
    unit_exprs = {
        "score": score,
        "variance": score**2,
        "ssr": residual**2,
        "squares": "y_square",
        "n_obs": lit(1),
    }
    return (
        demeaned_df.groupBy("unit")
        .agg(*(F.sum(value).alias(name) for name, value in unit_exprs.items()))
        .agg(
            (bread * sum_xy).alias("estimate"),
            lit(n_levels).cast("bigint").alias("n_levels"),
            F.sum("variance").alias("variance"),
            F.sum(col("score") ** 2).alias("clustered_variance"),
            count("*").alias("n_units"),
            coalesce(F.sum("n_obs"), lit(0)).alias("n_obs"),
            (F.sum("ssr") <= _COLLINEARITY_TOLERANCE * F.sum("squares")).alias(
                "perfect"
            ),
        )
    )


@dataclass
class _ConjugateGradientState:
    """Driver-side scalar state of the conjugate gradient solver for one column.

    The vectors are stored as a struct of ``_CG_VECTOR_FIELDS`` in each level's row. ``effect`` is the current
    solution, ``error`` is the level's sum of residuals, ``direction`` is the search direction, and ``image`` is
    the matrix-vector product obtained by applying one sweep to ``direction``.
    """

    column: str
    goal: float
    step: float = 0.0
    momentum: float = 0.0
    remaining: float | None = None

    @property
    def is_done(self) -> bool:
        return self.goal == 0 or (
            self.remaining is not None and self.remaining <= self.goal
        )

    def start(self) -> Column:
        return self._vectors(lit(0.0), F.sum(self.column), lit(0.0))

    def advance(self) -> Column:
        effect, residual, direction, matvec = (
            col(self.column)[field] for field in _CG_VECTOR_FIELDS
        )
        residual -= self.step * matvec
        return self._vectors(
            effect + self.step * direction,
            residual,
            residual / col("size") + self.momentum * direction,
        )

    def products(self) -> Column:
        _, residual, direction, matvec = (
            col(self.column)[field] for field in _CG_VECTOR_FIELDS
        )
        weighted_sums = (
            F.sum(product / col("size"))
            for product in (residual * residual, residual * matvec, matvec * matvec)
        )
        return array(F.sum(direction * matvec), *weighted_sums).alias(self.column)

    def plan_step(
        self,
        curvature: float,
        residual_norm_sq: float,
        cross_term: float,
        matvec_norm_sq: float,
    ) -> None:
        """Update the step size and momentum. Deriving the next residual norm from these sums saves a pass per sweep."""
        if self.is_done or residual_norm_sq <= self.goal:
            self.step, self.momentum, self.remaining = 0.0, 0.0, 0.0
            return
        self.step = residual_norm_sq / curvature
        self.remaining = (
            residual_norm_sq
            - 2 * self.step * cross_term
            + self.step**2 * matvec_norm_sq
        )
        self.momentum = self.remaining / residual_norm_sq

    def _vectors(self, effect: Column, residual: Column, direction: Column) -> Column:
        values = (effect, residual, direction, lit(0.0))
        return struct(
            *(
                value.alias(field)
                for field, value in zip(_CG_VECTOR_FIELDS, values, strict=True)
            )
        ).alias(self.column)


def _demean_by_unit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {
            name: col(name) - avg(name).over(Window.partitionBy("unit"))
            for name in columns
        }
    )
