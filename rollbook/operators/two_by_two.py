"""Difference-in-differences between a treated and a control group, for any number of comparisons.

The regression of ``y`` on a constant, ``post``, ``treated`` and their interaction has one parameter per
cell of the two-by-two table. The fit and its robust standard errors are derived from the four cells' moments.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

# Maps each cell name to its ``treated`` and ``post`` values.
CELLS = {
    "control_pre": (False, False),
    "control_post": (False, True),
    "treated_pre": (True, False),
    "treated_post": (True, True),
}


def fit_two_by_two(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the cell means, ``n_obs``, ``beta3``, its HC1 ``std_error``, ``ssr`` and ``sst`` per comparison.

    Values that depend on an empty cell are null, as is the standard error of a fit to only four observations.
    """
    agg_exprs = ["int(count(*)) AS n_obs", "var_pop(y) * count(*) AS sst"]
    for cell, (treated, post) in CELLS.items():
        cell_filter = f"FILTER (WHERE treated = {treated} AND post = {post})"
        agg_exprs += [
            f"avg(y) {cell_filter} AS {cell}",
            f"count(*) {cell_filter} AS {cell}_n",
            f"var_pop(y) {cell_filter} AS {cell}_var",
        ]
    variance_expr = " + ".join(f"try_divide({cell}_var, {cell}_n)" for cell in CELLS)
    return (
        df.groupBy(*keys)
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            *keys,
            "n_obs",
            *CELLS,
            "(treated_post - treated_pre) - (control_post - control_pre) AS beta3",
            f"sqrt(({variance_expr}) * try_divide(n_obs, n_obs - {len(CELLS)})) AS std_error",
            " + ".join(f"{cell}_var * {cell}_n" for cell in CELLS) + " AS ssr",
            "sst",
        )
    )


def minimum_norm_beta3() -> Column:
    """Return ``beta3`` of a ``fit_two_by_two`` row, falling back to the minimum-norm solution if cells are empty.

    For each of the 16 patterns of empty cells, that solution is a fixed linear combination of the non-empty cell means.
    """
    design_matrix = np.array(
        [[1, post, treated, post and treated] for treated, post in CELLS.values()],
        dtype=float,
    )
    when_clauses = []
    for cell_mask in product((True, False), repeat=len(CELLS)):
        weights = np.linalg.pinv(
            design_matrix * np.array(cell_mask)[:, None], rcond=1e-10
        )[-1]
        condition = " AND ".join(
            f"isnotnull({cell}) = {has_data}"
            for cell, has_data in zip(CELLS, cell_mask, strict=True)
        )
        weighted_sum = " + ".join(
            f"{weight:.15f}D * coalesce({cell}, 0)"
            for cell, weight in zip(CELLS, weights, strict=True)
        )
        when_clauses.append(f"WHEN {condition} THEN {weighted_sum}")
    return coalesce("beta3", expr(f"CASE {' '.join(when_clauses)} END"))
