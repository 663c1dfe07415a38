"""Two-way fixed effects least squares for unbalanced panels with any number of units.

Unit effects are absorbed by demeaning within each unit. This leaves one indicator per *level* of the
second set (a period, or a department and period) and one per *effect* of interest. Their number depends
on the periods and regions covered, not on the data volume, so an exact fit takes two passes:

1. Tasks compute partial normal equations, Spark sums them, and the driver solves the small system.
2. Tasks compute residuals from the solution and accumulate the robust variance of each effect.

Any number of *samples* can be fitted independently in the same two passes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, concat, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.outputs.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CROSS_PRODUCTS_SCHEMA = "sample string, term string, other string, product double, outcome double, n_obs double"
_SCORES_SCHEMA = pa.schema(
    dict.fromkeys(("sample", "effect"), pa.string())
    | dict.fromkeys(
        ("estimate", "variance", "clustered_variance", "ssr", "squares"), pa.float64()
    )
    | dict.fromkeys(("n_levels", "n_units", "n_obs"), pa.int64())
)
_LEVEL, _EFFECT = "level:", "effect:"

_UNITS_PER_BLOCK = 2048
_EIGENVALUE_TOLERANCE = 1e-11
_LOADING_TOLERANCE = 1e-7
_PERFECT_FIT_TOLERANCE = 1e-22


def fit_fixed_effects(df: DataFrame) -> DataFrame:
    """Regress ``y`` on the indicators named in ``effect``, with ``unit`` and ``level`` fixed effects.

    ``sample``, ``level`` and ``effect`` are strings; ``effect`` is null where no indicator is active. The
    number of observations per unit must be bounded, as it is in a panel aggregated by period and location.

    Returns one row per sample and effect, or a single row with a null effect for a sample that has
    none. ``estimate`` is null if it is not identified. ``variance`` is its HC0 variance, and
    ``clustered_variance`` is clustered by unit; neither has a small-sample correction. ``n_units``,
    ``n_levels``, ``n_obs`` and ``perfect`` describe the sample's fit.
    """
    observation = struct(
        concat(lit(_LEVEL), "level").alias("level"),
        concat(lit(_EFFECT), "effect").alias("effect"),
        "y",
    )
    units_df = materialize(
        df.groupBy("sample", "unit")
        .agg(collect_list(observation).alias("rows"))
        .drop("unit")
    )
    sums = (F.sum(name).alias(name) for name in ("product", "outcome", "n_obs"))
    equations = (
        units_df.mapInArrow(_build_normal_equations, _CROSS_PRODUCTS_SCHEMA)
        .groupBy("sample", "term", "other")
        .agg(*sums)
        .toArrow()
    )
    solutions = {
        sample: _solve_normal_equations(entries)
        for sample, entries in _split_by_sample(equations)
    }
    return (
        units_df.mapInArrow(
            partial(_compute_scores, solutions), from_arrow_schema(_SCORES_SCHEMA)
        )
        .groupBy("sample", "effect")
        .agg(
            *(F.max(name).alias(name) for name in ("estimate", "n_levels")),
            *(
                F.sum(name).alias(name)
                for name in ("variance", "clustered_variance", "n_units", "n_obs")
            ),
            (F.sum("ssr") <= _PERFECT_FIT_TOLERANCE * F.sum("squares")).alias(
                "perfect"
            ),
        )
    )


class _UnitBlock(NamedTuple):
    """A block of complete units from one sample. ``on`` holds the indices into ``terms`` of each observation's indicators."""

    sample: str
    terms: list[str]
    on: np.ndarray
    unit: np.ndarray
    sizes: np.ndarray
    y: np.ndarray

    def centred(self, values: np.ndarray) -> np.ndarray:
        return values - (np.bincount(self.unit, values) / self.sizes)[self.unit]

    def predict(self, coefficients: np.ndarray) -> np.ndarray:
        return np.append(coefficients, 0.0)[self.on].sum(axis=0)


class _Solution(NamedTuple):
    """The solved normal equations of one sample. ``influence`` holds each effect's row of the pseudo-inverse of X'X."""

    positions: dict[str, int]
    coefficients: np.ndarray
    estimates: dict[str, float | None]
    influence: dict[str, np.ndarray]


def _split_by_sample(
    table: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table | pa.RecordBatch]]:
    for sample in pc.unique(table["sample"]):
        yield sample.as_py(), table.filter(pc.equal(table["sample"], sample))


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_UnitBlock]:
    for batch in batches:
        for sample, sample_batch in _split_by_sample(batch):
            for start in range(0, len(sample_batch), _UNITS_PER_BLOCK):
                units = sample_batch["rows"].slice(start, _UNITS_PER_BLOCK)
                rows = units.flatten()
                sizes = units.value_lengths().to_numpy()
                encoded = pa.concat_arrays(
                    [rows.field("level"), rows.field("effect")]
                ).dictionary_encode()
                term_indices = (
                    encoded.indices.fill_null(len(encoded.dictionary))
                    .to_numpy()
                    .reshape(2, -1)
                )
                unit_indices = np.repeat(np.arange(len(sizes)), sizes)
                yield _UnitBlock(
                    sample,
                    encoded.dictionary.to_pylist(),
                    term_indices,
                    unit_indices,
                    sizes,
                    rows.field("y").to_numpy(),
                )


def _build_normal_equations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the sparse entries of X'X after demeaning. Diagonal entries also carry X'y and the term's count."""
    for block in _iter_blocks(batches):
        width = len(block.terms) + 1
        unit_counts = np.zeros((len(block.sizes), width))
        cooccurrences = np.zeros((width, width))
        np.add.at(unit_counts, (block.unit, block.on), 1)
        np.add.at(cooccurrences, (block.on[:, None], block.on), 1)
        xtx = (cooccurrences - unit_counts.T @ (unit_counts / block.sizes[:, None]))[
            :-1, :-1
        ]
        xty = np.bincount(block.on.ravel(), np.tile(block.centred(block.y), 2), width)
        row_idx, col_idx = np.nonzero((xtx != 0) | np.eye(width - 1, dtype=bool))
        term_names = pa.array(block.terms)
        is_diagonal = row_idx == col_idx
        yield pa.record_batch(
            {
                "sample": pa.repeat(block.sample, len(row_idx)),
                "term": term_names.take(row_idx),
                "other": term_names.take(col_idx),
                "product": xtx[row_idx, col_idx],
                "outcome": xty[row_idx] * is_diagonal,
                "n_obs": cooccurrences[row_idx, col_idx] * is_diagonal,
            }
        )


def _solve_normal_equations(entries: pa.Table) -> _Solution:
    """Solve using the pseudo-inverse. An effect is identified if it has no component in the null space."""
    terms = pc.unique(entries["term"]).sort()
    row_idx, col_idx = (
        pc.index_in(entries[column], terms).to_numpy() for column in ("term", "other")
    )
    xtx = np.zeros((len(terms), len(terms)))
    xtx[row_idx, col_idx] = entries["product"].to_numpy()
    scale = np.bincount(row_idx, entries["n_obs"].to_numpy()) ** -0.5

    eigenvalues, eigenvectors = np.linalg.eigh(xtx * np.outer(scale, scale))
    is_nonzero = eigenvalues > _EIGENVALUE_TOLERANCE
    basis = eigenvectors[:, is_nonzero] * scale[:, None]
    inverse = (basis / eigenvalues[is_nonzero]) @ basis.T
    coefficients = inverse @ np.bincount(row_idx, entries["outcome"].to_numpy())
    is_identified = (
        np.linalg.norm(eigenvectors[:, ~is_nonzero], axis=1) < _LOADING_TOLERANCE
    )

    positions = {name: position for position, name in enumerate(terms.to_pylist())}
    effect_positions = {
        name.removeprefix(_EFFECT): i
        for name, i in positions.items()
        if name.startswith(_EFFECT)
    }
    estimates = {
        effect: float(coefficients[i]) if is_identified[i] else None
        for effect, i in effect_positions.items()
    }
    return _Solution(
        positions,
        coefficients,
        estimates,
        {effect: inverse[i] for effect, i in effect_positions.items()},
    )


def _compute_scores(
    solutions: Mapping[str, _Solution], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's contribution to the residual sum of squares and to every effect's sandwich variances."""
    for block in _iter_blocks(batches):
        solution = solutions[block.sample]
        term_positions = [solution.positions[term] for term in block.terms]
        residuals = block.centred(
            block.y - block.predict(solution.coefficients[term_positions])
        )
        block_stats = {
            "sample": block.sample,
            "n_levels": len(solution.positions) - len(solution.estimates),
            "ssr": residuals @ residuals,
            "squares": block.y @ block.y,
            "n_units": len(block.sizes),
            "n_obs": len(block.y),
        }
        effect_rows = []
        for effect, estimate in solution.estimates.items():
            scores = (
                block.centred(block.predict(solution.influence[effect][term_positions]))
                * residuals
            )
            unit_scores = np.bincount(block.unit, scores)
            variances = {
                "variance": scores @ scores,
                "clustered_variance": unit_scores @ unit_scores,
            }
            effect_rows.append(
                block_stats | {"effect": effect, "estimate": estimate} | variances
            )
        yield pa.RecordBatch.from_pylist(effect_rows or [block_stats], _SCORES_SCHEMA)
