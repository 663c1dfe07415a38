"""Moving-block bootstrap for many time series in parallel.

A resample of n points has ``n // block`` blocks. Each block starts at a uniformly sampled point and
spans ``block`` points, truncated at the end of the series. Sampling is seeded and independent of
partitioning, so reruns and task retries produce the same intervals.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    pandas_udf,
    percentile,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollbook.functions.inference import INTERVAL_QUANTILES
from rollbook.operators.segmented import fit_segmented_lines

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BREAK_TERMS = ("alpha2", "alpha3")

_SUMMARY_COLUMNS = ("n_used", "boot_mean", "ci_low", "ci_high")
_SERIES_PER_BLOCK = 512


class BootstrapConfig(NamedTuple):
    """Resampling settings. Resamples with fewer than ``min_points`` points are skipped."""

    replicates: int = 1000
    block: int = 2
    seed: int = 42
    min_points: int = 4


def block_resample(
    points_df: DataFrame, keys: Sequence[str], config: BootstrapConfig
) -> DataFrame:
    """Sample blocks from each series, ordered by ``t``, and return one row per sampled point and ``replicate``."""
    point = struct(
        "t", *(column for column in points_df.columns if column not in (*keys, "t"))
    )
    series_df = points_df.groupBy(*keys).agg(
        sort_array(collect_list(point)).alias("points")
    )
    blocks_df = (
        series_df.where(size("points") >= config.block)
        .withColumn("replicate", explode(sequence(lit(1), lit(config.replicates))))
        .withColumn(
            "block", explode(sequence(lit(1), floor(size("points") / config.block)))
        )
    )
    start = pmod(
        xxhash64(lit(config.seed), *keys, "replicate", "block"), size("points")
    ).cast("int")
    return blocks_df.select(
        *keys, "replicate", inline(F.slice("points", start + 1, config.block))
    )


def percentile_interval(estimate_column: str) -> list[Column]:
    """Return the ``n_used``, ``boot_mean``, ``ci_low`` and ``ci_high`` aggregates over a group's replicates."""
    low, high = (
        percentile(estimate_column, quantile) for quantile in INTERVAL_QUANTILES
    )
    return [
        count(estimate_column).cast("int").alias("n_used"),
        avg(estimate_column).alias("boot_mean"),
        low.alias("ci_low"),
        high.alias("ci_high"),
    ]


def bootstrap_breaks(
    points_df: DataFrame, keys: Sequence[str], config: BootstrapConfig
) -> DataFrame:
    """Estimate a segmented regression's level and trend changes, with percentile intervals, per series and ``term``.

    Each resample is sorted and refitted on its new positions by minimum-norm least squares. Resamples
    with too few points or a constant outcome are skipped.

    Exploding the resamples into rows would make the panel a thousand times larger. However, a refit is a
    weighted sum of the series, and the weights depend only on which periods are present. Each task therefore
    computes the weights once per distinct set of periods and applies them to all series that share it.
    """
    sorted_points = sort_array(
        collect_list(expr("struct(t - break_t AS x, double(y) AS y)"))
    )
    series_df = (
        fit_segmented_lines(points_df, keys)
        .groupBy(*keys)
        .agg(
            sorted_points["x"].alias("x"),
            sorted_points["y"].alias("y"),
            array(*map(F.max, BREAK_TERMS)).alias("estimates"),
        )
        .sortWithinPartitions("x")
    )

    @pandas_udf("array<double>")
    def summarize(offsets: pd.Series, outcomes: pd.Series) -> pd.Series:
        summaries = np.empty((len(offsets), len(BREAK_TERMS), len(_SUMMARY_COLUMNS)))
        for group_indices in offsets.groupby(
            offsets.map(np.ndarray.tobytes)
        ).indices.values():
            draw_counts, weights = _compute_refit_weights(
                offsets.iloc[group_indices[0]], config
            )
            for chunk in np.array_split(
                group_indices, len(group_indices) // _SERIES_PER_BLOCK + 1
            ):
                summaries[chunk] = _summarize_replicates(
                    np.stack(outcomes.iloc[chunk].to_list()), draw_counts, weights
                )
        return pd.Series(list(summaries.reshape(len(offsets), -1)))

    terms_df = series_df.withColumn("summary", summarize("x", "y")).select(
        "*", posexplode("estimates")
    )
    n_used, *stats = (
        col("summary")[len(_SUMMARY_COLUMNS) * col("pos") + i]
        for i in range(len(_SUMMARY_COLUMNS))
    )
    return terms_df.select(
        *keys,
        lit(list(BREAK_TERMS))[col("pos")].alias("term"),
        size("x").alias("n_obs"),
        col("col").alias("estimate"),
        n_used.cast("int").alias("n_used"),
        *(
            when(n_used > 0, value).alias(name)
            for name, value in zip(_SUMMARY_COLUMNS[1:], stats, strict=True)
        ),
    )


def _compute_refit_weights(
    offsets: np.ndarray, config: BootstrapConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's draw count and per-term weight for every resample with at least ``min_points`` points."""
    n = len(offsets)
    starts = np.random.default_rng(config.seed).integers(
        n, size=(config.replicates, n // config.block, 1)
    )
    indices = np.sort((starts + np.arange(config.block)).reshape(config.replicates, -1))
    indices = indices[(indices < n).sum(axis=1) >= config.min_points]

    x = offsets[np.minimum(indices, n - 1)]
    position = np.broadcast_to(np.arange(1.0, indices.shape[1] + 1), indices.shape)
    design = (
        np.stack([np.ones(indices.shape), position, x >= 0, np.maximum(x, 0)], axis=-1)
        * (indices < n)[..., None]
    )
    selection = (indices[..., None] == np.arange(n)).astype(float)
    return (
        selection.sum(axis=1),
        _batch_pinv(design)[:, -len(BREAK_TERMS) :] @ selection,
    )


def _batch_pinv(designs: np.ndarray) -> np.ndarray:
    """Compute pseudo-inverses like ``numpy.linalg.pinv``, using the slow SVD only for near-singular designs."""
    transposed = designs.swapaxes(1, 2)
    gram = transposed @ designs
    well_conditioned = np.linalg.det(gram) > 1e-6 * np.maximum(
        gram.diagonal(axis1=1, axis2=2).prod(axis=1), 1
    )
    inverses = np.empty_like(transposed)
    inverses[well_conditioned] = np.linalg.solve(
        gram[well_conditioned], transposed[well_conditioned]
    )
    inverses[~well_conditioned] = np.linalg.pinv(
        designs[~well_conditioned], rcond=1e-10
    )
    # Force terms with an all-zero design column to exactly zero to avoid floating-point noise.
    return inverses * transposed.any(axis=2, keepdims=True)


def _summarize_replicates(
    outcomes: np.ndarray, draw_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the count, mean and two interval quantiles of the valid replicates for each series and term."""
    if not len(draw_counts):
        return np.zeros((len(outcomes), len(BREAK_TERMS), len(_SUMMARY_COLUMNS)))
    ranks = (outcomes[:, :, None] > outcomes[:, None, :]).sum(axis=2).astype(float)
    has_variance = (
        (ranks**2 @ draw_counts.T) * draw_counts.sum(axis=1)
        > (ranks @ draw_counts.T) ** 2
    )[:, None, :]
    # Use one matrix product per series and term so that rounding does not depend on which series share a task.
    estimates = (outcomes[:, None, None, :] @ weights.transpose(1, 2, 0).copy())[
        :, :, 0
    ]
    n_used = np.broadcast_to(
        has_variance.sum(axis=2, keepdims=True), (*estimates.shape[:2], 1)
    )
    mean = (estimates * has_variance).sum(axis=2, keepdims=True) / np.maximum(n_used, 1)

    sorted_estimates = np.sort(np.where(has_variance, estimates, np.nan))
    quantile_pos = np.maximum(n_used - 1, 0) * np.array(INTERVAL_QUANTILES)
    lower, upper = (
        np.take_along_axis(sorted_estimates, round_fn(quantile_pos).astype(int), axis=2)
        for round_fn in (np.floor, np.ceil)
    )
    return np.concatenate(
        [n_used, mean, lower + (upper - lower) * (quantile_pos % 1)], axis=2
    )
