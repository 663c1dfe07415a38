"""Column expressions for confidence intervals, p-values and information criteria.

Spark SQL has no error function or incomplete beta function, so tail probabilities are computed with the
Commons Math library that ships with Spark.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, java_method, lit, log, try_divide, when

SIGNIFICANCE_LEVEL = 0.05
INTERVAL_QUANTILES = (SIGNIFICANCE_LEVEL / 2, 1 - SIGNIFICANCE_LEVEL / 2)

_CRITICAL_Z = NormalDist().inv_cdf(INTERVAL_QUANTILES[1])


def normal_interval(
    estimate: Column | str, std_error: Column | str, prefix: str = "ci"
) -> list[Column]:
    """Return the bounds of the 95% normal confidence interval as ``<prefix>_low`` and ``<prefix>_high``."""
    centre = _to_column(estimate)
    margin = _to_column(std_error) * _CRITICAL_Z
    return [
        (centre - margin).alias(f"{prefix}_low"),
        (centre + margin).alias(f"{prefix}_high"),
    ]


def normal_p_value(estimate: Column | str, std_error: Column | str) -> Column:
    """Return the two-sided normal p-value. A zero standard error gives 0, or null if the estimate is also zero."""
    abs_estimate = F.abs(estimate)
    se = _to_column(std_error)
    p_value = _call_special_function(
        "Erf", "erfc", try_divide(abs_estimate, se * math.sqrt(2))
    )
    return when((se > 0) & (abs_estimate >= 0), p_value).when(
        (se == 0) & (abs_estimate > 0), 0.0
    )


def student_p_value(t_stat: Column, dof: Column) -> Column:
    """Return the two-sided p-value under Student's t distribution with ``dof`` degrees of freedom."""
    p_value = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_stat * t_stat), dof / 2, lit(0.5)
    )
    return when(t_stat.isNotNull() & (dof > 0), p_value)


def f2_p_value(f_stat: Column, dof: Column) -> Column:
    """Return the closed-form upper-tail probability of the F distribution with 2 and ``dof`` degrees of freedom."""
    return F.pow(1 + try_divide(2 * f_stat, dof), -dof / 2)


def is_significant(p_value: str) -> Column:
    return col(p_value) < SIGNIFICANCE_LEVEL


def aic(ssr: str, n_obs: str, n_params: Column | int) -> Column:
    """Return the Akaike information criterion of a least-squares fit, or null for a perfect fit."""
    return _deviance(ssr, n_obs) + 2 * n_params


def bic(ssr: str, n_obs: str, n_params: Column | int) -> Column:
    """Return the Bayesian information criterion of a least-squares fit, or null for a perfect fit."""
    return _deviance(ssr, n_obs) + log(n_obs) * n_params


def effect_percent(log_effect: str) -> Column:
    """Convert a log-scale effect to a percentage change."""
    return 100 * expm1(log_effect)


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def _deviance(ssr: str, n_obs: str) -> Column:
    return col(n_obs) * (log(2 * math.pi * try_divide(ssr, n_obs)) + 1)


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    return java_method(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(method_name), *args
    ).cast("double")
