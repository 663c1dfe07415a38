"""Reference OLS regression using full design matrices, for validating the closed-form solutions and the two-pass fit."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

Z_95 = 1.959963984540054


@dataclass
class OlsFit:
    design: np.ndarray
    coefficients: np.ndarray
    residuals: np.ndarray

    @property
    def ssr(self) -> float:
        return float(self.residuals @ self.residuals)

    @property
    def deviance(self) -> float:
        n = len(self.residuals)
        return n * (math.log(2 * math.pi * self.ssr / n) + 1)

    def errors(self, lags: int = 0, correction: float = 1.0) -> np.ndarray:
        """Return sandwich standard errors, using Bartlett weights (Newey-West) when lags > 0."""
        scores = self.design * self.residuals[:, None]
        meat = scores.T @ scores
        for lag in range(1, lags + 1):
            cross_product = scores[lag:].T @ scores[:-lag]
            meat += (1 - lag / (lags + 1)) * (cross_product + cross_product.T)
        bread = np.linalg.pinv(self.design.T @ self.design, rcond=1e-12)
        return np.sqrt(np.abs(np.diag(bread @ meat @ bread)) * correction)


def fit(y, *regressors) -> OlsFit:
    design = np.column_stack(
        [
            np.broadcast_to(np.asarray(regressor, float), len(y))
            for regressor in regressors
        ]
    )
    coefficients = np.linalg.lstsq(design, np.asarray(y, float), rcond=1e-10)[0]
    return OlsFit(design, coefficients, np.asarray(y, float) - design @ coefficients)


def fit_segmented(y, t, break_t, *covariates) -> OlsFit:
    t = np.asarray(t)
    return fit(y, 1, t, t >= break_t, (t - break_t) * (t >= break_t), *covariates)


def one_hot_encode(labels) -> list[np.ndarray]:
    labels = np.asarray(labels)
    return [labels == label for label in np.unique(labels)]


def compute_inference_stats(estimate: float, std_error: float) -> dict:
    p_value = math.erfc(abs(estimate / std_error) / math.sqrt(2))
    return {
        "std_error": std_error,
        "ci_low": estimate - Z_95 * std_error,
        "ci_high": estimate + Z_95 * std_error,
        "p_value": p_value,
    }
