"""Vectorised quantiles of beta distributions."""

from __future__ import annotations

import math
from itertools import count

import numpy as np

_BISECTION_STEPS = 40
_TOLERANCE = 1e-11

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def beta_quantile(probability: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the quantile of each Beta(a, b) at `probability`, by bisection to twelve decimal places."""
    log_beta = _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)
    low = np.zeros(len(a))
    for step in range(1, _BISECTION_STEPS + 1):
        mid = low + 0.5**step
        low = np.where(_beta_cdf(mid, a, b, log_beta) < probability, mid, low)
    return low


def _beta_cdf(
    x: np.ndarray, a: np.ndarray, b: np.ndarray, log_beta: np.ndarray
) -> np.ndarray:
    """Evaluate the regularised incomplete beta function by continued fraction, using the faster-converging tail."""
    is_upper = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(is_upper, [1 - x, b, a], [x, a, b])
    numerator_ratio = 1
    denominator_ratio = 1 / (1 - (a + b) * x / (a + 1))
    fraction = denominator_ratio
    for m in count(1):
        for term in (
            m * (b - m) / (a + 2 * m - 1),
            -(a + m) * (a + b + m) / (a + 2 * m + 1),
        ):
            term = term * x / (a + 2 * m)
            numerator_ratio = 1 + term / numerator_ratio
            denominator_ratio = 1 / (1 + term * denominator_ratio)
            fraction = fraction * numerator_ratio * denominator_ratio
        if not (np.abs(numerator_ratio * denominator_ratio - 1) > _TOLERANCE).any():
            break
    tail = np.exp(a * np.log(x) + b * np.log1p(-x) - log_beta) * fraction / a
    return np.where(is_upper, 1 - tail, tail)
