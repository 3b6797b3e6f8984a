"""Statistical functions that are not built into Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% critical value of the standard normal distribution.
Z_95 = 1.96

# Polynomial for the complementary error function: Abramowitz and Stegun, formula 7.1.26.
_ERFC_SCALE = 0.3275911
_ERFC_TERMS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)

_GAMMA_SHIFT = 12


def two_sided_p_value(z_score: Column) -> Column:
    """Return the two-sided p-value of a z-score, accurate to within 1.5e-7."""
    x = F.abs(z_score) / math.sqrt(2)
    t = 1 / (1 + _ERFC_SCALE * x)
    polynomial = F.lit(0.0)
    for coefficient in reversed(_ERFC_TERMS):
        polynomial = (polynomial + coefficient) * t
    return polynomial * F.exp(-x * x)


def rate_z_score(
    difference: Column, rate: Column, inverse_sample_size: Column
) -> Column:
    """Return the z-score of a difference in proportions; null where ``rate`` is 0 or 1."""
    return F.try_divide(difference, F.sqrt(rate * (1 - rate) * inverse_sample_size))


def exceeds_threshold(z_score: Column, threshold: float) -> Column:
    """Return whether the absolute z-score exceeds the threshold; false for a null score."""
    return F.coalesce(F.abs(z_score) > threshold, F.lit(False))


def log_gamma(x: str) -> str:
    """Build a SQL expression for the log-gamma of a positive value, accurate to within 1e-10.

    Stirling's series is evaluated at ``x + _GAMMA_SHIFT``, where it is accurate, and the gamma
    recurrence relation then recovers the value at ``x``.
    """
    z = f"({x} + {_GAMMA_SHIFT}d)"
    series = f"(1 / 12d - (1 / 360d - 1 / (1260 * {z} * {z})) / ({z} * {z})) / {z}"
    shift_product = " * ".join(f"({x} + {i}d)" for i in range(_GAMMA_SHIFT))
    return f"(({z} - 0.5d) * ln{z} - {z} + ln(2 * pi()) / 2 + {series} - ln({shift_product}))"


def digamma(x: str) -> str:
    """Build a SQL expression for the derivative of :func:`log_gamma`."""
    z = f"({x} + {_GAMMA_SHIFT}d)"
    series = (
        f"(1 / 12d - (1 / 120d - 1 / (252 * {z} * {z})) / ({z} * {z})) / ({z} * {z})"
    )
    shift_sum = " + ".join(f"1 / ({x} + {i}d)" for i in range(_GAMMA_SHIFT))
    return f"(ln{z} - 0.5d / {z} - {series} - ({shift_sum}))"
