"""Test statistics and distribution functions, all evaluated in the JVM."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    greatest,
    java_method,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

MIN_P_VALUE = 1e-12
Z_95 = 1.96

# Apache Commons Math ships with Spark.
_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"

# Scale and coefficients b1 to b5 of the normal tail approximation (Abramowitz and Stegun 26.2.17).
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def two_proportion_z(
    clicks: Column, views: Column, base_clicks: Column, base_views: Column
) -> Column:
    """Return the pooled two-proportion z-statistic, or null where it is undefined."""
    pooled_rate = try_divide(
        clicks.cast("double") + base_clicks, views.cast("double") + base_views
    )
    std_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / views + 1 / base_views))
    is_defined = (views > 0) & (base_views > 0) & (pooled_rate > 0) & (pooled_rate < 1)
    return when(is_defined, (clicks / views - base_clicks / base_views) / std_error)


def two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return _clamp_p_value(
        _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))
    )


def chi_square_p_value(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic."""
    return _clamp_p_value(
        _call_special_function(
            "Gamma", "regularizedGammaQ", degrees_of_freedom / 2, statistic / 2
        )
    )


def normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 1e-7 using only arithmetic expressions."""
    t = 1 / (1 + _TAIL_SCALE * F.abs(z))
    polynomial = reduce(
        lambda acc, b: t * (acc + b), reversed(_TAIL_COEFFICIENTS), lit(0.0)
    )
    tail = exp(-z * z / 2) / math.sqrt(2 * math.pi) * polynomial
    return when(z < 0, tail).otherwise(1 - tail)


def beta_deviate(x: Column, a: Column, b: Column) -> Column:
    """Return the z-score with the same tail probability as ``0 < x < 1`` under Beta(a, b).

    Uses the Peizer-Pratt (1968) approximation, which is accurate to 0.001 for a, b >= 2 and runs
    in constant time, even for counts in the billions.
    """

    def skew_correction(ratio: Column) -> Column:
        delta = 1 - ratio
        exact = (1 - ratio * ratio + 2 * ratio * log(ratio)) / (delta * delta)
        return when(F.abs(delta) < 1e-3, delta / 3).otherwise(exact)

    n, y = a + b - 1, 1 - x
    deviation = (
        (b - 1 / 3) * x - (a - 1 / 3) * y + 0.02 * (x / b - y / a + (x - 0.5) / (a + b))
    )
    correction = (
        1
        + x * skew_correction((b - 0.5) / (n * y))
        + y * skew_correction((a - 0.5) / (n * x))
    )
    return deviation * sqrt(F.abs(correction) / ((n + 1 / 6) * x * y))


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    result = java_method(
        lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"), lit(method), *args
    )
    return result.cast("double")


def _clamp_p_value(p_value: Column) -> Column:
    return greatest(p_value, lit(MIN_P_VALUE))
