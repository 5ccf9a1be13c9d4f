"""Aggregate expressions. All support map-side partial aggregation, so large groups are cheap."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sectorloom.functions.scalars import column

_QUANTIZATION_SCALE = float(2**30)


def deterministic_sum(value: Column | str) -> Column:
    """Return a sum that is bitwise reproducible regardless of row order or partitioning.

    Models amplify floating-point noise in their inputs into visibly different fits, so each value
    is split into three fixed-point components that sum without rounding. This holds for magnitudes
    of at least 0.004 and up to 2**24 rows per group; otherwise it is as accurate as a regular sum.
    """
    integer_part = F.rint(column(value))
    scaled_remainder = (
        F.nanvl(column(value) - integer_part, F.lit(0.0)) * _QUANTIZATION_SCALE
    )
    quantized = F.rint(scaled_remainder)
    return (
        F.sum(integer_part)
        + (F.sum(quantized) + F.sum(scaled_remainder - quantized)) / _QUANTIZATION_SCALE
    )


def deterministic_mean(value: Column | str) -> Column:
    """Return the mean of the non-null values using :func:`deterministic_sum`."""
    return F.try_divide(deterministic_sum(value), F.count(value))


def mse(actual: Column | str, predicted: Column | str) -> Column:
    """Return the mean squared error."""
    error = column(actual) - column(predicted)
    return F.avg(error * error)


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(mse(actual, predicted))


def mae(actual: Column | str, predicted: Column | str) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(column(actual) - column(predicted)))


def r2(actual: Column | str, predicted: Column | str) -> Column:
    """Return R-squared, which may be negative, or null if the actual values are constant."""
    # Merging partial variances introduces rounding error, so check for constant values explicitly.
    has_variance = F.min(actual) < F.max(actual)
    return F.when(
        has_variance, 1 - F.try_divide(mse(actual, predicted), F.var_pop(actual))
    )


def r2_clamped(actual: Column | str, predicted: Column | str) -> Column:
    """Return :func:`r2` with negative values clamped to zero."""
    raw_r2 = r2(actual, predicted)
    return F.when(raw_r2 < 0, 0.0).otherwise(raw_r2)
