"""Scalar expressions for numbers and dates. Invalid input yields null instead of an error."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name_or_column: Column | str) -> Column:
    """Convert a name to a Column, escaping dots and backticks. Columns pass through unchanged."""
    if isinstance(name_or_column, str):
        return F.col("`" + name_or_column.replace("`", "``") + "`")
    return name_or_column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(column(value)) < math.inf


def finite(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), column(value))


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return ``value / base - 1``, or null if ``base`` is zero."""
    return F.try_divide(value, base) - 1


def log_price(price: Column | str) -> Column:
    """Return the natural logarithm, or null if the price is not positive."""
    return F.log(price)


def z_score(value: Column | str, mean: Column | str, sd: Column | str) -> Column:
    """Return the number of standard deviations from the mean, or null if ``sd`` is zero."""
    return F.try_divide(column(value) - column(mean), sd)


def inverse_scale(score: Column | str, mean: Column | str, sd: Column | str) -> Column:
    """Convert a z-score back to its original units."""
    return column(score) * column(sd) + column(mean)


def weekday_label(date: Column | str) -> Column:
    """Return the abbreviated weekday name, ``Sun`` to ``Sat``."""
    return F.dayname(date)


def month_label(date: Column | str) -> Column:
    """Return the abbreviated month name, ``Jan`` to ``Dec``."""
    return F.monthname(date)


def fraction_of_count(
    count: Column, fraction: float, *, upward: bool = False
) -> Column:
    """Return the floor of ``fraction * count``, or the ceiling if ``upward`` is set.

    Uses integer arithmetic because 0.55 * 100 is slightly above 55 in double precision.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1, not at {fraction}")
    numerator, denominator = (
        Fraction(fraction).limit_denominator(10**6).as_integer_ratio()
    )
    scaled = count.cast("long") * numerator + (denominator - 1 if upward else 0)
    return F.call_function("div", scaled, F.lit(denominator))
