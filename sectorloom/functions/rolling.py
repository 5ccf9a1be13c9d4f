"""Window expressions over a series. Offsets count rows, not days, and nulls are never skipped."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from sectorloom.functions.scalars import log_price, relative_change
from sectorloom.series import Series

_STRIDE = 5


def row_number(series: Series) -> Column:
    """Return the 1-based row number within the series."""
    return F.row_number().over(series.ordered)


def row_count(series: Series) -> Column:
    """Return the number of rows in the current row's series."""
    return F.count("*").over(series.whole)


def lagged(series: Series, offset: int = 1) -> Column:
    """Return the value ``offset`` rows before the current row."""
    return F.lag(series.value, offset).over(series.ordered)


def simple_returns(series: Series) -> Column:
    """Return the relative change from the previous row; null on the first row and after a zero."""
    return relative_change(series.value, lagged(series))


def returns_zero_first(series: Series) -> Column:
    """Return :func:`simple_returns` with the first row set to 0."""
    return F.when(row_number(series) == 1, 0.0).otherwise(simple_returns(series))


def log_returns(series: Series) -> Column:
    """Return the log difference from the previous row; null unless both values are positive."""
    return log_price(series.value) - log_price(lagged(series))


def moving_average(series: Series, window_size: int) -> Column:
    """Return the mean of the last ``window_size`` values; null if there are fewer or any is null.

    Spark recomputes a sliding frame for every row. Lagged partial sums need a fifth of the work.
    """
    if window_size < 1:
        raise ValueError(f"a window needs at least one row, not {window_size}")

    def build_lags(value: Column, offsets: range) -> list[Column]:
        return [
            F.lag(value, offset).over(window) if offset else value for offset in offsets
        ]

    value = F.col(series.value)
    window = series.ordered
    aligned_size = window_size - window_size % _STRIDE
    partial_sum = reduce(add, build_lags(value, range(_STRIDE)))
    terms = build_lags(partial_sum, range(0, aligned_size, _STRIDE)) + build_lags(
        value, range(aligned_size, window_size)
    )
    return reduce(add, terms) / window_size


def moving_sd(series: Series, window_size: int, *, population: bool = False) -> Column:
    """Return the rolling sample or population standard deviation; null if any value is missing."""
    stddev_func = F.stddev_pop if population else F.stddev_samp
    window = series.trailing(window_size)
    return F.when(
        F.count(series.value).over(window) == window_size,
        stddev_func(series.value).over(window),
    )
