"""Detect closing prices that are valid numbers but likely wrong. They are reported, not removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorloom.functions import rolling
from sectorloom.series import Series


def find_spikes(df: DataFrame, series: Series, factor: float) -> DataFrame:
    """Return rows at least ``factor`` times above or below both neighbours, if both are positive.

    A persistent level shift, such as a stock split, differs from only one neighbour and is ignored.
    """
    if factor <= 1:
        raise ValueError("a spike differs from its neighbours by a factor above 1")
    value = F.col(series.value)
    neighbour_cols = ("price_before", "price_after")
    neighbours = rolling.lagged(series), F.lead(series.value).over(series.ordered)
    direction = F.when(value >= factor * F.greatest(*neighbour_cols), "up").when(
        value * factor <= F.least(*neighbour_cols), "down"
    )
    return (
        df.withColumns(dict(zip(neighbour_cols, neighbours)))
        .withColumn("direction", direction)
        .where("price_before > 0 AND price_after > 0 AND direction IS NOT NULL")
    )


def find_stale_runs(df: DataFrame, series: Series, min_length: int) -> DataFrame:
    """Return maximal runs of at least ``min_length`` equal values, from ``first`` to ``last``."""
    has_changed = ~F.col(series.value).eqNullSafe(rolling.lagged(series))
    run_start = F.max(F.when(F.col("_changes"), F.col(series.time))).over(series.so_far)
    return (
        df.withColumn("_changes", has_changed)
        .withColumn("first", run_start)
        .where(~F.col("_changes"))
        .groupBy(*series.keys, "first", series.value)
        .agg(F.max(series.time).alias("last"), (F.count("*") + 1).alias("n_closes"))
        .where(F.col("n_closes") >= min_length)
    )
