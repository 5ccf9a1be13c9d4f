"""Backtest forecasts with a long-only portfolio of the series predicted to rise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorloom.functions.aggregates import deterministic_mean
from sectorloom.functions.scalars import relative_change
from sectorloom.series import Series


def backtest(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the daily return and cumulative value of each strategy's portfolio and benchmark.

    ``predictions`` must have ``trade_date``, ``actual``, ``predicted`` and the ``prior`` level.
    Rows with positive ``actual`` and ``prior`` are candidates. The portfolio equally weights those
    predicted above their prior level, while the benchmark holds all of them. Days with no holdings
    have a return of 0. Values start from 1; transaction costs and short selling are not modelled.
    """
    series = Series(tuple(keys), "trade_date", "portfolio_value")
    daily_return = relative_change("actual", "prior")
    is_held = F.col("predicted") > F.col("prior")
    cumulative_values = {
        f"{prefix}_value": F.product(1 + F.col(f"{prefix}_return")).over(series.so_far)
        for prefix in ("portfolio", "benchmark")
    }
    peak = F.greatest(F.max(series.value).over(series.so_far), F.lit(1.0))
    return (
        predictions.where((F.col("prior") > 0) & (F.col("actual") > 0))
        .groupBy(*series.row_key)
        .agg(
            F.count("*").alias("n_candidates"),
            F.count_if(is_held).alias("n_held"),
            F.zeroifnull(deterministic_mean(F.when(is_held, daily_return))).alias(
                "portfolio_return"
            ),
            deterministic_mean(daily_return).alias("benchmark_return"),
        )
        .withColumns(cumulative_values)
        .withColumn("drawdown", 1 - F.col(series.value) / peak)
    )
