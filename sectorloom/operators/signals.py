"""Signals derived from indicators: crossovers, RSI zone runs, seasonality and latest snapshots."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorloom.functions import rolling, scalars
from sectorloom.operators import indicators
from sectorloom.operators.smoothing import with_smoothing
from sectorloom.series import Series


def find_crossovers(
    macd: DataFrame, series: Series, tolerance: float = 1e-9
) -> DataFrame:
    """Return the rows where ``macd_gap`` changes sign, with the crossover ``direction``.

    Gaps within ``tolerance`` of zero are skipped. A null gap resets the sign, so no crossover is
    detected across it.
    """
    gap = F.col("macd_gap")
    sign = F.when(gap.isNull(), 0).when(gap > tolerance, 1).when(gap < -tolerance, -1)
    return (
        macd.withColumn("_side", sign)
        .where(F.isnotnull("_side"))
        .withColumn(
            "_crosses", F.col("_side") * rolling.lagged(series.of("_side")) == -1
        )
        .where("_crosses")
        .select(
            *series.row_key,
            F.when(F.col("_side") == 1, "up").otherwise("down").alias("direction"),
            "macd",
            "macd_signal",
        )
    )


def find_rsi_zone_runs(rsi: DataFrame, series: Series) -> DataFrame:
    """Return one row per maximal run of consecutive overbought or consecutive oversold rows."""
    zone = F.col("rsi_zone")
    boundary_flags = {
        "_begins": ~zone.eqNullSafe(rolling.lagged(series.of("rsi_zone"))),
        "_is_last": F.isnull(F.lead(series.time).over(series.ordered)),
    }
    extreme_rsi = F.when(zone == "overbought", F.max("rsi")).otherwise(F.min("rsi"))
    return (
        rsi.withColumns(boundary_flags)
        .where(zone != "neutral")
        .withColumn("_episode", F.count_if("_begins").over(series.so_far))
        .groupBy(*series.keys, "_episode", "rsi_zone")
        .agg(
            F.min(series.time).alias("first_date"),
            F.max(series.time).alias("last_date"),
            F.count("*").alias("n_rows"),
            extreme_rsi.alias("extreme_rsi"),
            F.bool_or("_is_last").alias("is_open"),
        )
        .select(
            *series.keys,
            "first_date",
            "last_date",
            zone,
            "n_rows",
            "extreme_rsi",
            "is_open",
        )
    )


def compute_seasonality(df: DataFrame, series: Series) -> DataFrame:
    """Compute each series' return count, mean and standard deviation by weekday and by month."""

    def build_period(field: str, label: Column, ordinal: Column) -> Column:
        return F.struct(
            F.lit(field).alias("calendar_field"),
            label.alias("label"),
            ordinal.alias("ordinal"),
        )

    periods = F.array(
        build_period(
            "day_of_week", scalars.weekday_label(series.time), F.dayofweek(series.time)
        ),
        build_period("month", scalars.month_label(series.time), F.month(series.time)),
    )
    return (
        df.withColumn("returns", rolling.simple_returns(series))
        .where(F.isnotnull("returns"))
        .select(*series.keys, "returns", F.inline(periods))
        .groupBy(*series.keys, "calendar_field", "label", "ordinal")
        .agg(
            F.count("*").alias("n_returns"),
            F.avg("returns").alias("mean_return"),
            F.stddev_samp("returns").alias("sd_return"),
        )
    )


def build_latest_snapshot(df: DataFrame, series: Series, as_of: Column) -> DataFrame:
    """Return each series' latest non-null row with trend, momentum, volatility and age in days."""
    latest_non_null_time = F.max(
        F.when(F.isnotnull(series.value), F.col(series.time))
    ).over(series.whole)
    latest_flag = {"_is_latest": F.col(series.time) == latest_non_null_time}
    window_columns = indicators.return_columns(series) | indicators.lag_columns(
        series, [1]
    )
    windowed = df.withColumns(window_columns | latest_flag)
    smoothing = replace(
        indicators.FEATURE_SMOOTHING, ema_spans=(20,), rsi_span=indicators.RSI_SPAN
    )
    return (
        with_smoothing(windowed, series, smoothing)
        .where("_is_latest")
        .select(
            *df.columns,
            *(
                "returns",
                "ma20",
                "ma50",
                "ema20",
                "macd",
                "macd_signal",
                "volatility20",
                "rsi",
            ),
            indicators.rsi_zone(F.col("rsi")).alias("rsi_zone"),
            F.datediff(as_of, series.time).alias("days_behind"),
        )
    )
