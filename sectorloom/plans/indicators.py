"""Jobs that compute indicators for every index series. Windows and lags count rows, not days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorloom.functions import rolling
from sectorloom.operators import indicators, signals
from sectorloom.operators.ranking import preview_series
from sectorloom.plans import inputs
from sectorloom.series import INDEX
from sectorloom.sources.store import TableStore
from sectorloom.sources.tables import read_table

__all__ = [
    "series_preview",
    "technical_indicators",
    "feature_row_audit",
    "index_returns",
    "simple_moving_averages",
    "exponential_moving_averages",
    "macd_lines",
    "macd_crossovers",
    "rolling_volatility",
    "dense_lags",
    "rsi_zones",
    "rsi_episodes",
    "bollinger_bands",
    "calendar_return_profile",
    "latest_indicator_board",
]


def series_preview(spark: SparkSession, data_dir: str, length: int = 6) -> DataFrame:
    """Return the first rows of every series, with its row count and last date."""
    return preview_series(inputs.levels(spark, data_dir), INDEX, length)


def technical_indicators(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the feature table: returns, averages, MACD, volatility, lags and calendar labels.

    Rows with any missing feature are dropped, so a short or invalid series just yields fewer rows.
    Saves ``index_features``.
    """
    return TableStore(spark, output).save(
        "index_features", inputs.features(spark, data_dir)
    )


def feature_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per series why rows are missing from the feature table."""
    return indicators.audit_feature_rows(inputs.levels(spark, data_dir), INDEX)


def index_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log level and the simple and log returns for every row."""
    zero_first = {"returns_zero_first": rolling.returns_zero_first(INDEX)}
    columns = indicators.return_columns(INDEX) | zero_first
    return inputs.levels(spark, data_dir).withColumns(columns).drop(INDEX.value)


def simple_moving_averages(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = indicators.MA_WINDOWS
) -> DataFrame:
    """Compute simple moving averages for every series, null unless the window is complete."""
    columns = indicators.moving_average_columns(INDEX, lengths)
    return inputs.levels(spark, data_dir).withColumns(columns).drop(INDEX.value)


def exponential_moving_averages(
    spark: SparkSession, data_dir: str, spans: Sequence[int] = indicators.MA_WINDOWS
) -> DataFrame:
    """Compute exponential moving averages, each seeded with the simple average over its span."""
    return indicators.with_emas(inputs.levels(spark, data_dir), INDEX, spans).drop(
        INDEX.value
    )


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent MACD, its signal line and their difference (the histogram)."""
    return indicators.with_macd(inputs.levels(spark, data_dir), INDEX).drop(INDEX.value)


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the MACD crosses its signal line, suggesting a trend reversal."""
    return signals.find_crossovers(macd_lines(spark, data_dir), INDEX)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of log returns and of index levels."""
    return_volatility = indicators.volatility_columns(INDEX.of("log_returns"))
    level_volatility = indicators.volatility_columns(INDEX, (5, 10), name="level_sd")
    return (
        inputs.levels(spark, data_dir)
        .withColumn("log_returns", rolling.log_returns(INDEX))
        .withColumns(return_volatility | level_volatility)
        .drop(INDEX.value, "log_returns")
    )


def dense_lags(spark: SparkSession, data_dir: str, depth: int = 5) -> DataFrame:
    """Add lags 1 through ``depth`` of the level and the simple return to every row."""
    lags = range(1, depth + 1)
    level_lags = indicators.lag_columns(INDEX, lags)
    return_lags = indicators.lag_columns(INDEX.of("returns"), lags, name="returns_lag")
    return (
        inputs.levels(spark, data_dir)
        .withColumn("returns", rolling.simple_returns(INDEX))
        .withColumns(level_lags | return_lags)
        .drop(INDEX.value, "returns")
    )


def rsi_zones(
    spark: SparkSession, data_dir: str, span: int = indicators.RSI_SPAN
) -> DataFrame:
    """Compute the relative strength index and flag overbought and oversold days."""
    return indicators.with_rsi(inputs.levels(spark, data_dir), INDEX, span).drop(
        INDEX.value
    )


def rsi_episodes(
    spark: SparkSession, data_dir: str, span: int = indicators.RSI_SPAN
) -> DataFrame:
    """List each period in which a series stayed overbought or oversold, with its extreme RSI."""
    return signals.find_rsi_zone_runs(rsi_zones(spark, data_dir, span), INDEX)


def bollinger_bands(
    spark: SparkSession, data_dir: str, length: int = 20, width: float = 2.0
) -> DataFrame:
    """Compute Bollinger bands and the level's position between them."""
    levels = inputs.levels(spark, data_dir)
    return indicators.with_bollinger_bands(levels, INDEX, length, width).drop(
        INDEX.value
    )


def calendar_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' return seasonality by weekday and by month."""
    return signals.compute_seasonality(inputs.levels(spark, data_dir), INDEX)


def latest_indicator_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard snapshot of each series' latest level, indicators and staleness."""
    latest_date = (
        read_table(spark, data_dir, "index_levels").select(F.max("trade_date")).scalar()
    )
    return signals.build_latest_snapshot(
        inputs.levels(spark, data_dir), INDEX, as_of=latest_date
    )
