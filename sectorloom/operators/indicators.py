"""Compute technical indicators for daily series, individually or as a full feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorloom.functions import rolling, scalars
from sectorloom.operators.cleaning import drop_invalid_rows
from sectorloom.operators.smoothing import SmoothingConfig, with_smoothing
from sectorloom.series import Series
from sectorloom.session import repartition_across_cores

# Window lengths for the feature table, in rows.
MA_WINDOWS = (5, 10, 20, 50)
VOLATILITY_WINDOWS = (5, 20)
LAGS = (1, 2, 5)
MACD_SPANS, SIGNAL_SPAN = (12, 26), 9

# Standard period and thresholds for the relative strength index (RSI).
RSI_SPAN, OVERSOLD, OVERBOUGHT = 14, 30, 70

FEATURE_SMOOTHING = SmoothingConfig(
    ema_spans=MA_WINDOWS,
    macd_spans=MACD_SPANS,
    signal_span=SIGNAL_SPAN,
    average_lengths=MA_WINDOWS,
    volatility_lengths=VOLATILITY_WINDOWS,
)
FEATURE_COLUMNS = (
    "log_price",
    "returns",
    "log_returns",
    *(f"{prefix}{length}" for length in MA_WINDOWS for prefix in ("ma", "ema")),
    "macd",
    "macd_signal",
    *(f"volatility{length}" for length in VOLATILITY_WINDOWS),
    *(f"{prefix}_{lag}" for lag in LAGS for prefix in ("lag", "log_return_lag")),
    "day_of_week",
    "month",
)

# Lookback of the longest window. This many rows are dropped from the start of each series.
WARMUP_ROWS = max(MA_WINDOWS) - 1


def clean_series(rows: DataFrame, series: Series) -> DataFrame:
    """Deduplicate by series and time, keeping the maximum finite value, or null if there is none.

    Partial aggregation removes duplicates before the shuffle, so heavily duplicated keys are safe.
    """
    value = F.max(scalars.finite(series.value)).alias(series.value)
    return rows.groupBy(*series.row_key).agg(value)


def return_columns(series: Series) -> dict[str, Column]:
    """Build the ``log_price``, ``returns`` and ``log_returns`` expressions."""
    return {
        "log_price": scalars.log_price(series.value),
        "returns": rolling.simple_returns(series),
        "log_returns": rolling.log_returns(series),
    }


def moving_average_columns(
    series: Series, lengths: Sequence[int] = MA_WINDOWS
) -> dict[str, Column]:
    """Build a moving average expression, ``maN``, for each window length."""
    return {f"ma{length}": rolling.moving_average(series, length) for length in lengths}


def lag_columns(
    series: Series, lags: Sequence[int] = LAGS, name: str = "lag"
) -> dict[str, Column]:
    """Build a ``<name>_K`` expression for each lag."""
    return {f"{name}_{lag}": rolling.lagged(series, lag) for lag in lags}


def volatility_columns(
    series: Series,
    lengths: Sequence[int] = VOLATILITY_WINDOWS,
    name: str = "volatility",
) -> dict[str, Column]:
    """Build ``<name>N`` for each length: the trailing sample standard deviation, not annualised."""
    return {f"{name}{length}": rolling.moving_sd(series, length) for length in lengths}


def with_features(
    rows: DataFrame, series: Series, *, keep_state: bool = False
) -> DataFrame:
    """Add all :data:`FEATURE_COLUMNS` in a single shuffle and sort. Undefined values are null."""
    calendar_cols = {
        "day_of_week": scalars.weekday_label(series.time),
        "month": scalars.month_label(series.time),
    }
    return (
        repartition_across_cores(rows, series.keys)
        .withColumns(return_columns(series) | lag_columns(series))
        .withColumns(lag_columns(series.of("log_returns"), name="log_return_lag"))
        .transform(with_smoothing, series, FEATURE_SMOOTHING, keep_state=keep_state)
        .withColumns(calendar_cols)
    )


def drop_incomplete_rows(features: DataFrame, base_cols: Sequence[str]) -> DataFrame:
    """Select ``base_cols`` and the feature columns, dropping rows with any invalid value."""
    return drop_invalid_rows(features.select(*base_cols, *FEATURE_COLUMNS))


def build_feature_table(rows: DataFrame, series: Series) -> DataFrame:
    """Add all features to the input columns and drop rows with any missing value.

    Filtering happens last, so a zero price still contributes to the moving averages, although its
    row is dropped along with the next twenty, whose volatility is undefined. If the input includes
    smoothing state columns, the averages resume from that state.
    """
    input_cols = [
        name for name in rows.columns if name not in FEATURE_SMOOTHING.state_columns
    ]
    return drop_incomplete_rows(with_features(rows, series), input_cols)


def compute_incremental_features(
    new_rows: DataFrame, tails: DataFrame | None, series: Series
) -> DataFrame:
    """Compute features for new rows using the ``tails`` of earlier loads, not the full history.

    Pass the result to :func:`select_new_features` for the new feature rows and to
    :func:`get_series_tails` for the next load's tails.
    """
    rows = new_rows.withColumn("_is_new", F.lit(True))
    if tails is not None:
        rows = rows.unionByName(
            tails.withColumn("_is_new", F.lit(False)), allowMissingColumns=True
        )
    return (
        repartition_across_cores(rows, series.keys)
        .withColumn(
            "_in_tail", F.isnull(F.lead(series.time, WARMUP_ROWS).over(series.ordered))
        )
        .transform(with_features, series, keep_state=True)
    )


def select_new_features(incremental_features: DataFrame, series: Series) -> DataFrame:
    """Return the complete new rows that an incremental load adds to the feature table."""
    return drop_incomplete_rows(
        incremental_features.where("_is_new"), [*series.row_key, series.value]
    )


def get_series_tails(incremental_features: DataFrame, series: Series) -> DataFrame:
    """Return the last rows of each series with the smoothing state needed by the next load."""
    tails = incremental_features.where("_in_tail")
    return tails.select(*series.row_key, series.value, *FEATURE_SMOOTHING.state_columns)


def audit_feature_rows(rows: DataFrame, series: Series) -> DataFrame:
    """Count each series' retained feature rows, and its dropped rows by first matching reason."""
    value = F.col(series.value)
    numeric_cols = [
        name for name in FEATURE_COLUMNS if name not in ("day_of_week", "month")
    ]
    row_status = (
        F.when(F.col("_row_no") <= WARMUP_ROWS, "warmup")
        .when(value.isNull(), "missing")
        .when(value <= 0, "nonpositive")
        .when(scalars.all_of(map(scalars.is_finite, numeric_cols)), "kept")
        .otherwise("tainted")
    )
    statuses = ("warmup", "missing", "nonpositive", "tainted", "kept")
    return (
        with_features(rows.withColumn("_row_no", rolling.row_number(series)), series)
        .withColumn("_fate", row_status)
        .groupBy(*series.keys)
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(F.col("_fate") == status).alias(f"n_{status}")
                for status in statuses
            ),
        )
    )


def with_emas(
    rows: DataFrame, series: Series, spans: Sequence[int] = MA_WINDOWS
) -> DataFrame:
    """Add an exponential moving average, ``emaN``, for each span."""
    return with_smoothing(rows, series, SmoothingConfig(ema_spans=tuple(spans)))


def with_macd(
    rows: DataFrame,
    series: Series,
    spans: Sequence[int] = MACD_SPANS,
    signal_span: int = SIGNAL_SPAN,
) -> DataFrame:
    """Add ``macd`` as a percentage, ``macd_signal`` and their difference, ``macd_gap``."""
    smoothed = with_smoothing(
        rows, series, SmoothingConfig(macd_spans=tuple(spans), signal_span=signal_span)
    )
    return smoothed.withColumn("macd_gap", F.col("macd") - F.col("macd_signal"))


def rsi_zone(rsi: Column) -> Column:
    """Classify the RSI as ``overbought``, ``oversold`` or ``neutral``, preserving nulls."""
    return (
        F.when(rsi > OVERBOUGHT, "overbought")
        .when(rsi < OVERSOLD, "oversold")
        .when(rsi.isNotNull(), "neutral")
    )


def with_rsi(rows: DataFrame, series: Series, span: int = RSI_SPAN) -> DataFrame:
    """Add the relative strength index as ``rsi``, and its ``rsi_zone``."""
    lagged = rows.withColumns(lag_columns(series, [1]))
    smoothed = with_smoothing(lagged, series, SmoothingConfig(rsi_span=span))
    return smoothed.select(
        *rows.columns, "rsi", rsi_zone(F.col("rsi")).alias("rsi_zone")
    )


def with_bollinger_bands(
    rows: DataFrame, series: Series, length: int = 20, n_stddevs: float = 2.0
) -> DataFrame:
    """Add Bollinger Bands and the value's relative position within them (%B).

    The bands are ``n_stddevs`` population standard deviations above and below the moving average.
    """
    value = F.col(series.value)
    middle = F.col("_middle")
    half_width = F.col("_reach")
    stddev = rolling.moving_sd(series, length, population=True)
    mean = F.when(stddev == 0, value).otherwise(rolling.moving_average(series, length))
    return rows.withColumns({"_middle": mean, "_reach": n_stddevs * stddev}).select(
        *rows.columns,
        (middle - half_width).alias("lower_band"),
        middle.alias("middle_band"),
        (middle + half_width).alias("upper_band"),
        (F.try_divide(value - middle, 2 * half_width) + 0.5).alias("band_position"),
    )
