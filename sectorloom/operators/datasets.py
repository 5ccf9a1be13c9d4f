"""Build model inputs: flat feature rows for forests and scaled sequences for networks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorloom.functions import rolling, scalars
from sectorloom.operators import indicators
from sectorloom.series import Series

# The log price and simple return leak the level itself, so they are excluded from forest features.
FOREST_FEATURES = tuple(
    c for c in indicators.FEATURE_COLUMNS if c not in ("log_price", "returns")
)
NETWORK_INPUTS = ("returns", "lag_1", "lag_2", "lag_5")
SCALED_INPUT_COLUMNS = tuple(f"z_{name}" for name in NETWORK_INPUTS)
TIME_STEPS = 10

PRICE_UNIT_FEATURES = (
    *(f"{kind}{length}" for length in indicators.MA_WINDOWS for kind in ("ma", "ema")),
    *(f"lag_{steps}" for steps in indicators.LAGS),
)


def select_features(
    features_df: DataFrame, series: Series, *extra_cols: Column | str
) -> DataFrame:
    """Select the row key, ``extra_cols`` and the numerically encoded forest features."""
    ordinals = {"day_of_week": F.dayofweek(series.time), "month": F.month(series.time)}
    return features_df.withColumns(ordinals).select(
        *series.row_key, *extra_cols, *FOREST_FEATURES
    )


def build_same_day_examples(features_df: DataFrame, series: Series) -> DataFrame:
    """Build feature rows whose ``label`` is the same day's level.

    The features leak the label, so a model trained on them reconstructs rather than forecasts.
    """
    return select_features(features_df, series, F.col(series.value).alias("label"))


def build_forecast_examples(
    df: DataFrame,
    series: Series,
    horizon: int = 1,
    extra_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Build feature rows whose ``label`` is the level ``horizon`` rows later, on ``label_date``."""
    if horizon < 1:
        raise ValueError("a forecast looks at least one row ahead")
    label_cols = {
        "label_date": F.lead(series.time, horizon).over(series.ordered),
        "label": F.lead(series.value, horizon).over(series.ordered),
    }
    features_df = indicators.build_feature_table(df.withColumns(label_cols), series)
    return select_features(features_df, series, *label_cols, *extra_cols)


def build_next_day_examples(features_df: DataFrame, series: Series) -> DataFrame:
    """Label the rows that have a feature row on the next ``day_no``, keeping their current value.

    Unlike :func:`build_forecast_examples`, days dropped from the feature table are never labels.
    """
    label_sources = {
        "label_date": series.time,
        "label_day_no": "day_no",
        "label": series.value,
    }
    labelled_df = features_df.withColumns(
        {dst: F.lead(src).over(series.ordered) for dst, src in label_sources.items()}
    )
    consecutive_df = labelled_df.where(F.col("label_day_no") == F.col("day_no") + 1)
    return select_features(consecutive_df, series, series.value, *label_sources)


def to_relative_features(examples: DataFrame, level: str) -> DataFrame:
    """Convert features in price units to relative changes from the row's ``level``."""
    return examples.withColumns(
        {c: scalars.relative_change(c, level) for c in PRICE_UNIT_FEATURES}
    )


def as_moves(examples: DataFrame, level: str) -> DataFrame:
    """Apply :func:`to_relative_features` and convert ``label`` to a return relative to ``level``.

    A forest can't extrapolate beyond its training labels, and returns stay in range where levels
    don't. The original label is kept as ``next_level``.
    """
    label_cols = {
        "next_level": F.col("label"),
        "label": scalars.relative_change("label", level),
    }
    return to_relative_features(examples, level).withColumns(label_cols)


def convert_to_levels(scored_df: DataFrame, level: str) -> DataFrame:
    """Convert ``actual`` and ``predicted`` returns of :func:`as_moves` examples back to levels."""
    levels = {
        "actual": F.col("next_level"),
        "predicted": F.col(level) * (1 + F.col("predicted")),
    }
    return scored_df.withColumns(levels).drop("next_level")


def build_network_inputs(df: DataFrame, series: Series) -> DataFrame:
    """Add :data:`NETWORK_INPUTS`; drop rows missing an input or value, including the first five."""
    returns = scalars.finite(rolling.simple_returns(series))
    inputs_df = df.withColumns({"returns": returns} | indicators.lag_columns(series))
    return inputs_df.dropna(subset=get_columns_to_scale(series))


def get_columns_to_scale(series: Series) -> list[str]:
    """Return the network's input column names followed by its target column name."""
    return [*NETWORK_INPUTS, series.value]


def compute_scaling_stats(usable: DataFrame, series: Series) -> DataFrame:
    """Compute ``n_rows``, ``mean_value`` and sample ``sd_value`` per series and scaled column."""
    statistics = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.avg(name).alias("mean_value"),
            F.stddev_samp(name).alias("sd_value"),
        )
        for name in get_columns_to_scale(series)
    ]
    stats_df = usable.groupBy(*series.keys).agg(
        F.array(*statistics).alias("_statistics")
    )
    return stats_df.select(*series.keys, F.inline("_statistics"))


def standardize(
    usable: DataFrame, series: Series, fit_on: Column | None = None
) -> DataFrame:
    """Add every ``z_<input>``, ``z_level``, and the ``scale_means`` and ``scale_sds`` used.

    Statistics are computed over the whole series, or only over its rows matching ``fit_on``. A
    column with zero variance in those rows gets null z-scores.
    """
    names = get_columns_to_scale(series)
    fit_cols = [F.col(c) if fit_on is None else F.when(fit_on, F.col(c)) for c in names]
    statistics = {
        "scale_means": F.array(*(F.avg(c).over(series.whole) for c in fit_cols)),
        "scale_sds": F.array(*(F.stddev_samp(c).over(series.whole) for c in fit_cols)),
    }
    z_scores = {
        scaled_name: scalars.z_score(
            name, F.col("scale_means")[i], F.col("scale_sds")[i]
        )
        for i, (name, scaled_name) in enumerate(
            zip(names, [*SCALED_INPUT_COLUMNS, "z_level"])
        )
    }
    return usable.withColumns(statistics).withColumns(z_scores)


def drop_zero_variance_series(scaled_df: DataFrame) -> DataFrame:
    """Drop series in which an input or the target is constant."""
    return scaled_df.dropna(subset=[*SCALED_INPUT_COLUMNS, "z_level"])


def build_sliding_windows(
    scaled_df: DataFrame, series: Series, time_steps: int = TIME_STEPS
) -> DataFrame:
    """Build a sample for each row with at least ``time_steps`` preceding rows.

    ``x`` holds the inputs in that window, oldest first, and ``y`` is the row's own scaled level.
    """
    if time_steps < 1:
        raise ValueError("a sequence has at least one step")
    steps = (
        rolling.lagged(series.of("_step"), lag) for lag in range(time_steps, 0, -1)
    )
    return (
        scaled_df.withColumn("_step", F.array(*SCALED_INPUT_COLUMNS))
        .withColumns({"x": F.array(*steps), "y": F.col("z_level")})
        .where(F.col("x")[0].isNotNull())
        .drop("_step")
    )


def explode_sequences(samples_df: DataFrame, series: Series) -> DataFrame:
    """Explode each sample into one row per time ``step``."""
    return samples_df.select(*series.row_key, "y", F.posexplode("x")).select(
        *series.row_key,
        (F.col("pos") + 1).alias("step"),
        *(F.col("col")[i].alias(name) for i, name in enumerate(SCALED_INPUT_COLUMNS)),
        "y",
    )
