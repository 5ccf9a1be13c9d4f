"""Join forecasts to actuals and compute error metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorloom.functions import aggregates, rolling, scalars
from sectorloom.operators.ranking import rank_within_groups
from sectorloom.series import INDEX, Series

METRICS = {
    "mse": aggregates.mse,
    "rmse": aggregates.rmse,
    "mae": aggregates.mae,
    "r2": aggregates.r2,
    "r2_clamped": aggregates.r2_clamped,
}
REPORT_DECIMALS = 4


def with_naive_forecast(df: DataFrame, series: Series) -> DataFrame:
    """Add the previous row's value as ``prior``, the naive (no-change) forecast."""
    return df.withColumn("prior", rolling.lagged(series))


def unscale_forecasts(forecasts_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Join forecasts to their runs, inverse-scale z-scores and keep finite ``predicted`` values."""
    unscaled = scalars.inverse_scale("raw_forecast", "target_mean", "target_sd")
    return (
        forecasts_df.join(runs_df, "run_id")
        .withColumn("predicted", F.coalesce(unscaled, "raw_forecast"))
        .where(scalars.is_finite("predicted"))
        .select("run_id", "trade_date", "index_id", "model_kind", "predicted")
    )


def with_actuals(
    predictions_df: DataFrame, levels_df: DataFrame, series: Series = INDEX
) -> DataFrame:
    """Join ``actual`` to predictions on series and date, dropping days without a finite level."""
    actuals_df = levels_df.withColumnRenamed(series.value, "actual").where(
        scalars.is_finite("actual")
    )
    return predictions_df.join(actuals_df, series.row_key)


def metric_columns(
    names: Sequence[str] = tuple(METRICS),
    predicted: str = "predicted",
    prefix: str = "",
) -> list[Column]:
    """Build aggregates for the named :data:`METRICS` of a forecast column against ``actual``."""
    return [METRICS[name]("actual", predicted).alias(prefix + name) for name in names]


def compute_metrics(
    scored_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_pairs`` and all :data:`METRICS` per group from ``actual`` and ``predicted``."""
    return scored_df.groupBy(*keys).agg(
        F.count("*").alias("n_pairs"), *metric_columns(), *extra_aggs
    )


def reported_r2() -> Column:
    """Return the R squared shown in comparison tables: clamped for LSTMs, unclamped otherwise."""
    return F.when(F.col("model_kind") == "lstm", F.col("r2_clamped")).otherwise(
        F.col("r2")
    )


def round_metrics(report_df: DataFrame, decimals: int = REPORT_DECIMALS) -> DataFrame:
    """Round all double columns to ``decimals`` places using half-even rounding."""
    double_cols = [name for name, dtype in report_df.dtypes if dtype == "double"]
    return report_df.withColumns(
        {name: F.bround(name, decimals) for name in double_cols}
    )


def compute_forecast_skill(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare model RMSE with the naive baseline and compute the directional hit rate per group."""
    actual = F.col("actual")
    predicted = F.col("predicted")
    prior = F.col("prior")
    model_rmse = aggregates.rmse(actual, predicted)
    naive_rmse = aggregates.rmse(actual, prior)
    is_hit = F.signum(predicted - prior) == F.signum(actual - prior)
    return (
        scored_df.where(prior.isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_pairs"),
            model_rmse.alias("model_rmse"),
            naive_rmse.alias("naive_rmse"),
            F.try_divide(model_rmse, naive_rmse).alias("rmse_ratio"),
            F.avg(is_hit.cast("double")).alias("hit_rate"),
        )
    )


def get_largest_errors(
    scored_df: DataFrame, keys: Sequence[str], top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` days by absolute error per group, with each day's level change."""
    errors_df = scored_df.withColumn(
        "abs_error", F.round(F.abs(F.col("actual") - F.col("predicted")), 8)
    )
    return rank_within_groups(
        errors_df, keys, [F.desc("abs_error"), "trade_date"], "miss_rank", top_n
    ).select(
        *keys,
        "miss_rank",
        "trade_date",
        "actual",
        "predicted",
        "abs_error",
        (F.col("actual") - F.col("prior")).alias("level_change"),
    )


def build_fit_status(
    expected_df: DataFrame,
    sizes_df: DataFrame,
    metrics_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Return a status row per expected series: ``ok`` with its metrics, or ``error`` without."""
    joined_df = expected_df.join(sizes_df, list(keys), "left").join(
        metrics_df, list(keys), "left"
    )
    status = F.when(F.isnull("rmse"), "error").otherwise("ok").alias("status")
    status_df = joined_df.select(*keys, status, *joined_df.columns[len(keys) :])
    return status_df.fillna(0, ["n_train", "n_test"])
