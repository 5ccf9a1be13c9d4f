"""Jobs that evaluate logged forecasts and model runs against actual index levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorloom.models.network import DEFAULT_NETWORK
from sectorloom.operators import datasets, evaluation, portfolio, run_log, splits
from sectorloom.operators.indicators import clean_series
from sectorloom.plans import inputs
from sectorloom.series import INDEX
from sectorloom.sources.store import TableStore
from sectorloom.sources.tables import read_table

__all__ = [
    "prediction_table",
    "forecast_metrics",
    "forecast_skill",
    "worst_forecast_days",
    "model_comparison",
    "forecast_portfolio_backtest",
    "naive_baseline_metrics",
    "early_stopping_replay",
    "run_status_report",
]


def _load_forecasts_with_actuals(
    spark: SparkSession, data_dir: str, *, prior: bool = False
) -> DataFrame:
    """Join logged forecasts to ``actual`` levels, adding the previous level if ``prior`` is set."""
    forecasts = read_table(spark, data_dir, "run_forecasts").distinct()
    predictions = evaluation.unscale_forecasts(
        forecasts, read_table(spark, data_dir, "model_runs")
    )
    levels = clean_series(read_table(spark, data_dir, "index_levels"), INDEX)
    if prior:
        levels = evaluation.with_naive_forecast(levels, INDEX)
    return evaluation.with_actuals(predictions, levels)


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged forecasts to actual levels by date and compute residuals in index points."""
    residual = (F.col("actual") - F.col("predicted")).alias("residual")
    columns = "run_id", "trade_date", "index_id", "model_kind", "actual", "predicted"
    return _load_forecasts_with_actuals(spark, data_dir).select(*columns, residual)


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and R squared (raw and clamped) for every logged run."""
    metrics = evaluation.compute_metrics(
        _load_forecasts_with_actuals(spark, data_dir), ["run_id"]
    )
    runs = read_table(spark, data_dir, "model_runs").select("run_id")
    return runs.join(metrics, "run_id", "left").fillna(0, "n_pairs")


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged run's directional accuracy and skill against the naive forecast."""
    return evaluation.compute_forecast_skill(
        _load_forecasts_with_actuals(spark, data_dir, prior=True), ["run_id"]
    )


def worst_forecast_days(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the days with each logged run's largest errors, along with that day's index change."""
    return evaluation.get_largest_errors(
        _load_forecasts_with_actuals(spark, data_dir, prior=True), ["run_id"], top
    )


def model_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the model types for each index by their latest successful runs.

    Saves ``model_comparison`` rounded to four decimals; the returned metrics keep full precision.
    """
    store = TableStore(spark, output)
    runs = read_table(spark, data_dir, "model_runs")
    metrics = evaluation.compute_metrics(
        _load_forecasts_with_actuals(spark, data_dir), ["run_id"]
    )
    comparison = store.save("model_metrics", run_log.compare_models(runs, metrics))
    store.save("model_comparison", evaluation.round_metrics(comparison))
    return comparison


def forecast_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding the indices each model type predicts will rise, against holding them all.

    Holdings are selected daily, using forecasts from the runs that :func:`model_comparison` ranks.
    """
    pairs = TableStore(spark).save(
        "forecast_pairs", _load_forecasts_with_actuals(spark, data_dir, prior=True)
    )
    runs = read_table(spark, data_dir, "model_runs")
    selected_runs = run_log.standing_runs(runs, pairs.select("run_id").distinct())
    return portfolio.backtest(
        pairs.join(selected_runs, "run_id", "semi"), ["model_kind"]
    )


def naive_baseline_metrics(
    spark: SparkSession, data_dir: str, time_steps: int = datasets.TIME_STEPS
) -> DataFrame:
    """Evaluate the naive (no-change) forecast on the networks' test set as a model baseline."""
    network_inputs = datasets.build_network_inputs(
        inputs.levels(spark, data_dir), INDEX
    )
    metrics = evaluation.metric_columns(["rmse", "mae", "r2"], predicted="lag_1")
    return (
        splits.get_holdout_rows(
            splits.split_by_time(network_inputs, INDEX, lead_in=time_steps)
        )
        .withColumnRenamed(INDEX.value, "actual")
        .groupBy(*INDEX.keys)
        .agg(F.count("*").alias("n_test"), *metrics)
    )


def early_stopping_replay(
    spark: SparkSession,
    data_dir: str,
    max_epochs: int = DEFAULT_NETWORK.max_epochs,
    patience: int = DEFAULT_NETWORK.patience,
) -> DataFrame:
    """Replay early stopping on logged loss curves to find each run's best and last epoch."""
    runs = read_table(spark, data_dir, "model_runs")
    return run_log.replay_early_stopping(runs, max_epochs, patience)


def run_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest run status per index and model type: succeeded, failed or never run."""
    runs = read_table(spark, data_dir, "model_runs")
    return run_log.latest_status(runs, inputs.load_index_ids(spark, data_dir))
