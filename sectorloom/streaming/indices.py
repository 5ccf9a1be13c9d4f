"""Streaming jobs on index levels and their forecasts. Rows may arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorloom.models import network
from sectorloom.operators import evaluation, indicators
from sectorloom.operators.joins import semi_join
from sectorloom.operators.smoothing import SmoothingConfig
from sectorloom.plans.incremental import daily_table, series_table
from sectorloom.series import INDEX, Series
from sectorloom.session import run_concurrently
from sectorloom.sources.keyed_table import KeyedTable
from sectorloom.sources.store import TableStore
from sectorloom.sources.tables import read_table, stream_table
from sectorloom.streaming import runner, state

__all__ = ["stream_indicators", "stream_network_forecast", "stream_forecast_errors"]

LIVE_WINDOW = 20
LIVE_COLUMNS = ("returns", "ma20", "ema20", "macd", "macd_signal", "volatility20")
LIVE_INDICATORS_SCHEMA = (
    f"index_id bigint, trade_date date, {' double, '.join(LIVE_COLUMNS)} double"
)
NEXT_FORECASTS_SCHEMA = "index_id bigint, origin_date date, predicted double"
MONTHLY_ERRORS_SCHEMA = (
    "run_id bigint, month_start date, n_pairs bigint, rmse double, mae double"
)


def stream_indicators(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update returns, moving averages, MACD and volatility from a stream of index levels.

    An in-order row adds one row to ``live_indicators``; a late-arriving row also updates all
    subsequent rows of its series.
    """
    store = TableStore(spark, output)
    levels = stream_table(spark, data_dir, "index_levels", files_per_batch)
    smoothing = SmoothingConfig(
        (LIVE_WINDOW,), indicators.MACD_SPANS, indicators.SIGNAL_SPAN
    )

    def upsert_indicators(batch_df: DataFrame, batch_id: str) -> None:
        indicators_df = (
            batch_df.withColumns(indicators.return_columns(INDEX))
            .withColumns(indicators.moving_average_columns(INDEX, [LIVE_WINDOW]))
            .withColumns(
                indicators.volatility_columns(INDEX.of("log_returns"), [LIVE_WINDOW])
            )
            .where("is_revised")
            .select(*INDEX.row_key, *LIVE_COLUMNS)
        )
        daily_table(store, "live_indicators", INDEX).upsert(indicators_df, batch_id)

    changes = state.revised_rows(levels, INDEX, smoothing, context=LIVE_WINDOW)
    runner.run(changes, store, "changed_series", upsert_indicators, every=every)
    return store.load("live_indicators", or_empty=LIVE_INDICATORS_SCHEMA)


def stream_network_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each index's next-day forecast with its imported LSTM as levels arrive.

    State holds only the last fifteen rows of each series. Upserts into ``next_forecasts``.
    """
    store = TableStore(spark, output)
    networks = read_table(spark, data_dir, "saved_networks")
    levels = stream_table(spark, data_dir, "index_levels", files_per_batch)
    forecasts_table = KeyedTable(store, "next_forecasts", INDEX.keys)

    def upsert_forecasts(recent_levels: DataFrame, batch_id: str) -> None:
        matched_networks = semi_join(networks, recent_levels, INDEX.keys)
        forecasts = network.roll_forward(
            recent_levels, matched_networks, INDEX.keys, horizon=1
        )
        forecasts_table.upsert(forecasts.drop("horizon"), batch_id)

    changes = state.recent_levels(levels, INDEX, network.rows_needed())
    runner.run(changes, store, "recent_levels", upsert_forecasts, every=every)
    return store.load("next_forecasts", or_empty=NEXT_FORECASTS_SCHEMA)


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track monthly error metrics per run by joining the forecast and index level streams.

    Whichever side arrives first is buffered in ``seen_forecasts`` or ``seen_levels``. Both are
    partitioned by month and index, and a micro-batch recomputes only the affected partitions.
    """
    store = TableStore(spark, output)
    runs = read_table(spark, data_dir, "model_runs")
    predictions = evaluation.unscale_forecasts(
        stream_table(spark, data_dir, "run_forecasts", files_per_batch), runs
    ).drop("model_kind")
    actuals = stream_table(spark, data_dir, "index_levels", files_per_batch)
    forecast_series = Series(("index_id", "run_id"), "trade_date", "predicted")
    forecasts = series_table(store, "seen_forecasts", forecast_series)
    levels = series_table(store, "seen_levels", INDEX)
    errors = series_table(
        store, "monthly_errors", Series(("run_id",), "month_start", "rmse")
    )
    month = F.trunc("trade_date", "month").alias("month_start")

    def upsert_errors(batch_df: DataFrame, batch_id: str) -> None:
        is_level = F.isnull("run_id")
        run_concurrently(
            spark,
            lambda: levels.merge(
                batch_df.where(is_level).select(*actuals.columns), batch_id
            ),
            lambda: forecasts.merge(
                batch_df.where(~is_level).select(*predictions.columns), batch_id
            ),
        )
        affected_keys = batch_df.select("index_id", month).distinct()
        pairs = evaluation.with_actuals(
            forecasts.around(batch_df), levels.around(batch_df)
        )
        metrics = (
            pairs.groupBy("index_id", "run_id", month)
            .agg(
                F.count("*").alias("n_pairs"),
                *evaluation.metric_columns(["rmse", "mae"]),
            )
            .join(affected_keys, affected_keys.columns, "semi")
        )
        errors.upsert(metrics.select(*errors.keys, "n_pairs", "rmse", "mae"), batch_id)

    combined = predictions.unionByName(actuals, allowMissingColumns=True)
    runner.run(
        combined,
        store,
        "arrived_rows",
        upsert_errors,
        reduce=runner.distinct,
        every=every,
    )
    return store.load(errors.name, or_empty=MONTHLY_ERRORS_SCHEMA)
