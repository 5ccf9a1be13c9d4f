"""Streaming jobs for the live price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sectorloom.operators import quotes
from sectorloom.plans import inputs
from sectorloom.plans.incremental import (
    daily_table,
    merge_quotes,
    revised_means,
    set_quotes_aside,
)
from sectorloom.series import COMPANY, SECTOR
from sectorloom.session import run_concurrently
from sectorloom.sources.keyed_table import KeyedTable
from sectorloom.sources.store import TableStore
from sectorloom.sources.tables import stream_table
from sectorloom.streaming import runner

__all__ = ["stream_closing_prices", "stream_sector_mean"]

CLOSES_SCHEMA = (
    "company string, trade_date date, price double, quote_id bigint, n_versions bigint"
)
SECTOR_MEANS_SCHEMA = (
    "sector string, trade_date date, mean_price double, n_observed bigint"
)


def stream_closing_prices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Maintain daily closing prices, handling duplicate, corrected and late-arriving quotes.

    Upserts changed closes into ``closing_prices`` and quarantines invalid quotes in
    ``rejected_quotes``. Quotes are deduplicated against ``seen_quotes``. Each micro-batch reads and
    rewrites only the partitions for its keys and dates, and the stream keeps no other state.
    """
    store = TableStore(spark, output, compression="zstd")
    calendar = inputs.load_calendar(spark, data_dir)
    feed = stream_table(spark, data_dir, "price_quotes", files_per_batch)
    closes = daily_table(store, "closing_prices", COMPANY, period)
    seen_quotes = KeyedTable(
        store, "seen_quotes", ["quote_id"], closes.period, closes.day
    )

    def upsert_closes(batch_df: DataFrame, batch_id: str) -> None:
        valid_df = quotes.filter_valid_quotes(batch_df, calendar).drop("day_no")
        candidates = valid_df.withColumn("n_versions", F.lit(1).cast("long"))
        if seen_quotes.exists():
            candidates = candidates.join(
                seen_quotes.around(valid_df), "quote_id", "anti"
            )
            keys_df = candidates.select(*closes.keys).distinct()
            candidates = candidates.unionByName(
                closes.around(valid_df).join(keys_df, closes.keys)
            )
        latest_df = quotes.get_latest_quotes(
            candidates, F.sum("n_versions").alias("n_quotes")
        ).drop("n_versions")
        closes.upsert(latest_df.withColumnRenamed("n_quotes", "n_versions"), batch_id)
        seen_quotes.merge(valid_df.select("trade_date", "quote_id"), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        run_concurrently(
            spark,
            lambda: upsert_closes(batch_df, batch_id),
            lambda: set_quotes_aside(store, batch_df, calendar, batch_id, period),
        )

    runner.run(
        feed,
        store,
        "arrived_quotes",
        process_batch,
        reduce=runner.distinct,
        every=every,
    )
    return store.load(closes.name, or_empty=CLOSES_SCHEMA).to(
        StructType.fromDDL(CLOSES_SCHEMA)
    )


def stream_sector_mean(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Maintain each sector's daily mean closing price as late and corrected quotes arrive.

    Each micro-batch is merged into ``closing_prices``, the stream's only state. Means are
    recomputed only for sector/date pairs with a changed close, then upserted into ``sector_means``.
    """
    store = TableStore(spark, output)
    calendar = inputs.load_calendar(spark, data_dir)
    feed = stream_table(spark, data_dir, "price_quotes", files_per_batch)
    sector_mapping = inputs.load_sector_mapping(spark, data_dir)
    closes = daily_table(store, "closing_prices", COMPANY, period)
    sector_means = daily_table(store, "sector_means", SECTOR, period)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        changed_df = merge_quotes(store, batch_df, calendar, batch_id, period)
        updates_df = revised_means(closes, changed_df, sector_mapping)
        sector_means.upsert(
            updates_df.toDF(*SECTOR.row_key, "mean_price", "n_observed"), batch_id
        )

    runner.run(feed, store, "arrived_quotes", process_batch, every=every)
    return store.load("sector_means", or_empty=SECTOR_MEANS_SCHEMA)
