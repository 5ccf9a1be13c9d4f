"""Per-company jobs on the price feed: validation, gap detection, gap filling and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorloom.functions.scalars import finite
from sectorloom.operators import (
    anomalies,
    cleaning,
    gaps,
    indicators,
    long_series,
    quotes,
)
from sectorloom.operators.smoothing import SmoothingConfig
from sectorloom.plans import inputs
from sectorloom.series import CLOSES, COMPANY
from sectorloom.sources.store import TableStore
from sectorloom.sources.tables import validate_table_schemas, read_table

__all__ = [
    "quote_validation",
    "approx_company_profile",
    "sparse_companies",
    "price_gap_runs",
    "price_spikes",
    "stale_price_runs",
    "interpolated_prices",
    "carried_prices",
    "company_indicators",
    "quote_series_indicators",
]


def quote_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the quotes that are invalid or have a non-positive price.

    Saves every distinct quote exactly once, in ``accepted_quotes`` or in ``rejected_quotes``.
    """
    validate_table_schemas(spark, data_dir, "price_quotes")
    store = TableStore(spark, output)
    feed = read_table(spark, data_dir, "price_quotes")
    validated = quotes.validate_quotes(feed, inputs.load_calendar(spark, data_dir))
    flagged = validated.where(F.isnotnull("problem"))
    saved = store.save_all(
        accepted_quotes=validated.where("NOT rejected")
        .select(*feed.columns)
        .distinct(),
        quote_problems=flagged.groupBy(*flagged.columns).agg(
            F.count("*").alias("n_copies")
        ),
    )
    problems = saved["quote_problems"]
    store.save(
        "rejected_quotes", problems.where("rejected").select(*feed.columns, "problem")
    )
    return problems.drop("price", "received_at")


def approx_company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every company's raw quotes in one pass, with an approximate distinct price count."""
    return quotes.sketch_companies(read_table(spark, data_dir, "price_quotes"))


def sparse_companies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_missing: int = cleaning.MAX_MISSING,
) -> DataFrame:
    """Count missing closes per company, and drop companies with more than ``max_missing``.

    Saves ``dense_prices``: a price for every retained company and trading day, with gaps set to 0.
    """
    closes, calendar = inputs.load_closes(spark, data_dir, keep_unpriced=True)
    counts = gaps.count_gaps(closes, calendar)
    retained_closes = gaps.drop_sparse_companies(closes, calendar, max_missing)
    dense = calendar.date(
        gaps.reindex_closes(retained_closes, calendar)
    ).withColumnRenamed("close", "price")
    saved = TableStore(spark, output).save_all(
        gap_counts=counts.withColumn("is_dropped", F.col("n_missing") > max_missing),
        dense_prices=cleaning.fill_constant(dense.select(*COMPANY.row_key, "price")),
    )
    return saved["gap_counts"]


def price_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List runs of consecutive days without a close, to show how much data would be imputed."""
    closes, calendar = inputs.load_closes(spark, data_dir, keep_unpriced=True)
    return (
        gaps.find_gap_runs(closes, calendar)
        .transform(calendar.date, "first_day_no", to="first_date")
        .transform(calendar.date, "last_day_no", to="last_date")
        .select("company", "first_date", "last_date", "n_days", "gap_kind")
    )


def price_spikes(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Find closes far above or below both adjacent closes, such as a price quoted in cents.

    A single spike shifts an unweighted sector index and distorts its indicators for weeks.
    """
    closes, calendar = inputs.load_closes(spark, data_dir)
    spikes = calendar.date(anomalies.find_spikes(closes, CLOSES, factor))
    return spikes.select(
        *COMPANY.row_key, "price", "price_before", "price_after", "direction"
    )


def stale_price_runs(
    spark: SparkSession, data_dir: str, min_closes: int = 5
) -> DataFrame:
    """List runs of unchanged closes, which mask missing data and understate volatility."""
    closes, calendar = inputs.load_closes(spark, data_dir)
    return (
        anomalies.find_stale_runs(closes, CLOSES, min_closes)
        .transform(calendar.date, "first", to="first_date")
        .transform(calendar.date, "last", to="last_date")
        .select("company", "first_date", "last_date", "n_closes", "price")
    )


def interpolated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company and trading day, linearly interpolating between closes."""
    closes, calendar = inputs.load_closes(spark, data_dir, keep_unpriced=True)
    is_filled = F.isnull("close") & F.isnotnull("price")
    filled = calendar.date(gaps.interpolate_closes(closes, calendar))
    return filled.select(*COMPANY.row_key, "price", is_filled.alias("is_filled"))


def carried_prices(
    spark: SparkSession, data_dir: str, direction: str = "downup"
) -> DataFrame:
    """Fill each company's missing trading days forward (``down``), backward (``up``) or both."""
    closes, calendar = inputs.load_closes(spark, data_dir, keep_unpriced=True)
    return (
        calendar.date(gaps.fill_closes_directional(closes, calendar, direction))
        .transform(calendar.date, "source_day_no", to="source_date")
        .select(*COMPANY.row_key, "price", "source_date", "fill_kind")
    )


def company_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for every company, from its first close to its last."""
    prices = gaps.interpolate_listed_prices(*inputs.load_closes(spark, data_dir))
    return indicators.build_feature_table(prices.drop("day_no"), COMPANY)


def quote_series_indicators(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segment_rows: int | None = None,
) -> DataFrame:
    """Fill gaps and compute per-quote moving averages and MACD for company series of any length.

    Saves the sorted ``quote_segments``, which split long series for parallel processing.
    """
    feed = read_table(spark, data_dir, "price_quotes")
    segment_rows = segment_rows or long_series.choose_segment_length(feed)
    deduplicated = (
        feed.dropna(subset=COMPANY.row_key)
        .withColumn("price", finite("price"))
        .distinct()
    )
    sort_columns = ["trade_date", *quotes.ARRIVAL_ORDER]
    segmented = long_series.split_into_segments(
        deduplicated, COMPANY.keys, sort_columns, segment_rows
    )
    segments = TableStore(spark, output).save(
        "quote_segments", segmented.drop("trade_date", "received_at")
    )
    filled = long_series.fill_segments(segments, COMPANY.keys, "price")
    smoothing = SmoothingConfig(
        ema_spans=(50,), macd_spans=indicators.MACD_SPANS, average_lengths=(20,)
    )
    smoothed = long_series.smooth_segments(filled, COMPANY.keys, "price", smoothing)
    return smoothed.select("quote_id", "company", "price", "ma20", "ema50", "macd")
