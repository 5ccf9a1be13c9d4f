"""Group companies into sectors and aggregate their prices into sector indices.

Gaps are filled per company, and sector-level aggregations use partial aggregation before the
shuffle, so skewed sector sizes are safe. The mapping grows with the number of companies, so Spark
broadcasts it only when its measured size is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorloom.functions import rolling
from sectorloom.functions.aggregates import deterministic_mean, deterministic_sum
from sectorloom.operators import gaps
from sectorloom.operators.calendar import TradingCalendar
from sectorloom.operators.quotes import ARRIVAL_ORDER
from sectorloom.operators.ranking import rank_within_groups
from sectorloom.series import CLOSES, SECTOR, Series


def members(mapping: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``company, sector`` pairs of a manually maintained mapping."""
    return mapping.select("company", "sector").dropna().distinct()


def get_distinct_sectors(mapping: DataFrame) -> DataFrame:
    """Return the distinct, non-null sectors in the mapping."""
    return mapping.select("sector").dropna().distinct()


def assign_sectors(prices: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``sector``, dropping unmapped companies and repeating rows for each mapped sector."""
    return prices.join(members(mapping), "company")


def get_sectors_with_prices(mapping: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the sectors with at least one member in ``prices``."""
    return get_distinct_sectors(
        mapping.join(prices.select("company").distinct(), "company", "semi")
    )


def compute_sector_coverage(mapping: DataFrame, prices: DataFrame) -> DataFrame:
    """Count the companies mapped to each sector and how many of them have prices."""
    priced_companies = (
        prices.select("company").distinct().withColumn("_priced", F.lit(True))
    )
    return (
        mapping.select("company", "sector")
        .where(F.isnotnull("sector"))
        .distinct()
        .join(priced_companies, "company", "left")
        .groupBy("sector")
        .agg(
            F.count("company").alias("n_mapped"), F.count("_priced").alias("n_present")
        )
        .withColumn("is_present", F.col("n_present") > 0)
    )


def find_mapping_problems(mapping: DataFrame, quotes: DataFrame) -> DataFrame:
    """Find companies that are unmapped, have no quotes or are mapped to multiple sectors."""
    sector_counts = (
        members(mapping).groupBy("company").agg(F.count("*").alias("n_sectors"))
    )
    quote_counts = (
        quotes.where(F.isnotnull("company"))
        .groupBy("company")
        .agg(F.count_distinct("quote_id").alias("n_quotes"))
    )
    problem = (
        F.when(F.col("n_sectors") == 0, "unmapped")
        .when(F.col("n_quotes") == 0, "unquoted")
        .when(F.col("n_sectors") > 1, "several_sectors")
    )
    return (
        sector_counts.join(quote_counts, "company", "full")
        .fillna(0)
        .select("company", problem.alias("problem"), "n_sectors", "n_quotes")
        .where(F.isnotnull("problem"))
    )


def cross_section_mean(
    prices: DataFrame, *extra_aggs: Column, by: Sequence[str] = ("sector", "trade_date")
) -> DataFrame:
    """Compute the unweighted mean (``sector_index``) and non-null count (``n_members``) of prices."""
    return prices.groupBy(*by).agg(
        deterministic_mean("price").alias("sector_index"),
        F.count("price").alias("n_members"),
        *extra_aggs,
    )


def _fill_member_prices(
    closes: DataFrame, mapping: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    return assign_sectors(
        gaps.interpolate_closes(closes, calendar, fill_ends=True), mapping
    )


def build_sector_index(
    closes: DataFrame, mapping: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Compute each sector's daily mean price after filling the gaps in each member's prices."""
    daily_index = cross_section_mean(
        _fill_member_prices(closes, mapping, calendar),
        F.count("close").alias("n_observed"),
        by=["sector", "day_no"],
    )
    return calendar.date(daily_index).select(
        *SECTOR.row_key, "sector_index", "n_members", "n_observed"
    )


def compare_fill_methods(
    closes: DataFrame, mapping: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Compute daily sector means with missing prices ignored, zero-filled and interpolated."""
    daily_means = (
        _fill_member_prices(closes, mapping, calendar)
        .groupBy("sector", "day_no")
        .agg(
            F.count_if(F.isnull("close")).alias("n_missing"),
            deterministic_mean("close").alias("observed_mean"),
            (F.zeroifnull(deterministic_sum("close")) / F.count("*")).alias(
                "zero_filled_mean"
            ),
            deterministic_mean("price").alias("interpolated_mean"),
        )
    )
    return calendar.date(daily_means).select(*SECTOR.row_key, *daily_means.columns[2:])


def build_point_in_time_index(
    valid_quotes: DataFrame, mapping: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Compute each sector's daily mean using only the quotes received by the end of that day.

    Quotes are first deduplicated to one per company and arrival day, so the calendar size bounds
    each company's row count. Each quote is then forward-filled until it is superseded by one with
    a later trading day or, for the same day, a later arrival.
    """
    received_quotes = valid_quotes.withColumn(
        "known_on", F.greatest("trade_date", F.to_date("received_at"))
    )
    quote_series = Series(("company",), "known_from", "quote")
    as_of_quotes = (
        calendar.count_before(received_quotes, "known_on", to="known_from")
        .where(F.col("known_from") < calendar.size)
        .groupBy("known_from", "company")
        .agg(F.max(F.struct("day_no", *ARRIVAL_ORDER, "price")).alias("quote"))
        .select(
            *quote_series.row_key,
            F.max("quote").over(quote_series.so_far).alias("quote"),
            (
                F.lead("known_from", 1, calendar.size).over(quote_series.ordered) - 1
            ).alias("known_to"),
        )
        .withColumn("day_no", F.explode(F.sequence("known_from", "known_to")))
        .withColumn("price", F.col("quote.price"))
    )
    daily_index = cross_section_mean(
        assign_sectors(as_of_quotes, mapping),
        F.count_if(F.col("quote.day_no") < F.col("day_no")).alias("n_stale"),
        by=["sector", "day_no"],
    )
    return calendar.date(daily_index).select(
        *SECTOR.row_key, "sector_index", "n_members", "n_stale"
    )


def get_top_movers(
    closes: DataFrame, mapping: DataFrame, calendar: TradingCalendar, top_n: int = 3
) -> DataFrame:
    """Return the largest absolute price changes per sector and day, with their index contribution."""
    is_consecutive_day = rolling.lagged(CLOSES.of("day_no")) == F.col("day_no") - 1
    change = F.when(
        is_consecutive_day, F.round(F.col("price") - rolling.lagged(CLOSES), 6)
    )
    price_changes = closes.select(*CLOSES.row_key, change.alias("price_change")).where(
        "price_change != 0"
    )
    top_movers = rank_within_groups(
        assign_sectors(price_changes, mapping),
        ["day_no", "sector"],
        [F.abs("price_change").desc(), "company"],
        "mover_rank",
        top_n,
    )
    sector_sizes = (
        assign_sectors(closes.select("company").distinct(), mapping)
        .groupBy("sector")
        .count()
    )
    return calendar.date(top_movers.join(sector_sizes, "sector")).select(
        *SECTOR.row_key,
        "mover_rank",
        "company",
        "price_change",
        (F.col("price_change") / F.col("count")).alias("contribution"),
    )


def summarize_by_month(index: DataFrame, series: Series = SECTOR) -> DataFrame:
    """Compute each series' monthly range, closing level, return and daily log return volatility."""
    monthly_series = Series(series.keys, "month_start", "last_index")
    is_consecutive_month = F.add_months(
        rolling.lagged(monthly_series.of("month_start")), 1
    ) == F.col("month_start")
    return (
        index.withColumn("log_returns", rolling.log_returns(series))
        .groupBy(*series.keys, F.trunc(series.time, "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_days"),
            F.min(series.value).alias("low_index"),
            F.max(series.value).alias("high_index"),
            F.max_by(series.value, series.time).alias("last_index"),
            F.stddev_samp("log_returns").alias("volatility"),
        )
        .select(
            *monthly_series.row_key,
            "n_days",
            "low_index",
            "high_index",
            "last_index",
            F.when(is_consecutive_month, rolling.simple_returns(monthly_series)).alias(
                "month_return"
            ),
            "volatility",
        )
    )


def compute_price_quartiles(
    closes: DataFrame, mapping: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute the exact range and approximate quartiles of each sector's closing prices.

    The relative rank error of the quartiles is at most ``1 / accuracy``.
    """
    quartiles = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        assign_sectors(closes, mapping)
        .groupBy("sector")
        .agg(
            F.count("*").alias("n_values"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *(quartiles[i].alias(name) for i, name in enumerate(["q25", "q50", "q75"])),
        )
    )


def build_sheet_columns(closes: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each sector's members that have prices, with a ``place`` sort key in name order.

    Range partitioning spreads a large sector across tasks. The generated ``place`` values are
    nondeterministic, so save the result before using it.
    """
    priced_members = assign_sectors(closes.select("company").distinct(), mapping)
    sorted_members = priced_members.repartitionByRange(
        "sector", "company"
    ).sortWithinPartitions("sector", "company")
    return sorted_members.select(
        "sector", "company", F.monotonically_increasing_id().alias("place")
    )


def build_sheet_rows(
    closes: DataFrame, sheet_columns: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Collect closing prices per sector and trading day, in :func:`build_sheet_columns` order.

    Each group is exactly one row of the wide table, so no task holds more than the result needs.
    """
    cells = F.sort_array(F.collect_list(F.struct("place", "close")))
    sheet_rows = (
        gaps.reindex_closes(closes, calendar)
        .join(sheet_columns, "company")
        .groupBy("day_no", "sector")
        .agg(cells["close"].alias("prices"))
    )
    return calendar.date(sheet_rows).select(
        *SECTOR.row_key, F.size("prices").alias("n_columns"), "prices"
    )
