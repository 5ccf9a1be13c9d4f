"""Input loaders shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorloom.operators.calendar import TradingCalendar
from sectorloom.operators.indicators import clean_series, build_feature_table
from sectorloom.operators.quotes import get_daily_closes
from sectorloom.operators.sectors import build_sector_index
from sectorloom.series import INDEX
from sectorloom.session import repartition_across_cores
from sectorloom.sources.csv_files import read_sheet_folder
from sectorloom.sources.store import TableStore
from sectorloom.sources.tables import read_table


def load_calendar(spark: SparkSession, data_dir: str) -> TradingCalendar:
    """Load the trading calendar."""
    return TradingCalendar(read_table(spark, data_dir, "trading_days"))


def load_closes(
    spark: SparkSession, data_dir: str, *, keep_unpriced: bool = False
) -> tuple[DataFrame, TradingCalendar]:
    """Load the feed's daily closes and the calendar that defines their day numbers."""
    calendar = load_calendar(spark, data_dir)
    quotes = read_table(spark, data_dir, "price_quotes")
    return get_daily_closes(quotes, calendar, keep_unpriced=keep_unpriced), calendar


def load_sector_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw company-to-sector mapping."""
    return read_table(spark, data_dir, "sector_members")


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-filled daily index for every sector."""
    closes, calendar = load_closes(spark, data_dir)
    return build_sector_index(closes, load_sector_mapping(spark, data_dir), calendar)


def sheet_lines(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Load the CSV export lines from ``csv_folder`` if given, else from the ``sheet_lines`` table.

    Files are numbered once and saved in the shared folder, since jobs read the lines repeatedly.
    """
    if csv_folder:
        return TableStore(spark).save(
            "sheet_lines", read_sheet_folder(spark, csv_folder)
        )
    return read_table(spark, data_dir, "sheet_lines")


def levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the index series, with one row per day and only finite levels, partitioned by series."""
    return repartition_across_cores(
        clean_series(read_table(spark, data_dir, "index_levels"), INDEX), INDEX.keys
    )


def load_index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct index IDs."""
    return read_table(spark, data_dir, "index_levels").select("index_id").distinct()


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for the index series."""
    return build_feature_table(levels(spark, data_dir), INDEX)
