"""Jobs that build sector tables from the price feed and the company-to-sector mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorloom.operators import peers, sectors
from sectorloom.operators.indicators import build_feature_table
from sectorloom.operators.quotes import filter_valid_quotes
from sectorloom.plans import inputs
from sectorloom.series import SECTOR
from sectorloom.sources.csv_files import sector_sheet_writer
from sectorloom.sources.store import TableStore
from sectorloom.sources.tables import read_table

__all__ = [
    "sector_coverage",
    "mapping_gaps",
    "sector_index",
    "sector_indicators",
    "causal_sector_index",
    "fill_method_comparison",
    "sector_index_movers",
    "sector_monthly_summary",
    "sector_peer_correlations",
    "approx_sector_quartiles",
    "sector_sheet_export",
]


def sector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mapping's sectors and whether each has any member in the feed."""
    quotes = read_table(spark, data_dir, "price_quotes")
    return sectors.compute_sector_coverage(
        inputs.load_sector_mapping(spark, data_dir), quotes
    )


def mapping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with no sector, no quotes or multiple sectors."""
    quotes = read_table(spark, data_dir, "price_quotes")
    return sectors.find_mapping_problems(
        inputs.load_sector_mapping(spark, data_dir), quotes
    )


def sector_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fill each company's gaps, then average every sector's members into a daily index.

    Saves ``sector_index``.
    """
    return TableStore(spark, output).save(
        "sector_index", inputs.sector_index(spark, data_dir)
    )


def sector_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for every sector's gap-filled index from the raw feed."""
    index = inputs.sector_index(spark, data_dir)
    return build_feature_table(index.select(*SECTOR.row_key, SECTOR.value), SECTOR)


def causal_sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each sector's point-in-time index from the data available at the end of each day.

    Use this for backtests: interpolation and late quotes give the standard index look-ahead bias.
    """
    calendar = inputs.load_calendar(spark, data_dir)
    valid_quotes = filter_valid_quotes(
        read_table(spark, data_dir, "price_quotes"), calendar
    )
    return sectors.build_point_in_time_index(
        valid_quotes, inputs.load_sector_mapping(spark, data_dir), calendar
    )


def fill_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how ignoring, zero-filling or interpolating gaps affects each sector's daily mean."""
    closes, calendar = inputs.load_closes(spark, data_dir)
    return sectors.compare_fill_methods(
        closes, inputs.load_sector_mapping(spark, data_dir), calendar
    )


def sector_index_movers(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return the top movers per sector and day, to attribute index jumps to their members."""
    closes, calendar = inputs.load_closes(spark, data_dir)
    return sectors.get_top_movers(
        closes, inputs.load_sector_mapping(spark, data_dir), calendar, top
    )


def sector_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sector by month: range, closing level, return and volatility."""
    return sectors.summarize_by_month(inputs.sector_index(spark, data_dir))


def sector_peer_correlations(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Find each sector's most correlated peers by daily log returns."""
    return_arrays = peers.collect_return_arrays(
        inputs.sector_index(spark, data_dir), SECTOR
    )
    top_peers = peers.find_top_correlated_peers(
        TableStore(spark).save("sector_returns", return_arrays), top
    )
    return top_peers.withColumnsRenamed({"name": "sector", "peer": "peer_sector"})


def approx_sector_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each sector's closes, as cut points for stratified samples."""
    closes, _ = inputs.load_closes(spark, data_dir)
    return sectors.compute_price_quartiles(
        closes, inputs.load_sector_mapping(spark, data_dir)
    )


def sector_sheet_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one wide table per sector: the date, then a column of closes per member.

    Saves ``sector_sheet_columns`` and ``sector_sheet_rows``, and exports them as ``sector_sheets``.
    """
    store = TableStore(spark, output)
    closes, calendar = inputs.load_closes(spark, data_dir)
    columns = sectors.build_sheet_columns(
        closes, inputs.load_sector_mapping(spark, data_dir)
    )
    columns = store.save("sector_sheet_columns", columns)
    rows = store.save(
        "sector_sheet_rows", sectors.build_sheet_rows(closes, columns, calendar)
    )
    store.export("sector_sheets", sector_sheet_writer(rows, columns))
    return rows
