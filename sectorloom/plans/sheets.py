"""Jobs on wide CSV price exports, read from ``csv_folder`` if given, else from ``sheet_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorloom.operators import sectors, sheets
from sectorloom.operators.cleaning import MAX_MISSING
from sectorloom.operators.indicators import build_feature_table
from sectorloom.plans import inputs
from sectorloom.series import COMPANY, SECTOR
from sectorloom.session import run_concurrently
from sectorloom.sources.csv_files import read_sheet_folder
from sectorloom.sources.store import TableStore

__all__ = [
    "sheet_column_names",
    "sheet_column_profile",
    "sheet_date_audit",
    "sheet_validation",
    "ingest_price_sheets",
    "clean_price_sheets",
    "sheets_to_sector_features",
    "csv_folder_history",
]


def sheet_column_names(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """List the normalised name of every header and flag duplicates within a sheet."""
    columns = sheets.parse_header_columns(
        inputs.sheet_lines(spark, data_dir, csv_folder)
    )
    return sheets.flag_duplicate_names(columns)


def sheet_column_profile(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Profile every column of every export: inferred type, missing count and distinct count."""
    lines = inputs.sheet_lines(spark, data_dir, csv_folder)
    columns = sheets.parse_header_columns(lines)
    fields = sheets.parse_fields(lines)
    return sheets.profile_columns(columns, fields, sheets.estimate_sheet_size(lines))


def sheet_date_audit(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Check that each export's dates are valid, ascending and cover the trading calendar."""
    lines = inputs.sheet_lines(spark, data_dir, csv_folder)
    dates = sheets.filter_valid_lines(sheets.parse_lines(lines))
    sheets_with_header = lines.where(F.col("line_no") == 1).select("sheet_id")
    return sheets.audit_dates(
        dates, sheets_with_header, inputs.load_calendar(spark, data_dir)
    )


def sheet_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Find malformed lines, invalid or duplicate dates and non-numeric cells before loading.

    Saves ``sheet_findings``, ``rejected_lines`` and ``finding_counts`` (per sheet and problem).
    """
    store = TableStore(spark, output)
    fields = _parse(store, inputs.sheet_lines(spark, data_dir, csv_folder))
    findings = store.save("sheet_findings", sheets.findings(fields))
    rejected = findings.where(F.col("column_no") == 0).withColumnRenamed(
        "found_text", "line_text"
    )
    store.save_all(
        rejected_lines=rejected.drop("column_no"),
        finding_counts=findings.groupBy("sheet_id", "problem").agg(
            F.count("*").alias("n_found")
        ),
    )
    return findings


def ingest_price_sheets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load the exports into one typed table of cells, regardless of their header format.

    Saves ``price_cells`` and quarantines invalid lines in ``rejected_lines``.
    """
    store = TableStore(spark, output)
    return _ingest(
        store, _parse(store, inputs.sheet_lines(spark, data_dir, csv_folder))
    )


def clean_price_sheets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
    max_missing: int = MAX_MISSING,
) -> DataFrame:
    """Load the exports, drop each sheet's sparse columns and zero-fill the remaining gaps.

    Saves the outputs of :func:`ingest_price_sheets`, plus ``column_profile``, ``dropped_columns``,
    ``remaining_gaps`` (counted before filling) and ``clean_prices``.
    """
    store = TableStore(spark, output)
    lines = inputs.sheet_lines(spark, data_dir, csv_folder)
    fields = store.save("sheet_fields", sheets.parse_fields(lines))
    profile = sheets.profile_columns(
        sheets.parse_header_columns(lines), fields, sheets.estimate_sheet_size(lines)
    )
    cleaned, *_ = run_concurrently(
        spark,
        lambda: _clean(store, sheets.select_price_cells(fields), max_missing),
        lambda: _ingest(store, fields),
        lambda: store.save("column_profile", profile),
    )
    return cleaned


def sheets_to_sector_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
    max_missing: int = MAX_MISSING,
) -> DataFrame:
    """Clean the raw exports, build the sector index and compute each sector's features.

    Zero-filled gaps are treated as prices. Saves the tables produced by the cleaning step, plus
    ``sector_index`` and ``sector_features``.
    """
    store = TableStore(spark, output)
    fields = _parse(store, inputs.sheet_lines(spark, data_dir, csv_folder))
    cleaned, _ = run_concurrently(
        spark,
        lambda: _clean(store, sheets.select_price_cells(fields), max_missing),
        lambda: _ingest(store, fields),
    )
    prices = sectors.assign_sectors(
        sheets.deduplicate_cells(cleaned), inputs.load_sector_mapping(spark, data_dir)
    )
    index = store.save("sector_index", sectors.cross_section_mean(prices))
    return store.save(
        "sector_features", build_feature_table(index.drop("n_members"), SECTOR)
    )


def csv_folder_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a folder of exports into one price history, with each price's source file and line.

    Here ``data_dir`` is the CSV folder. Priced cells are deduplicated per company and date, keeping
    the highest file number, then the last line, then the last column. Saves ``price_history``
    and quarantines invalid lines in ``rejected_lines``.
    """
    store = TableStore(spark, output)
    lines = store.save("sheet_lines", read_sheet_folder(spark, data_dir))
    fields, files = run_concurrently(
        spark,
        lambda: _parse(store, lines.drop("file_name")),
        lambda: store.save(
            "sheet_files", lines.select("sheet_id", "file_name").distinct()
        ),
    )
    history = sheets.with_file_names(
        sheets.get_cell_lineage(sheets.select_price_cells(fields)), files
    )
    lineage_columns = "file_name", "file_line", "n_cells"
    saved = store.save_all(
        price_history=history.select(*COMPANY.row_key, "price", *lineage_columns),
        rejected_lines=sheets.with_file_names(sheets.rejected_lines(fields), files),
    )
    return saved["price_history"]


def _parse(store: TableStore, lines: DataFrame) -> DataFrame:
    """Parse every line once and save ``sheet_fields``, the source for all downstream tables."""
    return store.save(
        "sheet_fields", sheets.drop_price_text(sheets.parse_fields(lines))
    )


def _ingest(store: TableStore, fields: DataFrame) -> DataFrame:
    tables = {
        "price_cells": sheets.select_price_cells(fields),
        "rejected_lines": sheets.rejected_lines(fields),
    }
    return store.save_all(**tables)["price_cells"]


def _clean(store: TableStore, cells: DataFrame, max_missing: int) -> DataFrame:
    counts = store.save("missing_prices", sheets.missing_prices(cells, max_missing))
    dropped = counts.where("is_dropped").drop("is_dropped")
    saved = store.save_all(
        clean_prices=sheets.clean_cells(cells, dropped),
        dropped_columns=dropped,
        remaining_gaps=counts.where("NOT is_dropped").drop("is_dropped"),
    )
    return saved["clean_prices"]
