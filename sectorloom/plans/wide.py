"""Jobs for wide tables, which have a date column followed by one price column per company."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorloom.functions.scalars import finite
from sectorloom.functions.text import coerce_date, folder_name, parse_dmy_date
from sectorloom.operators import cleaning, inference, venues
from sectorloom.plans import inputs
from sectorloom.session import run_concurrently
from sectorloom.sources.csv_files import read_wide_csv, wide_csv_writer
from sectorloom.sources.store import TableStore
from sectorloom.sources.tables import read_table

__all__ = [
    "inferred_csv_load",
    "clean_wide_csv",
    "wide_csv_reload",
    "wide_missing_counts",
    "sector_prices",
    "venue_sector_index",
]


def inferred_csv_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    venue_columns: Sequence[str] = ("venue_id",),
    max_missing: int = cleaning.MAX_MISSING,
    fill: float | None = 0.0,
) -> DataFrame:
    """Load a wide CSV with an inferred schema, clean it and return a per-column report.

    Here ``data_dir`` is the CSV path: a file, or a folder of files with the same header. The first
    column holds day/month/year dates. Rows are grouped by whichever ``venue_columns`` are present,
    and each group is cleaned independently. All other columns are companies. A company is dropped
    from a venue if it has more than ``max_missing`` missing or non-numeric values, including those
    in undated rows. Remaining missing values are filled.

    Saves ``column_profile``, the typed ``raw_prices`` with normalised column names,
    ``dropped_columns`` per venue and ``clean_prices``.
    """
    store = TableStore(spark, output)
    csv_df = read_wide_csv(spark, data_dir, as_text=True)
    text_df = cleaning.normalize_names(cleaning.designate_date(csv_df))
    group_cols = [name for name in text_df.columns[1:] if name in venue_columns]
    profile = store.save("column_profile", inference.profile_string_columns(text_df))
    raw_df = store.save("raw_prices", inference.with_inferred_types(text_df, profile))

    prices_df = cleaning.cast_prices(raw_df, keep=group_cols)
    dated_df = prices_df.withColumn(
        "date", parse_dmy_date(F.col("date").cast("string"))
    )
    flagged_df = inference.flag_sparse_columns(
        prices_df.drop("date"), group_cols, max_missing
    )
    column_flags = store.save("column_verdicts", flagged_df)
    store.save_all(
        dropped_columns=column_flags.where("is_dropped").drop(
            "n_prices", "total", "is_dropped"
        ),
        clean_prices=inference.clean_groups(dated_df, column_flags, group_cols, fill),
    )

    is_company = ~F.col("column_name").isin("date", *group_cols)
    counts = {
        c: F.when(is_company, F.zeroifnull(c)) for c in ("n_venues_dropped", "n_filled")
    }
    report = profile.join(
        inference.summarize_cleaning(column_flags, fill), "column_name", "left"
    )
    report = report.withColumns(counts).select(*profile.columns, *counts, "mean_price")
    return report.drop("spark_type")


def clean_wide_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_path: str | None = None,
    max_missing: int = cleaning.MAX_MISSING,
    fill: float | None = 0.0,
) -> DataFrame:
    """Clean price tables in wide format: drop sparse company columns and zero-fill the rest.

    Reads ``csv_path`` if given (a file, or a folder of files with the same header). Otherwise
    cleans ``wide_prices`` per venue: a column dropped for a venue is null in that venue's rows and
    is listed in ``dropped_columns``. Pass ``fill=None`` to keep nulls for later interpolation.
    """
    store = TableStore(spark, output)
    if csv_path:
        return clean_wide_table(
            store, read_wide_csv(spark, csv_path), max_missing, fill
        )
    raw_df = store.save(
        "raw_prices", read_table(spark, data_dir, "wide_prices").distinct()
    )
    sparse_columns_df = store.save(
        "dropped_columns", venues.sparse_columns(raw_df, max_missing)
    )
    return store.save(
        "clean_prices", venues.clean_rows(raw_df, sparse_columns_df, fill)
    )


def clean_wide_table(
    store: TableStore,
    wide_df: DataFrame,
    max_missing: int = cleaning.MAX_MISSING,
    fill: float | None = 0.0,
) -> DataFrame:
    """Clean a table with a day/month/year string column followed by one column per company.

    Saves ``raw_prices`` with normalised column names, its ``column_profile`` and ``clean_prices``.
    """
    raw_df = store.save(
        "raw_prices", cleaning.designate_date(cleaning.normalize_names(wide_df))
    )
    dense_df = cleaning.drop_sparse_series(cleaning.cast_prices(raw_df), max_missing)
    filled_df = (
        dense_df if fill is None else cleaning.fill_constant(dense_df, value=fill)
    )
    clean_df = filled_df.withColumn("date", parse_dmy_date("date"))
    saved = store.save_all(
        column_profile=cleaning.profile_columns(raw_df), clean_prices=clean_df
    )
    return saved["clean_prices"]


def wide_csv_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the wide table to CSV, read it back with the same schema and save it as a table.

    Writes the ``wide_prices_csv`` folder and the ``wide_prices`` table with no loss of precision.
    """
    store = TableStore(spark, output)
    wide_df = read_table(spark, data_dir, "wide_prices")
    price_cols = (finite(name).alias(name) for name in venues.companies(wide_df))
    typed_df = wide_df.select(
        "venue_id", coerce_date("date_text").alias("trade_date"), *price_cols
    )
    folder = store.export("wide_prices_csv", wide_csv_writer(typed_df))
    store.save("wide_prices", read_wide_csv(spark, folder, typed_df.schema))
    return store.load("wide_prices")


def wide_missing_counts(
    spark: SparkSession, data_dir: str, max_missing: int = cleaning.MAX_MISSING
) -> DataFrame:
    """Count missing and distinct prices per venue and column, and flag sparse columns."""
    prices_df = read_table(spark, data_dir, "wide_prices").distinct().drop("date_text")
    return (
        cleaning.profile_columns(prices_df, by=["venue_id"])
        .withColumnRenamed("column_name", "company")
        .withColumn("too_sparse", F.col("n_missing") > max_missing)
        .drop("data_type")
    )


def sector_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the wide table by sector using the company-to-sector mapping.

    Saves ``sector_prices`` partitioned by sector, so :func:`load_sector` can read a single
    partition. Rows without a valid date are saved to ``undated_rows``.
    """
    store = TableStore(spark, output)
    wide_df = read_table(spark, data_dir, "wide_prices")
    prices_df = venues.prices_by_sector(
        wide_df, inputs.load_sector_mapping(spark, data_dir)
    )
    output_df = prices_df.withColumn("folder", folder_name("sector"))
    saved_df, _ = run_concurrently(
        spark,
        lambda: store.save("sector_prices", output_df, partition_by=["folder"]),
        lambda: store.save("undated_rows", venues.undated_rows(wide_df)),
    )
    return saved_df.drop("folder")


def load_sector(store: TableStore, sector: str) -> DataFrame:
    """Load one sector's saved prices, using partition pruning to skip the other sectors."""
    partition_filter = F.col("folder") == folder_name(F.lit(sector))
    return store.load("sector_prices").where(partition_filter).drop("folder")


def venue_sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each venue's sector indices directly from its wide table, with gaps filled."""
    wide_df = read_table(spark, data_dir, "wide_prices")
    return venues.sector_indices(wide_df, inputs.load_sector_mapping(spark, data_dir))
