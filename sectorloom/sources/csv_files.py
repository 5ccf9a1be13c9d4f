"""CSV I/O for wide tables with a shared header and folders of exports with per-file headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.types import StructType

from sectorloom.functions.text import MISSING_TEXT, folder_name, quote_field
from sectorloom.session import get_task_count
from sectorloom.sources.tables import stream_reader

CSV_DIALECT = {"header": True, "nullValue": MISSING_TEXT, "escape": '"'}
CELLS_PER_FILE = 1_000_000


def read_wide_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    as_text: bool = False,
) -> DataFrame:
    """Read CSV files with a shared header, which must match ``schema``.

    Without a schema, Spark infers the types, or reads all columns as strings if ``as_text`` is set.
    """
    reader = spark.read.options(**CSV_DIALECT, enforceSchema=False, mode="FAILFAST")
    return reader.csv(path, schema=schema, inferSchema=schema is None and not as_text)


def wide_csv_writer(wide_df: DataFrame) -> DataFrameWriter:
    """Return a writer whose output round-trips via :func:`read_wide_csv`, including whitespace."""
    return wide_df.write.format("csv").options(
        **CSV_DIALECT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file path and split offset."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def parse_sheet_id(file_path: Column) -> Column:
    """Parse a sheet ID from the digits in a file name.

    For example, ``prices-2024-01-31.csv`` sorts after ``prices-17.csv``. A file without a parseable
    number gets a negative hash of its path, so it is treated as older than all numbered files.
    """
    strip_pattern = r"(?i)\.csv.*|%[0-9a-f]{2}|(?!\A-\d)\D"
    id_text = F.regexp_replace(F.substring_index(file_path, "/", -1), strip_pattern, "")
    return F.coalesce(
        id_text.try_cast("long"), F.xxhash64(file_path).bitwiseOR(-(2**63))
    )


def number_lines(located: DataFrame) -> DataFrame:
    """Assign per-file line numbers to the output of :func:`with_source_metadata`.

    Returns ``sheet_id, line_no, line_text, file_name``. Lines are numbered within each input split
    and offset by the line count of the file's preceding splits, so large files can be read in
    parallel. The job fails if two files have the same sheet ID.
    """
    split_window = Window.partitionBy("file", "split").orderBy("_read_order")
    sheet_window = Window.partitionBy("sheet_id").orderBy("file", "split")
    duplicate_id_message = F.concat(F.lit("another file has the sheet id of "), "file")
    is_first_file = F.first("file").over(sheet_window) == F.col("file")
    lines_before = F.sum("count").over(sheet_window) - F.col("count")
    offset = F.when(is_first_file, lines_before).otherwise(
        F.raise_error(duplicate_id_message)
    )
    encoded_name = F.substring_index("file", "/", -1)
    splits_df = (
        located.groupBy("file", "split")
        .count()
        .withColumn("sheet_id", parse_sheet_id(F.col("file")))
        .withColumn("offset", offset)
        .withColumn(
            "file_name", F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
        )
    )
    line_no = (F.col("offset") + F.row_number().over(split_window)).cast("int")
    return (
        located.withColumn("_read_order", F.monotonically_increasing_id())
        .join(splits_df, ["file", "split"])
        .select("sheet_id", line_no.alias("line_no"), "line_text", "file_name")
    )


def read_sheet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV exports with differing schemas as a DataFrame of numbered lines."""
    return number_lines(with_source_metadata(spark.read.text(folder, lineSep="\n")))


def stream_sheet_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a folder's CSV lines with source metadata; callers number them per micro-batch."""
    return with_source_metadata(
        stream_reader(spark, files_per_batch).text(folder, lineSep="\n")
    )


def sector_sheet_writer(
    df: DataFrame, columns_df: DataFrame, cells_per_file: int = CELLS_PER_FILE
) -> DataFrameWriter:
    """Return a writer for CSV text partitioned by sector, with its companies as the header.

    Spark's CSV writer uses the same header for all partitions, so the lines are built manually.
    Wide sectors are distributed across tasks by date, and every file starts with the header.
    """
    n_tasks = get_task_count(df.sparkSession)
    period = F.floor(F.unix_date("trade_date") * (F.col("n_columns") / cells_per_file))
    assigned_df = df.withColumn(
        "task", F.pmod(F.hash("sector") + period, n_tasks).cast("int")
    )
    prices = F.array_join(F.col("prices").cast("array<string>"), ",", MISSING_TEXT)
    body_df = assigned_df.select(
        "sector",
        "task",
        "trade_date",
        F.concat_ws(",", "trade_date", prices).alias("line"),
    )

    names = F.sort_array(
        F.collect_list(F.struct("place", quote_field("company").alias("name")))
    )
    headers_df = (
        columns_df.groupBy("sector")
        .agg(F.concat_ws(",", F.lit("Date"), names["name"]).alias("line"))
        .join(assigned_df.select("sector", "task").distinct(), "sector")
    )
    return (
        body_df.unionByName(headers_df, allowMissingColumns=True)
        .repartitionById(n_tasks, "task")
        .withColumn("sector", folder_name("sector"))
        .sortWithinPartitions("sector", F.asc_nulls_first("trade_date"))
        .select("sector", "line")
        .write.format("text")
        .partitionBy("sector")
    )
