"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

SCHEMAS = {
    "price_quotes": (
        "quote_id bigint, company string, trade_date date, price double, received_at timestamp_ntz"
    ),
    "trading_days": "trade_date date",
    "sector_members": "company string, sector string",
    "sheet_lines": "sheet_id bigint, line_no int, line_text string",
    "wide_prices": "venue_id bigint, date_text string",
    "index_levels": "index_id bigint, trade_date date, index_level double",
    "model_runs": (
        "run_id bigint, index_id bigint, model_kind string, started_at timestamp_ntz, "
        "target_mean double, target_sd double, "
        "losses array<struct<train_loss: double, val_loss: double>>, error_text string"
    ),
    "run_forecasts": "run_id bigint, trade_date date, raw_forecast double",
    "forest_nodes": (
        "index_id bigint, tree_no int, node_no bigint, feature string, threshold double, "
        "leaf_value double, gain double"
    ),
    "saved_networks": (
        "index_id bigint, hidden_size int, w_input array<double>, w_hidden array<double>, "
        "gate_bias array<double>, w_output array<double>, output_bias double, "
        "scale_means array<double>, scale_sds array<double>"
    ),
}

# These tables also have one column per company, so their full schema is read from the files.
DYNAMIC_SCHEMA_TABLES = {"wide_prices"}


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    reader = (
        spark.read
        if name in DYNAMIC_SCHEMA_TABLES
        else spark.read.schema(SCHEMAS[name])
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader limited to ``files_per_batch`` files per micro-batch, if set."""
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's existing and newly added files."""
    reader = stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    # The file source requires a plain path to be a folder; a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def list_table_files(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """List ``path, length, modificationTime`` for the tables' files without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load([f"{data_dir}/{name}.parquet" for name in names]).drop("content")


def get_table_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint that changes when a table file is added, removed or rewritten."""
    return fingerprint_files(list_table_files(spark, data_dir, *names))


def fingerprint_files(files: DataFrame) -> str:
    """Compute an order-independent hash of a file listing from :func:`list_table_files`."""
    return files.select(
        F.hex(F.zeroifnull(F.bit_xor(F.xxhash64(*files.columns))))
    ).first()[0]


def read_files(files: DataFrame, name: str) -> DataFrame:
    """Read only the listed files of an input table."""
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
        for (path,) in files.select("path").collect()
    ]
    return files.sparkSession.read.schema(SCHEMAS[name]).parquet(*paths)


def validate_schema(df: DataFrame, expected_ddl: str, name: str) -> None:
    """Raise :class:`SchemaError` listing any expected columns that are missing or mistyped."""
    actual = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual.get(field.name, 'absent')}, not {field.dataType.simpleString()}"
        for field in StructType.fromDDL(expected_ddl)
        if actual.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{name}: " + "; ".join(mismatches))


def validate_table_schemas(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Validate input tables against their declared schemas before processing starts."""
    for name in names:
        validate_schema(
            spark.read.parquet(f"{data_dir}/{name}.parquet"), SCHEMAS[name], name
        )
