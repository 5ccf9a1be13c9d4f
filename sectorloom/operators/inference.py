"""Infer the schema of a wide table read as strings, and clean the table by group.

Types are inferred from all rows in a single aggregation that also profiles the table. Only the
profile, with one row per column, is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorloom.functions import text
from sectorloom.functions.scalars import column
from sectorloom.operators import cleaning, sheets
from sectorloom.operators.joins import lookup_join
from sectorloom.session import get_task_count

SPARK_TYPES = {"logical": "boolean", "numeric": "double", "character": "string"}


def profile_string_columns(raw_df: DataFrame) -> DataFrame:
    """Return the position, type class, counts and inferred ``spark_type`` of each string column.

    A column is ``logical`` if all values are missing, ``numeric`` if all non-missing values are
    finite decimal numbers, and ``character`` otherwise. Integer columns become longs so that IDs
    do not lose precision.
    """
    sheet_id = F.lit(0).alias("sheet_id")
    headers = raw_df.sparkSession.range(1).select(F.posexplode(F.lit(raw_df.columns)))
    cells = raw_df.select(F.posexplode(F.array(*map(column, raw_df.columns))))
    column_no = (F.col("pos") + 1).alias("column_no")
    profile = sheets.profile_columns(
        headers.select(sheet_id, column_no, F.col("col").alias("column_name")),
        cells.select(
            sheet_id,
            column_no,
            F.ifnull(_normalize_cell("col"), F.lit("")).alias("text"),
        ),
        is_whole=F.every(
            (F.col("text") == "") | F.isnotnull(F.col("text").try_cast("long"))
        ),
    )
    type_map = F.create_map(
        *(F.lit(name) for pair in SPARK_TYPES.items() for name in pair)
    )
    is_long = (F.col("data_type") == "numeric") & F.col("is_whole")
    spark_type = F.when(is_long, "bigint").otherwise(type_map[F.col("data_type")])
    return profile.withColumn("spark_type", spark_type).drop("sheet_id", "is_whole")


def with_inferred_types(raw_df: DataFrame, profile: DataFrame) -> DataFrame:
    """Cast columns to the types from :func:`profile_string_columns`; missing values become null."""
    types = dict(profile.select("column_name", "spark_type").collect())
    return raw_df.select(
        *(
            _normalize_cell(name).cast(types[name]).alias(name)
            for name in raw_df.columns
        )
    )


def flag_sparse_columns(
    prices: DataFrame, group_cols: Sequence[str], max_missing: int
) -> DataFrame:
    """Count and sum prices by group and company, flagging those with over ``max_missing`` nulls."""
    return (
        cleaning.unpivot_prices(prices, group_cols)
        .groupBy(*map(column, group_cols), "company")
        .agg(
            F.count("price").alias("n_prices"),
            F.count_if(F.isnull("price")).alias("n_missing"),
            F.zeroifnull(F.sum("price")).alias("total"),
        )
        .withColumn("is_dropped", F.col("n_missing") > max_missing)
    )


def clean_groups(
    wide_df: DataFrame,
    column_stats: DataFrame,
    group_cols: Sequence[str],
    fill_value: float | None,
) -> DataFrame:
    """Select ``date``, the group columns and the companies retained by at least one group.

    Missing prices are replaced with ``fill_value``, if given. A company's column is set to null in
    the groups where it is flagged as dropped.
    """
    retained = (
        column_stats.where(~F.col("is_dropped")).select("company").distinct().collect()
    )
    companies = sorted((name for (name,) in retained), key=wide_df.columns.index)
    filled = (
        wide_df
        if fill_value is None
        else cleaning.fill_constant(wide_df, companies, fill_value)
    )
    if group_cols:
        # A struct join key compares its fields null-safely, so rows with a null group still match.
        group_key = F.struct(*map(column, group_cols)).alias("_group")
        dropped = column_stats.where("is_dropped").groupBy(group_key)
        dropped = dropped.agg(F.collect_list("company").alias("_dropped"))
        salt = F.pmod(
            F.xxhash64(*map(column, filled.columns)),
            get_task_count(wide_df.sparkSession),
        )
        filled = lookup_join(
            filled.select("*", group_key), dropped, ["_group"], salt, "left"
        )
        is_dropped = {
            c: F.array_contains("_dropped", c).eqNullSafe(True) for c in companies
        }
        filled = filled.withColumns(
            {c: F.when(~is_dropped[c], column(c)) for c in companies}
        )
    return filled.select("date", *map(column, [*group_cols, *companies]))


def summarize_cleaning(column_stats: DataFrame, fill_value: float | None) -> DataFrame:
    """Return each company's dropped group count, filled cell count and mean price.

    The filled cell count and the mean cover only the groups in which the company is retained.
    """

    def sum_retained(name: str) -> Column:
        return F.sum(F.when(~F.col("is_dropped"), F.col(name)).otherwise(0))

    n_filled = (
        F.lit(0).cast("long") if fill_value is None else sum_retained("n_missing")
    )
    mean = F.try_divide(
        sum_retained("total") + (fill_value or 0) * n_filled,
        sum_retained("n_prices") + n_filled,
    )
    return column_stats.groupBy(F.col("company").alias("column_name")).agg(
        F.count_if("is_dropped").alias("n_venues_dropped"),
        n_filled.alias("n_filled"),
        mean.alias("mean_price"),
    )


def _normalize_cell(name: str) -> Column:
    trimmed = F.btrim(column(name), F.lit(text.PADDING_CHARS))
    return F.when(~text.is_missing_text(trimmed), trimmed)
