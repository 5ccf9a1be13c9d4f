"""Profile and clean typed tables, mainly wide tables with one price column per company."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorloom.functions import text
from sectorloom.functions.scalars import all_of, column, finite, is_finite

# Allow up to a leap year's worth of missing prices before dropping a company as too sparse.
MAX_MISSING = 366


def _float_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def normalize_names(wide: DataFrame) -> DataFrame:
    """Lowercase the column names and replace each run of whitespace with one underscore."""
    names = [text.normalize_header(name) for name in wide.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"several columns would be named {', '.join(duplicates)}")
    return wide.toDF(*names)


def designate_date(wide: DataFrame, name: str = "date") -> DataFrame:
    """Rename the first column, which holds the date regardless of its header in the export."""
    return wide.toDF(name, *wide.columns[1:])


def cast_prices(wide: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast all columns except the first and ``keep`` to double; non-finite values become null."""

    def cast_price(col: Column, dtype: str) -> Column:
        return (
            text.parse_number(F.trim(col))
            if dtype == "string"
            else finite(col.cast("double"))
        )

    prices = {
        name: cast_price(column(name), dtype)
        for name, dtype in wide.dtypes[1:]
        if name not in keep
    }
    return wide.withColumns(prices)


def _explode_cells(
    df: DataFrame, keep: Sequence[str], cells: Sequence[Column]
) -> DataFrame:
    """Explode ``cells`` into one row per struct. Unlike ``unpivot``, this keeps partitioning."""
    return df.select(*map(column, keep), F.inline(F.array(*cells)))


def unpivot_prices(
    wide: DataFrame, id_cols: Sequence[str], companies: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot non-ID columns, or only ``companies``, to ``company, price`` rows, keeping nulls."""
    requested = set(wide.columns if companies is None else companies).difference(
        id_cols
    )
    price_cols = [name for name in wide.columns if name in requested]
    if not price_cols:
        null_struct = F.lit(None).cast("struct<company: string, price: double>")
        return _explode_cells(wide, id_cols, [null_struct]).limit(0)
    cells = [
        F.struct(
            F.lit(name).alias("company"),
            finite(column(name).try_cast("double")).alias("price"),
        )
        for name in price_cols
    ]
    return _explode_cells(wide, id_cols, cells)


def _unpivot_cells(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot to ``by, column_name, number, text``; missing values are null in the last two."""
    float_cols = _float_columns(df)
    null_number = F.lit(None).cast("double")
    null_text = F.lit(None).cast("string")
    cells = [
        F.struct(
            F.lit(name).alias("column_name"),
            (finite(name).cast("double") if name in float_cols else null_number).alias(
                "number"
            ),
            (null_text if name in float_cols else column(name).cast("string")).alias(
                "text"
            ),
        )
        for name in df.columns
        if name not in by
    ]
    return _explode_cells(df, by, cells)


def missing_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count null, NaN and infinite values per column and ``by`` group."""
    is_missing = F.isnull("number") & F.isnull("text")
    long_df = _unpivot_cells(df, by)
    return long_df.groupBy(*by, "column_name").agg(
        F.count_if(is_missing).alias("n_missing")
    )


def profile_columns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each column's type and row, missing and exact distinct (including null) counts."""
    is_missing = F.isnull("number") & F.isnull("text")
    dtype_map = F.create_map(*(F.lit(item) for pair in df.dtypes for item in pair))
    return (
        _unpivot_cells(df, by)
        .groupBy(*by, "column_name", "number", "text")
        .count()
        .groupBy(*by, "column_name")
        .agg(
            dtype_map[F.col("column_name")].alias("data_type"),
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_missing, F.col("count")).otherwise(0)).alias("n_missing"),
            F.count("*").alias("n_distinct"),
        )
    )


def drop_sparse_series(
    wide: DataFrame, max_missing: int = MAX_MISSING, keep: Sequence[str] = ("date",)
) -> DataFrame:
    """Drop columns with more than ``max_missing`` missing values, except those in ``keep``.

    The output schema depends on the data, so this eagerly collects up to one count per column.
    """
    sparse_counts = (
        missing_counts(wide).where(F.col("n_missing") > max_missing).collect()
    )
    cols_to_drop = {row.column_name for row in sparse_counts}.difference(keep)
    return wide.select(
        *(column(name) for name in wide.columns if name not in cols_to_drop)
    )


def fill_constant(
    df: DataFrame, columns: Sequence[str] | None = None, value: float = 0.0
) -> DataFrame:
    """Fill null and non-finite values in ``columns`` (default: all float columns) with ``value``.

    Downstream steps treat filled values as real prices and can no longer interpolate them.
    """
    names = _float_columns(df) if columns is None else columns
    return df.withColumns(
        {name: F.coalesce(finite(name), F.lit(value)) for name in names}
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column."""
    not_null = [F.isnotnull(column(name)) for name in df.columns]
    return df.where(
        all_of(not_null + [~F.isnan(column(name)) for name in _float_columns(df)])
    )


def drop_infinite(df: DataFrame) -> DataFrame:
    """Drop rows with an infinite value in any column."""
    not_inf = (
        F.isnull(column(c)) | F.isnan(column(c)) | is_finite(c)
        for c in _float_columns(df)
    )
    return df.where(all_of(not_inf))


def drop_invalid_rows(df: DataFrame) -> DataFrame:
    """Combine :func:`drop_incomplete` and :func:`drop_infinite` using one predicate per column."""
    float_cols = _float_columns(df)
    is_valid = (
        is_finite(c) if c in float_cols else F.isnotnull(column(c)) for c in df.columns
    )
    return df.where(all_of(is_valid))
