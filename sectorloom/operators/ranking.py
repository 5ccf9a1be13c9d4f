"""Rank and select rows within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorloom.functions import rolling
from sectorloom.series import Series


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, along with any ``extra_aggs`` for the group.

    Uses an aggregation rather than a window, so each task shuffles only one row per key and
    streaming DataFrames are supported.
    """
    payload_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *payload_cols)).alias("_last"), *extra_aggs
    )
    return latest.select(*keys, "_last.*", *latest.columns[len(keys) + 1 :])


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str,
    top: int | None = None,
) -> DataFrame:
    """Number each group's rows from 1 by ``order``, keeping only the first ``top`` if given.

    Spark applies the ``top`` limit in each task before the shuffle, so groups can be arbitrarily
    large when it is set.
    """
    df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return df if top is None else df.where(F.col(rank_col) <= top)


def rank_importance(
    importance: DataFrame,
    keys: Sequence[str],
    by: str = "importance",
    top: int | None = None,
) -> DataFrame:
    """Add ``feature_rank`` by descending importance, breaking ties by feature name."""
    return rank_within_groups(
        importance, keys, [F.desc(by), "feature"], "feature_rank", top
    )


def get_top_features(
    importance: DataFrame, keys: Sequence[str], by: str = "importance", top: int = 10
) -> DataFrame:
    """Return the ``top`` most important features of each model, with their ranks."""
    return rank_importance(importance, keys, by, top)


def flag_best(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``is_best``, which is true only for the first row of each group by ``order``."""
    ranked = rank_within_groups(df, keys, order, "_place")
    return ranked.withColumn("is_best", F.col("_place") == 1).drop("_place")


def preview_series(df: DataFrame, series: Series, limit: int = 6) -> DataFrame:
    """Return the first ``limit`` rows of each series, with its total row count and last date."""
    return df.select(
        *series.keys,
        rolling.row_number(series).alias("row_no"),
        series.time,
        series.value,
        rolling.row_count(series).alias("n_rows"),
        F.max(series.time).over(series.whole).alias("last_date"),
    ).where(F.col("row_no") <= limit)
