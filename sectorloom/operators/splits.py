"""Split each series into training and holdout sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorloom.functions import rolling
from sectorloom.functions.scalars import fraction_of_count
from sectorloom.series import Series
from sectorloom.session import repartition_across_cores

TRAIN_FRACTION = 0.8
SPLIT_SEED = 42


def split_by_time(
    df: DataFrame,
    series: Series,
    train_fraction: float = TRAIN_FRACTION,
    lead_in: int = 0,
) -> DataFrame:
    """Add ``sample_no`` and ``is_train``, true for the first ``floor(train_fraction * n)`` samples.

    The first ``lead_in`` rows only provide lookback for later samples and don't count as samples.
    They have ``sample_no <= 0`` and belong to the training period.
    """
    sample_no = rolling.row_number(series).cast("long") - lead_in
    n_samples = F.greatest(rolling.row_count(series) - lead_in, F.lit(0))
    is_train = sample_no <= fraction_of_count(n_samples, train_fraction)
    return df.withColumns({"sample_no": sample_no, "is_train": is_train})


def split_by_quartile(
    df: DataFrame,
    series: Series,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add ``label_bin`` and ``is_train``, sampling ``ceil(train_fraction * size)`` rows per bin.

    The split is stratified by the distinct quartiles of the series' value, so both sets cover its
    full range. Sampling uses a hash of the seed and row key, so the result is independent of the
    cluster, the row order and any other series.
    """
    value = F.col(series.value)
    min_value, q25, q50, q75 = (F.col("_cuts")[i] for i in range(4))
    exceeds_edge = [
        (value > edge) & (edge > prev_edge)
        for prev_edge, edge in ((min_value, q25), (q25, q50), (q50, q75))
    ]
    sampling_hash = F.md5(F.concat_ws("|", F.lit(seed), *series.row_key))
    bin_series = Series((*series.keys, "label_bin"), "_draw", series.value)
    n_train = fraction_of_count(
        rolling.row_count(bin_series), train_fraction, upward=True
    )
    return (
        repartition_across_cores(df, series.keys)
        .withColumn(
            "_cuts", F.percentile(value, [0.0, 0.25, 0.5, 0.75]).over(series.whole)
        )
        .withColumns(
            {
                "label_bin": 1 + sum(flag.cast("int") for flag in exceeds_edge),
                "_draw": sampling_hash,
            }
        )
        .withColumn("is_train", rolling.row_number(bin_series) <= n_train)
        .drop("_cuts", "_draw")
    )


def build_walk_forward_folds(df: DataFrame, series: Series) -> DataFrame:
    """Build yearly folds: each row is test data in its ``test_year`` and training data in later ones.

    The first year of a series has no training data, so it gets no fold. On test rows, ``n_train``
    is the number of training rows in that fold.
    """
    year = F.year(series.time)
    year_window = Window.partitionBy(*series.keys).orderBy(year)
    fold_columns = {
        "n_train": F.count("*").over(
            year_window.rangeBetween(Window.unboundedPreceding, -1)
        ),
        "_years": F.collect_set(year).over(series.whole),
    }
    return (
        df.withColumns(fold_columns)
        .withColumn("test_year", F.explode("_years"))
        .where(
            (F.col("test_year") >= year) & (F.col("test_year") > F.array_min("_years"))
        )
        .withColumn("is_train", year < F.col("test_year"))
        .drop("_years")
    )


def get_training_rows(split: DataFrame) -> DataFrame:
    """Return the rows marked for training."""
    return split.where("is_train")


def get_holdout_rows(split: DataFrame) -> DataFrame:
    """Return the rows held out from training."""
    return split.where(~F.col("is_train"))


def exclude_training_rows(
    df: DataFrame, train: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Remove the rows that appear in a separately sampled training table, using an anti join."""
    return df.join(train, list(row_key), "anti")


def count_split_rows(split: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the training rows (``n_train``) and test rows (``n_test``) per series."""
    return split.groupBy(*keys).agg(
        F.count_if("is_train").alias("n_train"),
        F.count_if(~F.col("is_train")).alias("n_test"),
    )
