"""Jobs that prepare the index series for modelling: scaling, sequences, labels and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorloom.operators import datasets, splits
from sectorloom.operators.datasets import TIME_STEPS
from sectorloom.operators.splits import SPLIT_SEED, TRAIN_FRACTION
from sectorloom.plans import inputs
from sectorloom.series import INDEX
from sectorloom.sources.store import TableStore

__all__ = [
    "scaler_stats",
    "sequence_dataset",
    "train_only_scaling",
    "chronological_split",
    "stratified_split",
    "next_day_training_table",
]


def scaler_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute per-series means and standard deviations for scaling the network inputs and target.

    Saves ``scaler_stats``.
    """
    features = datasets.build_network_inputs(inputs.levels(spark, data_dir), INDEX)
    return TableStore(spark, output).save(
        "scaler_stats", datasets.compute_scaling_stats(features, INDEX)
    )


def sequence_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    time_steps: int = TIME_STEPS,
) -> DataFrame:
    """Build scaled input sequences for every series, each labelled with the next row's level.

    Saves ``sequence_samples`` and the per-series ``sequence_scaling``, and returns the samples
    with one row per time step.
    """
    features = datasets.build_network_inputs(inputs.levels(spark, data_dir), INDEX)
    scaled_features = datasets.drop_zero_variance_series(
        datasets.standardize(features, INDEX)
    )
    samples = datasets.build_sliding_windows(scaled_features, INDEX, time_steps)
    scaling_stats = features.groupBy(*INDEX.keys).agg(
        F.avg(INDEX.value).alias("target_mean"),
        F.stddev_samp(INDEX.value).alias("target_sd"),
        F.lit(list(datasets.NETWORK_INPUTS)).alias("feature_names"),
    )
    saved_tables = TableStore(spark, output).save_all(
        sequence_samples=samples.select(*INDEX.row_key, "x", "y"),
        sequence_scaling=scaling_stats,
    )
    return datasets.explode_sequences(saved_tables["sequence_samples"], INDEX)


def train_only_scaling(
    spark: SparkSession,
    data_dir: str,
    time_steps: int = TIME_STEPS,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Standardise each series using only training period statistics to avoid data leakage.

    Series with no training samples are dropped.
    """
    features = datasets.build_network_inputs(inputs.levels(spark, data_dir), INDEX)
    is_training_sample = F.col("is_train") & (F.col("sample_no") > 0)
    return (
        splits.split_by_time(features, INDEX, train_fraction, lead_in=time_steps)
        .withColumn("can_train", F.bool_or(is_training_sample).over(INDEX.whole))
        .transform(datasets.standardize, INDEX, fit_on=F.col("is_train"))
        .where("can_train")
        .select(*INDEX.row_key, "is_train", *datasets.SCALED_INPUT_COLUMNS, "z_level")
    )


def chronological_split(
    spark: SparkSession,
    data_dir: str,
    time_steps: int = TIME_STEPS,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Split each series' sequence samples into an earlier training set and a later test set."""
    features = datasets.build_network_inputs(inputs.levels(spark, data_dir), INDEX)
    split = splits.split_by_time(features, INDEX, train_fraction, lead_in=time_steps)
    return split.where(F.col("sample_no") > 0).select(
        *INDEX.row_key, "sample_no", "is_train"
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Split each series' feature rows using seeded sampling stratified by label quartile.

    Saves ``training_rows`` and ``holdout_rows``. Every feature row is in exactly one of them.
    """
    split = splits.split_by_quartile(
        inputs.features(spark, data_dir), INDEX, train_fraction, seed
    ).persist()
    try:
        train, holdout = (
            TableStore(spark, output)
            .save_all(
                training_rows=splits.get_training_rows(split),
                holdout_rows=splits.get_holdout_rows(split),
            )
            .values()
        )
    finally:
        split.unpersist()
    return train.union(holdout).select(*INDEX.row_key, "label_bin", "is_train")


def next_day_training_table(
    spark: SparkSession, data_dir: str, horizon: int = 1
) -> DataFrame:
    """Build numeric random forest features, labelled with a future level to avoid target leakage."""
    return datasets.build_forecast_examples(
        inputs.levels(spark, data_dir), INDEX, horizon
    )
