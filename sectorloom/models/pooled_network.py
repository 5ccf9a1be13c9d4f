"""A single LSTM pooled across all series, trained with data parallelism.

The training samples are hash-partitioned into shards of bounded size. In every epoch each shard
trains a local copy of the global weights for one pass, and Spark averages the copies weighted by
sample count (federated averaging; McMahan et al., 2017). Only that average, a few thousand values,
is collected to the driver. It is checkpointed after every epoch, so an interrupted run can resume.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorloom.functions.aggregates import deterministic_sum
from sectorloom.functions.scalars import inverse_scale
from sectorloom.models import lstm_math, tasks
from sectorloom.models.lstm_math import Weights
from sectorloom.models.network import WEIGHTS_LAYOUT, NetworkSettings
from sectorloom.operators.datasets import NETWORK_INPUTS
from sectorloom.series import Series
from sectorloom.session import get_task_count
from sectorloom.sources.store import TableStore

POOLED_NETWORK_SETTINGS = NetworkSettings(
    max_epochs=5, batch_size=64, learning_rate=0.005
)
SHARD_SAMPLES = 4096


def fit_pooled_network(
    train_df: DataFrame,
    series: Series,
    store: TableStore,
    settings: NetworkSettings = POOLED_NETWORK_SETTINGS,
    *,
    run: str = "",
    shard_samples: int = SHARD_SAMPLES,
) -> Weights:
    """Train on ``x`` and ``y`` for ``max_epochs``, reusing epochs checkpointed for this ``run``."""
    n_shards = max(1, math.ceil(train_df.count() / shard_samples))
    row_hash = F.xxhash64(*series.row_key)
    shard = F.pmod(row_hash, n_shards).cast("int")
    x = F.flatten("x").cast("array<float>")
    samples_df = train_df.select(
        shard.alias("shard"), row_hash.alias("draw"), x.alias("x"), "y"
    )
    shards = samples_df.repartitionById(get_task_count(store.spark), "shard").persist()
    rng = np.random.default_rng(settings.seed)
    weights = Weights.random(len(NETWORK_INPUTS), settings.hidden_size, rng)
    try:
        for epoch in range(1, settings.max_epochs + 1):
            train_epoch = partial(
                _train_averaged_epoch, shards, weights, settings, epoch
            )
            averaged = store.stage(
                f"pooled_lstm_epoch_{epoch}", train_epoch, run
            ).toArrow()
            if len(averaged):
                flat_weights = averaged.sort_by("position")["weight"].to_numpy()
                weights = Weights(flat_weights.astype(np.float32), settings.hidden_size)
    finally:
        shards.unpersist()
    return weights


def _train_averaged_epoch(
    shards: DataFrame, start: Weights, settings: NetworkSettings, epoch: int
) -> DataFrame:
    def train_shard(table: pa.Table) -> tasks.Columns:
        table = table.sort_by("draw")
        x = tasks.to_matrix(table["x"]).reshape(len(table), settings.time_steps, -1)
        rng = np.random.default_rng([settings.seed, epoch, table["shard"][0].as_py()])
        weights = Weights(start.flat.copy(), start.hidden)
        hparams = (
            settings.batch_size,
            settings.learning_rate / math.sqrt(epoch),
            settings.dropout,
        )
        loss = next(
            lstm_math.train_epochs(weights, x, table["y"].to_numpy(), *hparams, rng)
        )
        return tasks.to_single_row(
            n_samples=len(table), loss=loss, weights=weights.flat.astype(float)
        )

    result_schema = tasks.build_result_schema(
        shards, [], "n_samples bigint, loss double, weights array<double>"
    )
    weighted_means = (
        (
            deterministic_sum(F.col(name) * F.col("n_samples")) / F.sum("n_samples")
        ).alias(name)
        for name in ("weight", "loss")
    )
    return (
        tasks.map_groups(shards, ["shard"], train_shard, result_schema)
        .select(
            "n_samples", "loss", F.posexplode("weights").alias("position", "weight")
        )
        .groupBy("position")
        .agg(*weighted_means)
    )


def weights_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Return the weights as a single-row DataFrame with a network table's weight columns."""
    return spark.createDataFrame(
        pa.table(tasks.to_single_row(**weights.to_columns())), WEIGHTS_LAYOUT
    )


def score_pooled(samples_df: DataFrame, weights: Weights, series: Series) -> DataFrame:
    """Return ``actual`` and ``predicted`` for every sample, in the original units of its series."""
    inputs_df = samples_df.select(
        *series.row_key,
        F.col(series.value).alias("actual"),
        F.element_at("scale_means", -1).alias("mean"),
        F.element_at("scale_sds", -1).alias("sd"),
        F.flatten("x").alias("x"),
    )

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = (
                batch["x"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), -1, len(NETWORK_INPUTS))
            )
            yield batch.drop_columns("x").append_column(
                "z", lstm_math.predict(weights, x)
            )

    scored_df = inputs_df.mapInArrow(
        predict_batches,
        tasks.build_result_schema(inputs_df, inputs_df.columns[:-1], "z double"),
    )
    predicted = inverse_scale("z", "mean", "sd")
    return scored_df.select(*series.row_key, "actual", predicted.alias("predicted"))
