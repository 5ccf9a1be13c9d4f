"""Scoring and audit jobs for externally trained forests and networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorloom.models import network, node_forest
from sectorloom.operators import datasets
from sectorloom.operators.indicators import clean_series, build_feature_table
from sectorloom.operators.ranking import get_top_features
from sectorloom.plans import inputs
from sectorloom.series import INDEX
from sectorloom.sources.store import TableStore
from sectorloom.sources.tables import read_table

__all__ = [
    "saved_forest_scores",
    "saved_forest_top_features",
    "saved_forest_permutation",
    "saved_network_scores",
    "saved_network_rollout",
]


def _load_forests_and_examples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the node table and build examples for only the series that have a forest."""
    nodes = read_table(spark, data_dir, "forest_nodes")
    levels = clean_series(read_table(spark, data_dir, "index_levels"), INDEX)
    levels = levels.join(nodes.select("index_id").distinct(), "index_id")
    return nodes, datasets.build_same_day_examples(
        build_feature_table(levels, INDEX), INDEX
    )


def saved_forest_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every feature row with its series' imported forest.

    Saves ``forest_scores``.
    """
    nodes, examples = _load_forests_and_examples(spark, data_dir)
    return TableStore(spark, output).save(
        "forest_scores", node_forest.score(examples, nodes, INDEX)
    )


def saved_forest_top_features(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Rank each imported forest's features by total split gain (reduction in squared error)."""
    gains = node_forest.gain_importance(
        read_table(spark, data_dir, "forest_nodes"), INDEX.keys
    )
    top_features = get_top_features(gains, INDEX.keys, by="total_gain", top=top)
    return top_features.select(
        *INDEX.keys, "feature_rank", "feature", "total_gain", "importance"
    )


def saved_forest_permutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance for imported forests by rotating each feature across days."""
    nodes, examples = _load_forests_and_examples(spark, data_dir)
    return node_forest.rotation_audit(examples, nodes, INDEX)


def saved_network_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every sequence with its series' imported LSTM, in index points.

    Saves ``network_scores``, and ``skipped_networks`` with the reason each was skipped.
    """
    networks = read_table(spark, data_dir, "saved_networks")
    network_inputs = datasets.build_network_inputs(
        inputs.levels(spark, data_dir), INDEX
    )
    validated = networks.select(*INDEX.keys, network.network_problem().alias("problem"))
    saved = TableStore(spark, output).save_all(
        network_scores=network.score(network_inputs, networks, INDEX),
        skipped_networks=validated.dropna(),
    )
    return saved["network_scores"]


def saved_network_rollout(
    spark: SparkSession, data_dir: str, horizon: int = 5
) -> DataFrame:
    """Forecast autoregressively with each imported LSTM, one trading week ahead by default."""
    levels = clean_series(read_table(spark, data_dir, "index_levels"), INDEX)
    recent = network.recent_levels(levels, INDEX)
    networks = read_table(spark, data_dir, "saved_networks")
    return network.roll_forward(
        recent.where(network.can_start()), networks, INDEX.keys, horizon
    )
