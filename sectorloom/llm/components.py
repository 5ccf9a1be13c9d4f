"""Connected components of an edge list, computed using only joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sectorloom.sources.store import TableStore


def find_connected_components(pairs_df: DataFrame, store: TableStore) -> DataFrame:
    """Return ``node, root`` for every non-root node in each connected component.

    ``pairs_df`` has two id columns, and a component's root is its smallest id. Each iteration points
    every node at its grandparent (its smallest neighbour's smallest neighbour) and reattaches its
    other smaller neighbours there, until only star graphs remain (based on Kiveris et al., 2014).
    Both sides of every join are materialized, so Spark can split partitions skewed by high-degree nodes.
    """
    node, lower = F.col("node"), F.col("lower")
    endpoints = F.greatest(*pairs_df.columns).alias("node"), F.least(
        *pairs_df.columns
    ).alias("lower")
    edges_df = store.save(
        "edges", pairs_df.select(*endpoints).where(node != lower).distinct()
    )
    while True:
        parents_df = store.save(
            "parents", edges_df.groupBy("node").agg(F.min(lower).alias("parent"))
        )
        ancestors_df = edges_df.join(parents_df, "node")
        ancestors_df = ancestors_df.join(
            parents_df.toDF("parent", "grandparent"), "parent", "left"
        )
        is_non_parent_edge = lower != F.col("parent")
        observation = Observation()
        n_updates = F.count_if(is_non_parent_edge | F.col("grandparent").isNotNull())
        updated_edges_df = ancestors_df.observe(
            observation, n_updates.alias("moves")
        ).select(
            F.when(is_non_parent_edge, lower).otherwise(node).alias("node"),
            F.coalesce("grandparent", "parent").alias("lower"),
        )
        edges_df = store.save("edges", updated_edges_df)
        if not observation.get["moves"]:
            return parents_df.toDF("node", "root")
