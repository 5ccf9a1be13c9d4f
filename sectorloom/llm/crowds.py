"""Prefix filtering for oversized buckets, to generate candidates without an all-pairs comparison.

With shingles sorted in a global order, rarest first, the weighted overlap of two documents is at
most the weight each has remaining from their first common shingle onward. Each shingle of a
document therefore has a ``limit``: the maximum weight of a candidate that could still reach the
threshold if this were their first common shingle. Only a short prefix has a limit that any
candidate can satisfy (Xiao et al., 2008). Pages that share a template but differ too much have only
unique content in their prefixes, and produce no candidates. The filter has no false negatives.

Results have the columns ``tile, doc_id``; documents in the same tile are to be compared pairwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorloom.llm.frequencies import ShingleFrequencies, IdfWeighting
from sectorloom.sources.store import TableStore

PREFIX_SCHEMA = (
    "doc_id long, room long, weight double, centrality double, "
    "shingle array<long>, limit array<double>"
)


def prefixes(
    texts: DataFrame,
    weighting: IdfWeighting,
    shared_freqs: ShingleFrequencies,
    threshold: float,
) -> DataFrame:
    """Compute each document's total weight, mean shingle frequency, and prefix with its limits.

    ``shared_freqs`` holds the frequencies of shingles that occur in more than one of these
    documents. All other shingles are dropped from the prefixes.
    """

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lookup, rows = shared_freqs.of(batch), []
            doc_freqs = np.append(lookup.to_numpy(), 1)
            for bag in weighting.bags(batch):
                n = doc_freqs[lookup.index.get_indexer(bag.shingles)]
                weights = bag.counts * bag.idf
                by_freq_desc = np.lexsort((bag.shingles, -n))
                remaining = np.cumsum(weights[by_freq_desc])
                limit = remaining * (1 + threshold) / threshold - remaining[-1]
                in_prefix = (limit >= threshold * remaining[-1]) & (n[by_freq_desc] > 1)
                prefix = bag.shingles[by_freq_desc[in_prefix]], limit[in_prefix]
                rows.append((remaining[-1], n @ weights / remaining[-1], *prefix))
            columns = [batch["doc_id"], batch["room"], *map(pa.array, zip(*rows))]
            yield pa.record_batch(
                columns, [field.split()[0] for field in PREFIX_SCHEMA.split(",")]
            )

    return texts.mapInArrow(compute_prefixes, PREFIX_SCHEMA).where(
        F.size("shingle") > 0
    )


def build_hub_tiles(
    prefix_df: DataFrame, tile_capacity: int, store: TableStore
) -> DataFrame:
    """Build tiles that pair each document with its most central candidate (its hub).

    This merges a set of near-duplicates into one cluster using a single copy of each document.
    """
    entries = _explode_prefixes(prefix_df)
    most_central = F.max(F.struct("centrality", "doc_id", "weight", "limit")).alias(
        "hub"
    )
    hubs = store.save("hubs", entries.groupBy("shingle").agg(most_central))
    is_candidate = _within_weight_limits("hub.weight", "hub.limit") & (
        F.col("doc_id") != F.col("hub.doc_id")
    )
    hubs_by_doc = (
        entries.join(hubs, "shingle").where(is_candidate).groupBy("doc_id", "room")
    )
    candidates = store.save(
        "guests", hubs_by_doc.agg(F.max("hub")["doc_id"].alias("group"))
    )
    anchors = candidates.select("group", F.col("group").alias("doc_id")).distinct()
    return _assign_tiles(anchors, candidates, tile_capacity, store)


def build_remaining_tiles(
    prefix_df: DataFrame, roots: DataFrame, tile_capacity: int, store: TableStore
) -> DataFrame | None:
    """Build tiles for candidate pairs not yet connected by ``roots``; return None if none remain.

    In each such pair, one document is outside the largest cluster at their first common shingle.
    Those documents are hash-partitioned into groups, and each candidate is sent to a group only
    once, regardless of how many shingles they share.
    """
    clustered = prefix_df.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    clustered = clustered.withColumn("root", F.coalesce("root", "doc_id"))
    entries = _explode_prefixes(store.save("classed", clustered))
    bounds = F.min("weight").alias("weight"), F.max("limit").alias("limit")
    renames = {"weight": "lightest", "limit": "widest"}
    clusters = entries.groupBy("shingle", "root").agg(F.count("*").alias("n"), *bounds)
    shingles = clusters.groupBy("shingle").agg(
        F.count("*").alias("n_classes"),
        F.max(F.struct("n", "root"))["root"].alias("core"),
        *bounds,
    )
    cross_cluster = shingles.where(
        "n_classes > 1 AND weight <= limit"
    ).withColumnsRenamed(renames)
    is_anchor = (F.col("root") != F.col("core")) & _within_weight_limits(
        "lightest", "widest"
    )
    anchors = entries.join(store.save("contested", cross_cluster), "shingle").where(
        is_anchor
    )
    anchors = store.save("outside", anchors.select(*entries.columns))

    (total_size,) = (
        anchors.select("doc_id", "room").distinct().agg(F.sum("room")).first()
    )
    if not total_size:
        return None
    anchors = anchors.withColumn(
        "group", F.pmod(F.xxhash64("doc_id"), math.ceil(total_size / tile_capacity))
    )
    group_bounds = (
        anchors.groupBy("shingle", "group").agg(*bounds).withColumnsRenamed(renames)
    )
    group_bounds = store.save("wanted", group_bounds)
    matches = entries.join(group_bounds, "shingle").where(
        _within_weight_limits("lightest", "widest")
    )
    candidates = store.save(
        "guests", matches.select("group", "doc_id", "room").distinct()
    )
    return _assign_tiles(
        anchors.select("group", "doc_id").distinct(), candidates, tile_capacity, store
    )


def _explode_prefixes(prefix_df: DataFrame) -> DataFrame:
    array_cols = ("shingle", "limit")
    return prefix_df.select(
        *prefix_df.drop(*array_cols).columns, F.inline(F.arrays_zip(*array_cols))
    )


def _within_weight_limits(weight_col: str, limit_col: str) -> Column:
    return (F.col(weight_col) <= F.col("limit")) & (F.col("weight") <= F.col(limit_col))


def _assign_tiles(
    anchors: DataFrame, candidates: DataFrame, tile_capacity: int, store: TableStore
) -> DataFrame:
    """Hash each group's candidates into consecutive tiles and replicate its anchors to each one."""
    sizes = candidates.groupBy("group").agg(
        F.ceil(F.sum("room") / tile_capacity).alias("n_tiles")
    )
    sizes = store.save("group_sizes", sizes)
    first_tile = F.shiftright(F.xxhash64("group"), 1)
    n_tiles = F.col("n_tiles")
    hashed_tile = (first_tile + F.pmod(F.xxhash64("group", "doc_id"), n_tiles)).alias(
        "tile"
    )
    all_tiles = F.explode(F.sequence(first_tile, first_tile + n_tiles - 1))
    assigned = candidates.join(sizes, "group").select(hashed_tile, "doc_id")
    return assigned.union(
        anchors.join(sizes, "group").select(all_tiles, "doc_id")
    ).distinct()
