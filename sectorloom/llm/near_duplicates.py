"""Near-duplicate document clustering using weighted MinHash over TF-IDF shingles.

Exact duplicates are removed before frequencies are counted. LSH banding assigns each text to
buckets, candidates within a bucket are verified by exact weighted Jaccard similarity, and the
connected components of the verified edges form the clusters. Texts are compared in tiles of bounded
size, each emitting at most one edge per text, so candidate pairs are never materialized. A small
bucket is a single tile. Oversized buckets go through the exact filter in :mod:`crowds`, which
introduces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorloom.llm import corpus, crowds
from sectorloom.llm.bloom import bloom_filter_join
from sectorloom.llm.components import find_connected_components
from sectorloom.llm.frequencies import IdfWeighting, count_frequencies
from sectorloom.llm.shingles import WeightedMinHash, weighted_jaccard_matrix
from sectorloom.session import get_task_count
from sectorloom.sources.store import TableStore

# A text with more shingles than this occupies more than one slot in a tile.
SHINGLES_PER_SLOT = 1_000

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity and candidate generation settings for near-duplicate detection.

    The ``samples`` of a signature are split into the longest bands for which two texts at the
    ``threshold`` share a bucket with probability at least ``recall``: 24 bands of 6 at 0.8, or 48
    of 3 at 0.5. Shingles found in less than ``rare_share`` of the distinct texts all get the maximum
    IDF; otherwise a group of near duplicates would down-weight the very shingles that identify it.

    A task compares at most about ``2 * slice_texts`` texts at a time, and a bucket larger than a
    quarter of ``slice_texts`` is oversized. Tables with more than ``max_broadcast`` shingles are
    joined instead of broadcast. Neither setting affects weights or recall.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 144
    recall: float = 0.998
    rare_share: float = 0.001
    slice_texts: int = 500
    max_broadcast: int = 2**19
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.samples, self.slice_texts) < 1:
            raise ValueError("shingle_words, samples and slice_texts are positive")
        if not 0 < self.threshold <= 1 or not 0 <= self.rare_share <= 1:
            raise ValueError(
                "the threshold is above 0, and both it and rare_share are at most 1"
            )
        if not self.band_samples:
            raise ValueError("this recall needs more samples")

    @property
    def band_samples(self) -> int:
        """The number of MinHash samples per LSH band."""
        band_sizes = np.arange(1, self.samples + 1)
        miss_rates = (1 - self.threshold**band_sizes) ** (self.samples // band_sizes)
        return int(band_sizes[miss_rates <= 1 - self.recall].max(initial=0))

    @property
    def bands(self) -> int:
        """The number of LSH bands, which is also the number of buckets per text."""
        return self.samples // self.band_samples


def find_duplicate_clusters(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's smallest id) and ``kept`` for each document.

    A cluster is a connected component of documents linked by similarity at or above the threshold.
    Exact duplicates never affect another document's cluster. Words are split on ASCII whitespace
    and A to Z are lowercased. A text too short for one shingle matches only texts with the same
    words; null, empty and blank texts form one cluster. Long texts are compared in full and occupy
    multiple slots in a tile. Rows with a null id are dropped, the rest are deduplicated by id, and
    other columns are ignored. Empty input produces empty output.
    """
    corpus.limit_arrow_batch_size(docs.sparkSession)
    texts = corpus.deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), corpus.sanitize_text().alias("text"))
    )
    with corpus.scratch(docs.sparkSession) as store:
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        digests = store.save("digests", texts.select("doc_id", digest))
        canonical_ids = store.save(
            "firsts", digests.groupBy("digest").agg(F.min("doc_id").alias("node"))
        )
        nodes = store.save(
            "nodes", digests.join(canonical_ids, "digest").drop("digest")
        )
        distinct_texts = store.save(
            "distinct", _exclude_documents(texts, nodes.where("doc_id != node"))
        )

        roots = _cluster_texts(distinct_texts, settings, store)
        cluster_id = F.coalesce("root", "node")
        cluster_cols = {"class_id": cluster_id, "kept": F.col("doc_id") == cluster_id}
        assignments = nodes.join(roots, "node", "left").withColumns(cluster_cols)
        return corpus.materialize(assignments.select("doc_id", *cluster_cols))


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the documents kept by :func:`find_duplicate_clusters`, with all their columns."""
    docs = corpus.deduplicate_by_id(docs)
    return _exclude_documents(
        docs, find_duplicate_clusters(docs, settings).where(~F.col("kept"))
    )


def compute_idf_weights(
    texts: DataFrame, settings: NearDuplicateSettings, store: TableStore
) -> tuple[DataFrame, IdfWeighting]:
    """Compute shingle IDF over distinct texts, returning the prepared texts and the weighting."""
    n_texts = max(texts.count(), 1)
    shingle_size = settings.shingle_words
    min_doc_freq = max(1, settings.rare_share * n_texts)
    texts, common_shingles = count_frequencies(
        texts, "common", shingle_size, min_doc_freq, settings.max_broadcast, store
    )
    return texts, IdfWeighting(common_shingles, shingle_size, n_texts, min_doc_freq)


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    flag_name = corpus.unique_column_name(docs, "_is_copy")
    flags = excluded.select("doc_id", F.lit(True).alias(flag_name))
    flagged = bloom_filter_join(docs, flags, "doc_id", keep_unmatched=True)
    return flagged.where(F.col(flag_name).isNull()).drop(flag_name)


def _cluster_texts(
    texts: DataFrame, settings: NearDuplicateSettings, store: TableStore
) -> DataFrame:
    """Return ``node, root`` for every distinct text that is not the root of its cluster."""
    texts, weighting = compute_idf_weights(texts, settings, store)
    doc_buckets = store.save("signed", _compute_lsh_buckets(texts, weighting, settings))
    candidates = store.save("seats", _find_candidate_buckets(doc_buckets, store))
    capacity = settings.slice_texts * SHINGLES_PER_SLOT
    is_oversized = F.col("bucket_room") > capacity // 4

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _verify(
            bloom_filter_join(texts, store.save("tiles", tiles), "doc_id"),
            weighting,
            settings,
        )

    tiles = candidates.where(~is_oversized).select(
        F.col("bucket").alias("tile"), "doc_id"
    )
    oversized_members = store.save(
        "members", candidates.where(is_oversized).select("doc_id", "room").distinct()
    )
    if oversized_members.isEmpty():
        return find_connected_components(find_edges(tiles), store)

    member_texts = store.save(
        "crowd", bloom_filter_join(texts, oversized_members, "doc_id")
    )
    member_texts, shared_shingles = count_frequencies(
        member_texts,
        "shared",
        weighting.width,
        floor=1,
        max_broadcast=settings.max_broadcast,
        store=store,
    )
    threshold = settings.threshold - 2 * TOLERANCE
    prefixes = store.save(
        "prefixes", crowds.prefixes(member_texts, weighting, shared_shingles, threshold)
    )
    roots = find_connected_components(
        find_edges(tiles.union(crowds.build_hub_tiles(prefixes, capacity // 4, store))),
        store,
    )
    tiles = crowds.build_remaining_tiles(prefixes, roots, capacity, store)
    return (
        roots
        if tiles is None
        else find_connected_components(roots.union(find_edges(tiles)), store)
    )


def _compute_lsh_buckets(
    texts: DataFrame, weighing: IdfWeighting, settings: NearDuplicateSettings
) -> DataFrame:
    """Return each text's LSH buckets, one per band, and the tile capacity it uses (``room``)."""
    band_shape = settings.bands, settings.band_samples
    minhash = WeightedMinHash(settings.bands * settings.band_samples, settings.seed)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, sizes = [], []
            for bag in weighing.bags(batch):
                signature = minhash.signature(bag.shingles, bag.counts * bag.idf)
                buckets.append(signature.reshape(band_shape).sum(axis=1).view(np.int64))
                sizes.append(max(int(bag.counts.sum()), SHINGLES_PER_SLOT))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "buckets": buckets, "room": sizes}
            )

    return texts.mapInArrow(
        assign_buckets, "doc_id long, buckets array<long>, room long"
    )


def _find_candidate_buckets(doc_buckets: DataFrame, store: TableStore) -> DataFrame:
    """Return the members of multi-document buckets, deduplicating buckets with the same members."""
    memberships = doc_buckets.select(
        "doc_id", "room", F.explode("buckets").alias("bucket")
    )
    bucket_stats = memberships.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.sum("room").alias("bucket_room"),
        F.min("doc_id").alias("first"),
        F.bit_xor(F.xxhash64("doc_id")).alias("members"),
    )
    by_members = bucket_stats.where(F.col("n") > 1).groupBy(
        "first", "members", "bucket_room"
    )
    distinct_buckets = by_members.agg(F.min("bucket").alias("bucket")).select(
        "bucket", "bucket_room"
    )
    return bloom_filter_join(
        memberships, store.save("buckets", distinct_buckets), "bucket"
    )


def _verify(
    tiles: DataFrame, weighing: IdfWeighting, settings: NearDuplicateSettings
) -> DataFrame:
    """Compute exact similarities per tile and link each text to its component's smallest id."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(
                batch["tile"].to_pylist(),
                batch["doc_id"].to_pylist(),
                weighing.bags(batch),
            )
            for batch in batches
        )
        edges = set()
        for _, tile_rows in groupby(rows, lambda row: row[0]):
            _, doc_ids, bags = zip(*tile_rows)
            is_similar = weighted_jaccard_matrix(bags) >= settings.threshold - TOLERANCE
            edges.update(
                (doc_ids[node], doc_ids[root]) for node, root in _star_edges(is_similar)
            )
        yield pa.record_batch(
            [*np.array([*edges], np.int64).reshape(-1, 2).T], ["node", "root"]
        )

    # Full tiles from oversized buckets have consecutive ids, so pmod distributes them round-robin.
    n_tasks = get_task_count(tiles.sparkSession, waves=2)
    partitioned = tiles.repartitionById(
        n_tasks, F.pmod("tile", F.lit(n_tasks)).cast("int")
    )
    return partitioned.sortWithinPartitions("tile", "doc_id").mapInArrow(
        verify_tiles, "node long, root long"
    )


def _star_edges(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield ``(node, root)`` for each non-root node; a component's root is its smallest node."""
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        root = unvisited.argmax()
        frontier = [root]
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            yield from ((node, root) for node in frontier)
