"""Shingle document frequencies and the TF-IDF weights derived from them.

Counts are exact for every shingle above a frequency floor. The frequency table is broadcast if its
row count is small enough. Otherwise it is joined to the texts, so that each row holds the counts
for its own shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorloom.llm import arrays
from sectorloom.llm.shingles import ShingleBag, count_shingles, build_shingle_bags
from sectorloom.sources.store import TableStore

# Number of hash counters used to prune rare shingles, and of segments they are shuffled in.
N_COUNTERS = 2**21
N_SEGMENTS = 256


@dataclass(frozen=True)
class ShingleFrequencies:
    """Document frequency lookup, backed by a broadcast ``table`` or else a per-row ``column``."""

    column: str
    table: Broadcast | None

    def of(self, batch: pa.RecordBatch) -> pd.Series:
        """Return counts indexed by shingle, including at least those needed for this batch."""
        if self.table is not None:
            return self.table.value
        shingles, counts = (
            field.to_numpy() for field in batch[self.column].flatten().flatten()
        )
        shingles, first_idx = np.unique(shingles, return_index=True)
        return pd.Series(counts[first_idx], shingles)


@dataclass(frozen=True)
class IdfWeighting:
    """IDF weighting: a shingle with document frequency n gets 1 + ln(n_texts / max(n, floor))."""

    frequencies: ShingleFrequencies
    width: int
    n_texts: int
    floor: float

    def bags(self, batch: pa.RecordBatch) -> Iterator[ShingleBag]:
        """Return a shingle bag for each ``text`` in the batch, normalized by the maximum IDF."""
        idf = 1 + np.log(self.n_texts / self.frequencies.of(batch))
        max_idf = 1 + math.log(self.n_texts / self.floor)
        return build_shingle_bags(batch["text"], self.width, idf / max_idf)


def count_frequencies(
    texts: DataFrame,
    column: str,
    width: int,
    floor: float,
    max_broadcast: int,
    store: TableStore,
) -> tuple[DataFrame, ShingleFrequencies]:
    """Count shingles that occur in more than ``floor`` rows of a saved ``doc_id, text`` table.

    Returns the texts and a frequency lookup. ``column`` is added to the texts only if the counts
    are too large to broadcast. The first pass accumulates all shingles in hash counters, which can
    only overestimate. The second computes exact counts for shingles whose counter exceeds the
    floor (Park, Chen and Yu, 1995).
    """
    frequent_bitmap = np.packbits(_hashed_counts(texts, width) > floor)

    def find_candidates(text_slice: pa.Array) -> pa.Array:
        is_frequent = np.unpackbits(frequent_bitmap).view(bool)
        rows = [
            hashes[is_frequent[hashes & (N_COUNTERS - 1)]]
            for hashes, _ in count_shingles(text_slice, width)
        ]
        return pa.array(rows, pa.list_(pa.int64()))

    candidates = arrays.map_slices(find_candidates, F.col("text"), "array<long>").alias(
        "suspects"
    )
    postings = texts.select("doc_id", candidates).select(
        "doc_id", F.explode("suspects").alias("shingle")
    )
    counts = store.save(
        column, postings.groupBy("shingle").count().where(F.col("count") > floor)
    )
    if counts.count() <= max_broadcast:
        shingles, doc_freqs = (col.to_numpy() for col in counts.toArrow().columns)
        table = store.spark.sparkContext.broadcast(pd.Series(doc_freqs, shingles))
        return texts, ShingleFrequencies(column, table)

    count_list = F.collect_list(F.struct(*counts.columns)).alias(column)
    counts_by_doc = postings.join(counts, "shingle").groupBy("doc_id").agg(count_list)
    enriched = store.save(
        f"texts_with_{column}", texts.join(counts_by_doc, "doc_id", "left")
    )
    return enriched, ShingleFrequencies(column, None)


def _hashed_counts(texts: DataFrame, width: int) -> np.ndarray:
    """Count each text's distinct shingles per hash bucket, summed over all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(N_COUNTERS, np.uint32)
        for batch in batches:
            for shingles, _ in count_shingles(batch["text"], width):
                np.add.at(counters, shingles & (N_COUNTERS - 1), np.uint32(1))
        if counters.any():
            segments = [part.tobytes() for part in np.split(counters, N_SEGMENTS)]
            yield pa.record_batch(
                {"segment": np.arange(N_SEGMENTS), "counts": segments}
            )

    def merge_counts(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(N_COUNTERS // N_SEGMENTS, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_py(), np.uint32)
        yield pa.record_batch(
            {"segment": [key[0].as_py()], "counts": [total.tobytes()]}
        )

    schema = "segment long, counts binary"
    partials = texts.select("text").mapInArrow(count_partition, schema)
    segments = sorted(
        partials.groupBy("segment").applyInArrow(merge_counts, schema).collect()
    )
    buffer = b"".join(segment["counts"] for segment in segments)
    return (
        np.frombuffer(buffer, np.int64) if segments else np.zeros(N_COUNTERS, np.int64)
    )
