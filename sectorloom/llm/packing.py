"""Pack documents into fixed-length training sequences with balanced compute cost.

With attention masked between documents, a segment of n tokens costs ``n + attention * n**2``. A
batch is only as fast as its most expensive sequence, so segments are assigned longest first to the
lowest-cost sequence with enough remaining capacity.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorloom.llm import arrays, corpus
from sectorloom.llm.tokens import SLICE_BYTES, TOKEN_TYPE, Tokenizer


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length, end-of-document token id and attention cost used for packing.

    ``attention`` is the cost of a token pair relative to the cost of one token in the linear
    layers: ``1 / (12 * width)`` for a causal transformer. Documents are grouped into blocks of
    about ``block_bytes`` of text, and each block is packed independently.
    """

    max_tokens: int = 1024
    end_id: int = 0
    attention: float = 1 / (12 * 768)
    block_bytes: int = 4_000_000

    def __post_init__(self):
        if self.max_tokens < 1 or self.block_bytes < 1 or self.attention < 0:
            raise ValueError(
                "max_tokens and block_bytes are positive, attention is not negative"
            )

    def cost(self, length: int | Column) -> float | Column:
        """Estimate a segment's compute cost, in units of one token's linear-layer cost."""
        return length + self.attention * length * length


class Placement(NamedTuple):
    """A segment's document index and token range, with its target sequence and offset."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def plan_placements(
    lengths: Sequence[int], settings: PackingSettings
) -> Iterator[Placement]:
    """Assign documents of the given lengths to the minimum number of sequences.

    Documents are first split at multiples of the sequence length. If a segment fits in no sequence,
    it fills the one with the most remaining capacity and its remainder is requeued. Ties are broken
    by lowest document index and lowest sequence index.
    """
    capacity = settings.max_tokens
    segments = [
        (-min(capacity, length - start), doc_idx, start)
        for doc_idx, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapq.heapify(segments)
    # Segment lengths never increase, so a sequence that can hold one can hold any later one.
    available = [
        (0.0, seq_idx, 0) for seq_idx in range(math.ceil(sum(lengths) / capacity))
    ]
    deferred = []
    while segments:
        neg_length, doc_idx, start = heapq.heappop(segments)
        length = -neg_length
        while deferred and deferred[0][0] + length <= capacity:
            used, cost, seq_idx = heapq.heappop(deferred)
            heapq.heappush(available, (cost, seq_idx, used))
        if available:
            cost, seq_idx, used = heapq.heappop(available)
        else:
            used, cost, seq_idx = heapq.heappop(deferred)
        n_placed = min(length, capacity - used)
        yield Placement(doc_idx, start, n_placed, seq_idx, used)
        if n_placed < length:
            heapq.heappush(segments, (n_placed - length, doc_idx, start + n_placed))
        if used + n_placed < capacity:
            heapq.heappush(
                deferred, (used + n_placed, cost + settings.cost(n_placed), seq_idx)
            )


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize and pack all documents, returning one row per segment.

    The columns are ``doc_id``, ``doc_tokens``, the segment's ``start`` and ``length`` within its
    document, its target ``sequence_id`` and ``offset``, and its ``token_ids``. Every token belongs
    to exactly one segment, and each block needs less than one sequence of padding. Sequence ids are
    unique but not consecutive. The result is deterministic for the given data and settings.

    A null or empty text yields only the end-of-document token, and a long text spans as many
    sequences as needed. Rows with a null id are dropped, the rest are deduplicated by id, and other
    columns are ignored. Empty input produces empty output.
    """
    docs = corpus.deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), corpus.sanitize_text().alias("text"))
    )
    end_token = np.array(settings.end_id, TOKEN_TYPE).tobytes()
    bytes_per_token = TOKEN_TYPE.itemsize

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        encoded = map(tokenizer.encode_texts, arrays.slices(block["text"], SLICE_BYTES))
        terminated = pc.binary_join_element_wise(
            pa.concat_arrays(list(encoded)), end_token, b""
        )
        token_bytes, doc_offsets = arrays.byte_view(terminated)
        doc_lengths = np.diff(doc_offsets) // bytes_per_token
        placements = sorted(plan_placements(doc_lengths.tolist(), settings))
        doc_idx, start, length, seq_idx, offset = np.array(placements).T
        segment_offsets = arrays.lengths_to_offsets(length * bytes_per_token)
        return pa.table(
            {
                "doc_id": block["doc_id"].take(doc_idx),
                "doc_tokens": doc_lengths[doc_idx],
                "start": start,
                "length": length,
                "sequence_id": (block["block"][0].as_py() << 32) + seq_idx,
                "offset": offset,
                "token_ids": arrays.to_binary_array(token_bytes, segment_offsets),
            }
        )

    blocks = corpus.assign_blocks(
        docs, corpus.estimate_block_count(docs, settings.block_bytes)
    )
    return blocks.groupBy("block").applyInArrow(
        pack_block,
        "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, "
        "token_ids binary",
    )


def assemble_sequences(
    segments: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Return ``token_ids``, ``n_tokens``, ``doc_ids``, ``lengths`` and ``cost`` for each sequence.

    Token ids are padded to ``max_tokens`` with ``end_id``, unless the token count is a power of two.
    ``lengths`` lists the segment lengths in order, for building the attention mask.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"),
        F.sum("length").alias("n_tokens"),
        F.sum(settings.cost(F.col("length"))).alias("cost"),
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    pad_token = F.lit(np.array(settings.end_id, TOKEN_TYPE).tobytes())
    padded_ids = F.rpad(token_ids, settings.max_tokens * TOKEN_TYPE.itemsize, pad_token)
    return sequences.select(
        "sequence_id",
        F.when(F.bit_count("n_tokens") == 1, token_ids)
        .otherwise(padded_ids)
        .alias("token_ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        "cost",
    )
