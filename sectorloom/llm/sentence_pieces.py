"""SentencePiece encoding via a sharded lookup table of distinct chunks, and decoding.

A chunk is a word with its leading whitespace markers. No piece spans a word and the following
marker, so a text's token ids are the concatenated ids of its chunks. Encoding has three steps:

1. Partition documents into blocks and send each block's distinct chunks to the table's shards.
2. Encode each distinct chunk once per shard and return the ids to the requesting blocks.
3. Join the ids back to the chunk positions in each block's texts.

Texts are therefore shuffled only once, normalised and compressed, and each chunk is shuffled once
per block regardless of its frequency.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sectorloom.llm import arrays, corpus

MARKER = "▁"

BLOCK_BYTES = 32 * 2**20

# Number of blocks that share a lookup table, with one shard per block. Larger corpora use several
# tables, which salts hot keys: a shard receives at most this many requests for the same chunk.
BLOCKS_PER_TABLE = 1_024

# Appending this protobuf field to a model disables its normaliser: no character map, leading
# marker or whitespace collapsing. Chunks are already normalised.
NO_NORMALIZER_SPEC = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"

_PAYLOAD_SCHEMA = "block int, shard int, parcel binary"
_PAYLOAD_COLUMNS = ["block", "shard", "parcel"]


class SentencePieceTokenizer:
    """Tokenizer backed by a SentencePiece model that is read on the driver and broadcast."""

    def __init__(self, spark: SparkSession, path: str):
        model = Path(path).read_bytes()
        processor = _load_processor(model)
        pieces = processor.id_to_piece([*range(processor.get_piece_size())])
        if crossing := [
            piece for piece in pieces if re.search(f"[^{MARKER}]{MARKER}", piece)
        ]:
            raise ValueError(
                f"pieces such as {crossing[0]!r} cross a white-space marker"
            )
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self._model = spark.sparkContext.broadcast(model)
        corpus.limit_arrow_batch_size(spark)

    def encode(
        self,
        docs: DataFrame,
        *,
        add_begin: bool = False,
        add_end: bool = True,
        block_bytes: int = BLOCK_BYTES,
        blocks_per_table: int = BLOCKS_PER_TABLE,
    ) -> DataFrame:
        """Return ``doc_id, token_ids`` per row, matching the model's encoding of the full text.

        Null or empty texts yield only the requested BOS and EOS ids. Duplicate rows and rows with
        a null id are all encoded, other columns are ignored, and empty input gives empty output.
        A very long text enlarges its block; a text without spaces is a single chunk. Block and
        table sizes do not affect the result.
        """
        model = self._model
        special_ids = [self.begin_id] * add_begin, [self.end_id] * add_end
        if min(chain(*special_ids), default=0) < 0:
            raise ValueError("the model has no such begin or end id")
        texts = docs.select(
            F.col("doc_id").cast("long"), corpus.sanitize_text().alias("text")
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(corpus.estimate_block_count(texts, block_bytes), parallelism)
        n_shards = min(n_blocks, blocks_per_table)

        def build_requests(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
            block = key[0].as_py()
            distinct = pc.unique(_split_chunks(rows["marked"]).values)
            order, bounds = _sort_by_shard(distinct, n_shards)
            payloads = [
                _serialize(distinct.take(order[start:end]))
                for start, end in pairwise(bounds)
            ]
            shards = block - block % n_shards + np.arange(n_shards, dtype=np.int32)
            return pa.table(
                [np.full_like(shards, block), shards, payloads], _PAYLOAD_COLUMNS
            )

        def encode_shard(requests: pa.Table) -> pa.Table:
            requested_chunks = [*map(_deserialize, requests["parcel"])]
            chunks = pa.concat_arrays(requested_chunks).dictionary_encode()
            ids = _segment(chunks.dictionary, model.value)
            spans = pairwise(arrays.lengths_to_offsets([*map(len, requested_chunks)]))
            payloads = [
                _serialize(ids.take(chunks.indices[start:end])) for start, end in spans
            ]
            return pa.table(
                [requests["block"], requests["shard"], payloads], _PAYLOAD_COLUMNS
            )

        def join_token_ids(rows: pa.Table, responses: pa.Table) -> pa.Table:
            text_chunks = _split_chunks(rows["marked"])
            chunks = text_chunks.values.dictionary_encode()
            order, _ = _sort_by_shard(chunks.dictionary, n_shards)
            lookup = pa.concat_arrays(
                [*map(_deserialize, responses.sort_by("shard")["parcel"])]
            )
            ids = lookup.take(np.argsort(order)).take(chunks.indices)
            token_ids = pa.ListArray.from_arrays(
                ids.offsets.take(text_chunks.offsets), ids.values
            )
            return pa.table({"doc_id": rows["doc_id"], "token_ids": token_ids})

        normalised = texts.select("doc_id", self._marked(F.col("text")).alias("marked"))
        blocks = corpus.assign_blocks(normalised, n_blocks).groupBy("block")
        requests = corpus.repartition_by_block(
            blocks.applyInArrow(build_requests, _PAYLOAD_SCHEMA), n_blocks, "shard"
        )
        responses = requests.groupBy("shard").applyInArrow(
            encode_shard, _PAYLOAD_SCHEMA
        )
        encoded = blocks.cogroup(
            corpus.repartition_by_block(responses, n_blocks).groupBy("block")
        ).applyInArrow(join_token_ids, "doc_id long, token_ids array<int>")
        bos, eos = (F.lit(ids).cast("array<int>") for ids in special_ids)
        return encoded.withColumn("token_ids", F.concat(bos, "token_ids", eos))

    def decode(self, token_ids: Column) -> Column:
        """Decode arrays of token ids to text. BOS and EOS ids are skipped; nulls stay null."""
        model = self._model

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode = _load_processor(model.value).decode
            for batch in batches:
                id_lists = (
                    ids.values.to_numpy().tolist() if ids.is_valid else None
                    for ids in batch
                )
                texts = [
                    None if ids is None else decode(ids) if ids else ""
                    for ids in id_lists
                ]
                yield pa.array(texts, pa.string())

        return arrays.nondeterministic_arrow_udf(decode_batches, "string")(token_ids)

    def _marked(self, texts: Column) -> Column:
        """Normalise each text with the model, replace markers with spaces and compress it.

        The default shuffle codec only removes repeats. Entropy coding saves another third.
        """
        model = self._model

        def normalise_and_compress(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            normalise = _load_processor(model.value).normalize
            compress = zstandard.ZstdCompressor(level=1).compress
            for part in chain.from_iterable(map(arrays.slices, batches)):
                normalised = (
                    normalise(text).replace(MARKER, " ") for text in part.to_pylist()
                )
                yield pa.array(
                    [compress(text.encode()) for text in normalised], pa.binary()
                )

        return arrays.nondeterministic_arrow_udf(normalise_and_compress, "binary")(
            texts
        )


def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _split_chunks(compressed_texts: pa.ChunkedArray) -> pa.ListArray:
    """Decompress each normalised text and split it before every marker that follows a word."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunk_lists = []
    for part in arrays.slices(compressed_texts):
        data, bounds = arrays.byte_view(
            pa.array(map(decompress, part.to_pylist()), pa.binary())
        )
        is_marker = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_marker[1:] & ~is_marker[:-1]
        is_boundary[bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = arrays.to_binary_array(data, chunk_bounds).view(pa.string())
        chunk_lists.append(
            pa.ListArray.from_arrays(np.searchsorted(chunk_bounds, bounds), chunks)
        )
    return pa.concat_arrays(chunk_lists)


def _sort_by_shard(chunks: pa.Array, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort distinct chunks by shard and text, and the shard offsets.

    The sort order is independent of a block's row order, so responses can omit the chunks.
    """
    hashes = [
        arrays.segment_sums(*arrays.word_hashes(part)) for part in arrays.slices(chunks)
    ]
    shard = (np.concatenate([np.zeros(0, np.uint64), *hashes]) % n_shards).astype(
        np.int32
    )
    text_order = pc.sort_indices(chunks).to_numpy()
    order = text_order[np.argsort(shard[text_order], kind="stable")]
    return order, arrays.lengths_to_offsets(np.bincount(shard, minlength=n_shards))


def _segment(chunks: pa.Array, model: bytes) -> pa.ListArray:
    encode = functools.partial(
        _load_processor(model + NO_NORMALIZER_SPEC).encode, num_threads=1
    )
    ids = (encode(part.to_pylist()) for part in arrays.slices(chunks))
    return pa.chunked_array(ids, pa.list_(pa.int32())).combine_chunks()


def _serialize(values: pa.Array) -> bytes:
    """Serialize chunks or their token ids to compressed Parquet bytes.

    Chunks are sorted, so adjacent values share prefixes and delta-encode well.
    """
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table({"values": values}),
        sink,
        compression="zstd",
        compression_level=6,
        use_dictionary=False,
        column_encoding=(
            "PLAIN" if pa.types.is_list(values.type) else "DELTA_BYTE_ARRAY"
        ),
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize(parcel: pa.Scalar) -> pa.Array:
    return (
        pq.ParquetFile(parcel.as_buffer())
        .read(use_threads=False)["values"]
        .combine_chunks()
    )
