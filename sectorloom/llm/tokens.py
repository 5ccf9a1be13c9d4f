"""Byte-level BPE encoding and decoding of a text column.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, as in training
shards. Read a value with ``numpy.frombuffer(value, TOKEN_TYPE)``.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorloom.llm import arrays
from sectorloom.llm.corpus import limit_arrow_batch_size, sanitize_text
from sectorloom.llm.transducer import Transducer, unreachable_tokens

TOKEN_TYPE = np.dtype("<u4")

# Pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that can start a whitespace character in UTF-8.
_MAY_BE_SPACE = arrays.IS_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])

SLICE_BYTES = 2_500_000
PIECES_PER_RUN = 2**14
TOKENS_PER_FEED = 2**12

# tiktoken's merge loop can be quadratic in word length, and its regex engine has a bounded stack.
MAX_TIKTOKEN_WORD_BYTES = 4096

# Number of continuation bytes expected after each UTF-8 lead byte; 0 for all other bytes.
_UTF8_CONTINUATION_COUNTS = [
    (0xC2 <= b <= 0xF4) + (0xE0 <= b <= 0xF4) + (0xF0 <= b <= 0xF4) for b in range(256)
]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file or a byte-level BPE ``tokenizer.json``.

    In a JSON file, token ids must increase in merge order. Its special tokens are excluded.
    """
    content = Path(path).read_bytes()
    if Path(path).suffix != ".json":
        lines = (line.split() for line in content.splitlines() if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    tokenizer = json.loads(content)
    vocab = tokenizer["model"]["vocab"]
    merge_ids = [
        vocab["".join(merge).replace(" ", "")] for merge in tokenizer["model"]["merges"]
    ]
    if (
        merge_ids != sorted(merge_ids)
        or (tokenizer["pre_tokenizer"] or {}).get("type") != "ByteLevel"
    ):
        raise ValueError(
            f"{path} is no byte-level BPE whose ids ascend with its merges"
        )
    # These files store printable bytes as is and map the rest to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin1 = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    special_ids = {token["id"] for token in tokenizer["added_tokens"]}
    return {
        token.translate(to_latin1).encode("latin-1"): rank
        for token, rank in vocab.items()
        if rank not in special_ids
    }


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers a partial character until it is complete.

    The buffered bytes are the only state. Invalid bytes become U+FFFD, exactly as if the whole
    input had been decoded at once.
    """

    def __init__(self):
        self._unfinished = b""

    def feed(self, chunk: bytes) -> str:
        """Consume a chunk of bytes and return the characters it completes."""
        data = self._unfinished + chunk
        # Any non-continuation byte resets the decoder, so the last three bytes determine its state.
        n_seen = n_missing = 0
        for byte in data[-3:]:
            if n_missing and 0x80 <= byte <= 0xBF:
                n_seen, n_missing = n_seen + 1, n_missing - 1
            else:
                n_seen = 1
                n_missing = _UTF8_CONTINUATION_COUNTS[byte]
        n_complete = len(data) - (n_seen if n_missing else 0)
        self._unfinished = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, replacing any incomplete trailing character with U+FFFD."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")


class Tokenizer:
    """BPE tokenizer that broadcasts its vocabulary once and caches a transducer per Python worker.

    Its methods build column expressions. Each row, including duplicates, is processed independently
    and in full. Other columns are unchanged, and empty input gives empty output.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        limit_arrow_batch_size(spark)
        ranks = {token: rank for token, rank in ranks.items() if token}
        self._shared = spark.sparkContext.broadcast(
            {"ranks": ranks, "unreachable": unreachable_tokens(ranks)}
        )

    def encode(self, text: Column) -> Column:
        """Encode text to token ids, treating special tokens as ordinary text and null as empty."""
        return arrays.map_slices(self.encode_texts, text, "binary", SLICE_BYTES)

    def decode(self, token_ids: Column) -> Column:
        """Decode ids to text. Unknown ids and invalid UTF-8 become U+FFFD; null becomes empty."""
        return arrays.map_slices(self._decode_texts, token_ids, "string")

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one Python worker, returning ``token_ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            decoded = self._decode_texts(ids)
            return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

        return arrays.map_slices(
            encode_and_decode, text, "token_ids binary, decoded string", SLICE_BYTES
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Run :meth:`encode` on an Arrow array inside a task, encoding each distinct word once."""
        data, bounds = arrays.byte_view(texts)
        is_boundary = np.append(_piece_start_mask(data, bounds), False)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, word_bounds).dictionary_encode()
        ids, id_bounds = arrays.byte_view(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return arrays.to_binary_array(
            ids, id_bounds[np.searchsorted(word_bounds, bounds)]
        )

    def decode_stream(
        self, ids: np.ndarray, per_feed: int = TOKENS_PER_FEED
    ) -> Iterator[str]:
        """Decode token ids incrementally without splitting characters that span tokens."""
        tokens = self._compiled()["tokens"]
        decoder = Utf8StreamDecoder()
        for start in range(0, len(ids), per_feed):
            clipped_ids = np.minimum(ids[start : start + per_feed], len(tokens) - 1)
            yield decoder.feed(b"".join(tokens[clipped_ids].tolist()))
        yield decoder.finish()

    def _decode_texts(self, token_ids: pa.Array) -> pa.Array:
        id_arrays = (
            np.frombuffer(ids or b"", TOKEN_TYPE) for ids in token_ids.to_pylist()
        )
        return pa.array(
            ["".join(self.decode_stream(ids)) for ids in id_arrays], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return self._encode_by(self._transduce, words)

    def _encode_by(
        self, encoder: Callable[[Iterable[str]], Iterable[np.ndarray]], words: pa.Array
    ) -> pa.Array:
        data, bounds = arrays.byte_view(words)
        # Words that start a new piece in any context can be concatenated and split in one pass.
        joinable = _piece_start_mask(data, bounds)[bounds[:-1]]
        runs = arrays.to_binary_array(
            data, np.union1d(bounds[:-1][~joinable], [0, len(data)])
        )
        id_arrays = encoder(map(bytes.decode, runs.to_pylist()))
        ids = np.concatenate([np.zeros(0, np.int32), *id_arrays]).astype(TOKEN_TYPE)
        id_bounds = np.searchsorted(
            arrays.lengths_to_offsets(self._compiled()["lengths"][ids]), bounds
        )
        return arrays.to_binary_array(
            ids.view(np.uint8), id_bounds * TOKEN_TYPE.itemsize
        )

    def _transduce(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        cache = self._shared.value
        pieces = chain.from_iterable(map(regex.compile(SPLIT_PATTERN).findall, texts))
        while batch := list(islice(pieces, PIECES_PER_RUN)):
            if "transducer" not in cache:
                cache["transducer"] = Transducer(cache["ranks"], cache["unreachable"])
            yield cache["transducer"].encode(batch)

    def _compiled(self) -> dict:
        cache = self._shared.value
        if "tokens" not in cache:
            ranks = cache["ranks"]
            tokens = np.full(max(ranks.values()) + 2, "�".encode(), object)
            for token, rank in ranks.items():
                tokens[rank] = token
            cache["tokens"], cache["lengths"] = tokens, np.fromiter(
                map(len, tokens), np.int64
            )
        return cache


class BulkTokenizer(Tokenizer):
    """Faster tokenizer for complete texts that uses tiktoken and produces the same ids.

    Very long words fall back to the transducer, which runs in linear time.
    """

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_long = np.diff(arrays.byte_view(words)[1]) > MAX_TIKTOKEN_WORD_BYTES
        short_word_ids = self._encode_by(self._merge, words.filter(~is_long))
        all_ids = pa.concat_arrays(
            [short_word_ids, super()._encode_words(words.filter(is_long))]
        )
        return all_ids.take(is_long.argsort(kind="stable").argsort(kind="stable"))

    def _merge(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        cache = self._shared.value
        if "encoding" not in cache:
            cache["encoding"] = tiktoken.Encoding(
                "bulk",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=cache["ranks"],
                special_tokens={},
            )
        return map(cache["encoding"].encode_to_numpy, texts)


def with_token_ids(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. Texts are not truncated; a null text has no tokens."""
    encoded = docs.withColumn("token_ids", tokenizer.encode(sanitize_text()))
    return encoded.withColumn("n_tokens", token_count(F.col("token_ids")))


def token_count(token_ids: Column) -> Column:
    """Return the number of token ids in each binary value."""
    return (F.octet_length(token_ids) / TOKEN_TYPE.itemsize).cast("long")


def _piece_start_mask(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Flag spaces followed by non-whitespace, where a ``SPLIT_PATTERN`` match always starts."""
    mask = data == 0x20
    mask[:-1] &= ~_MAY_BE_SPACE[data[1:]]
    mask[bounds[bounds > 0] - 1] = False
    return mask
