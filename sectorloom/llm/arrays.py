"""Vectorized helpers for processing text batches as flat arrays within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**19

IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its element offsets."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offset_buffer, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slices(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``size`` bytes; a longer text is yielded alone, unsplit."""
    # Arrow's default pool would retain its peak memory for the worker's lifetime, on top of NumPy's.
    pa.set_memory_pool(pa.system_memory_pool())
    for chunk in getattr(texts, "chunks", [texts]):
        _, offsets = byte_view(chunk)
        start = 0
        while start < len(chunk):
            end = max(
                np.searchsorted(offsets, offsets[start] + size, "right") - 1, start + 1
            )
            yield chunk[start:end]
            start = end
    pa.system_memory_pool().release_unused()


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    texts: Column,
    return_type: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the texts in an Arrow UDF, one slice at a time to limit memory use."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slices(batch, size))

    return nondeterministic_arrow_udf(process_batches, return_type)(texts)


def nondeterministic_arrow_udf(
    func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF marked nondeterministic, so filtering on its result does not rerun it."""
    return F.arrow_udf(func, return_type).asNondeterministic()


def word_spans(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of word bytes, splitting runs at ``offsets``."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(word_mask & ~continues_word[:-1]),
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
    )


def sliding_8byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the 8-byte window starting at each position as one number, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, and each text's offsets into the hash array.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    data, offsets = byte_view(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    starts, ends = word_spans(~IS_SPACE.take(data), offsets)
    n_chunks = (ends - starts + 7) // 8
    chunk_indices = concat_ranges(0, n_chunks)
    chunk_starts = np.repeat(starts, n_chunks) + 8 * chunk_indices
    remaining_bytes = np.repeat(ends, n_chunks) - chunk_starts
    chunks = (
        sliding_8byte_windows(data, "<u8")[chunk_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes = segment_sums(
        mix64(mix64(chunks) + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(n_chunks),
    )
    return hashes, np.searchsorted(starts, offsets)
