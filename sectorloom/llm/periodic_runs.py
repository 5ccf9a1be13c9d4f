"""Detect and collapse periodic runs (tandem repeats) of words, for any period.

A run of three or more periods, each of 2^k to 2^(k+1) - 1 words, contains a dyadic block of 2^k
words that recurs one period later, starting within the next block. Each dyadic block is therefore
looked up in that neighbouring window. Its occurrences form an arithmetic progression (Kociumaka et
al., 2015), leaving at most two candidate periods, which are extended in both directions by exact
matching. Each text is processed within its input partition, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorloom.llm import arrays, corpus
from sectorloom.llm.suffix_index import Blocks, SuffixIndex

MIN_WORDS = 6
MIN_REPEATS = 4

RUN_FIELDS = ("start", "length", "period")
RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


def find_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add each text's ``runs``, sorted by start and period, and the ``collapsed`` text.

    A run is a maximal periodic span of at least ``min_words`` words and at least ``min_repeats``
    times its smallest period. It has a zero-based ``start``, a ``length`` and a ``period``, all in
    words. Words are split on ASCII whitespace and compared exactly. Overlapping and nested runs are
    all reported. Collapsing removes every word after the first period of any run, along with its
    preceding whitespace, and leaves the rest of the text unchanged.

    Rows are processed independently, including duplicates, and empty input produces empty output. A
    null text is treated as empty and has no runs. Each text is searched in full, using about 300
    bytes of memory per word. Other columns are preserved; existing ``runs`` and ``collapsed``
    columns are overwritten.
    """
    if min_repeats < 3:
        raise ValueError("a run has at least three periods")
    corpus.limit_arrow_batch_size(docs.sparkSession)

    def detect_and_collapse(texts: pa.Array) -> pa.Array:
        data, offsets = arrays.byte_view(texts)
        is_word_byte = ~arrays.IS_SPACE.take(data)
        starts, ends = arrays.word_spans(is_word_byte, offsets)
        words = arrays.to_binary_array(
            data[is_word_byte], arrays.lengths_to_offsets(ends - starts)
        )
        word_offsets = np.searchsorted(starts, offsets)
        index = SuffixIndex(words.dictionary_encode().indices.to_numpy(), word_offsets)

        positions, length, period = _detect_runs(index, min_words, min_repeats)
        text_idx = index.text_no[positions]
        start = index.offset[positions].astype(np.int64)
        runs = pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
            pa.StructArray.from_arrays([start, length, period], RUN_FIELDS),
        )
        prev_word = word_offsets[text_idx] + start - 1
        collapsed = _remove_spans(
            data, offsets, ends[prev_word + period], ends[prev_word + length]
        )
        return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])

    temp_name = corpus.unique_column_name(docs, "_found")
    with_runs = docs.withColumn(
        temp_name,
        arrays.map_slices(detect_and_collapse, corpus.sanitize_text(), RESULT_SCHEMA),
    )
    result_cols = {name: F.col(temp_name)[name] for name in ("runs", "collapsed")}
    return with_runs.withColumns(result_cols).drop(temp_name)


def _detect_runs(index: SuffixIndex, min_words: int, min_repeats: int) -> np.ndarray:
    """Return a 3 x n array of run positions, lengths and periods, sorted by position and period."""
    candidates = [
        pair
        for blocks in index.dyadic_blocks
        for pair in _candidate_periods(index, blocks)
    ]
    positions, period = map(np.concatenate, zip(*candidates))
    start, end = index.periodic_stretch(positions, period)
    runs = np.stack([start, end - start, period])
    runs = runs[:, end - start >= np.maximum(min_words, min_repeats * period)]

    # Deduplicate: a run is detected from each of its blocks, possibly at multiples of its period too.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort(runs[[2, 0]])]


def _candidate_periods(
    index: SuffixIndex, blocks: Blocks
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield block positions and their candidate periods of between one and two block lengths."""
    min_period = blocks.length
    period_limit = 2 * blocks.length
    first = index.next_occurrence(blocks, min_period)
    blocks = blocks.where(first < period_limit)
    first = first[first < period_limit]
    second = index.next_occurrence(blocks, first + 1)
    occurs_once = second >= period_limit
    yield blocks.starts[occurs_once], first[occurs_once]

    # The progression's step is a period of the block. A run with a longer period breaks that
    # periodicity once per period, so its period aligns the starts or ends of the two periodic spans.
    positions = blocks.starts[~occurs_once]
    step = (second - first)[~occurs_once]
    base_span = index.periodic_stretch(positions, step)
    for shift in (
        index.periodic_stretch(positions + first[~occurs_once], step) - base_span
    ):
        in_window = (min_period <= shift) & (shift < period_limit)
        yield positions[in_window], shift[in_window]


def _remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given byte spans removed. Spans may overlap."""
    keep_mask = np.ones(len(data), bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        keep_mask[start:end] = False
    lengths = arrays.segment_sums(keep_mask.astype(np.int32), offsets)
    return arrays.to_binary_array(
        data[keep_mask], arrays.lengths_to_offsets(lengths)
    ).view(pa.string())
