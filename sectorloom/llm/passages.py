"""Passage-level deduplication using content-defined chunking.

A gear rolling hash (Xia et al., 2016) is computed over each text. A chunk starts at every word whose
hash is the minimum of a sliding window of words, so boundaries depend only on local content and an
insertion shifts only nearby boundaries. A passage is any ``min_words`` consecutive words. Its
*anchor* is the first chunk fully determined by its own words, so equal passages have equal anchors.

Chunks are deduplicated by their digest together with a digest of their *context*: the text of all
the passages they anchor. This resolves unique text and the interior of every repeat. Passages are
compared individually only where a chunk has multiple contexts, such as at the ends of a repeat.

Digests are used only as grouping keys, with partial aggregation, and joins are keyed on document
position. This avoids skew regardless of how many documents share a passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sectorloom.llm import arrays, corpus
from sectorloom.llm.bloom import BloomFilter, bloom_filter_join
from sectorloom.sources.store import TableStore

MIN_WORDS = 50

# A 16-bit gear hash depends only on the last 16 bytes, which span at most eight words.
HASH_WORDS = 8
GEAR_TABLE = arrays.mix64(
    np.arange(1, 257, dtype=np.uint64) * arrays.GOLDEN_GAMMA
).astype(np.uint16)

# UTF-8 lead bytes of U+3000 to U+9FFF: kana and Chinese characters, written without spaces.
_IS_CJK_LEAD_BYTE = np.isin(np.arange(256), range(0xE3, 0xEA))

# Each intermediate row represents ``n`` consecutive passages, starting at word index ``first``.
_POSITION_COLUMNS = ["doc_id", "first"]

_REMOVAL_SCHEMA = (
    "struct<text: string, n_words: long, spans: array<struct<start: int, end: int>>>"
)


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in UTF-8 bytes; each Chinese character or kana is a word."""
    byte_values = np.frombuffer(data, np.uint8)
    cjk_starts = np.flatnonzero(_IS_CJK_LEAD_BYTE.take(byte_values))
    return arrays.word_spans(~arrays.IS_SPACE.take(byte_values), cjk_starts)


def gear_hashes(data: bytes) -> np.ndarray:
    """Return ``hash = 2 * hash + GEAR_TABLE[byte]`` before each byte and after the last."""
    hashes = np.zeros(len(data) + 1, np.uint16)
    hashes[1:] = GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def find_chunk_boundaries(
    data: bytes, starts: np.ndarray, min_words: int = MIN_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return chunk boundaries and the bounds of the passages each chunk anchors, as word indices.

    ``starts`` must hold the start offsets of at least ``min_words`` words. After its first few
    words, a passage contains two disjoint windows. The chunk starting at the first window's minimum
    hash ends no later than the second's, so it is identical wherever the passage occurs.
    """
    windows = sliding_window_view(
        gear_hashes(data)[starts], (min_words - HASH_WORDS) // 2
    )
    min_positions = windows.argmin(axis=1) + np.arange(len(windows))
    change_points = np.flatnonzero(np.diff(min_positions, prepend=-1))
    return min_positions[change_points], (change_points - HASH_WORDS).clip(
        0, len(starts) - min_words + 1
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, *, report: str = "removed"
) -> DataFrame:
    """Remove from ``text`` exactly the words in any ``min_words``-word passage seen earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one; the
    first occurrence is kept. Matching is byte-exact, and shorter repeats are kept even if adjacent.
    The column named by ``report`` holds the ``n_words`` removed and the removed ``spans``, each with
    a ``start`` and exclusive ``end`` in code points of the original text.

    Null, empty and short texts are unchanged, and a full duplicate keeps only its leading and
    trailing whitespace. Rows with a null id are dropped and the rest are deduplicated by id. Other
    columns are preserved, and empty input produces empty output. Each text, however long, is
    processed in full by a single task.
    """
    if min_words < HASH_WORDS + 2:
        raise ValueError(f"min_words must be at least {HASH_WORDS + 2}")
    corpus.limit_arrow_batch_size(docs.sparkSession)
    docs = corpus.deduplicate_by_id(docs)
    text_bytes = corpus.sanitize_text().cast("binary")
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes.alias("data"))
    temp_name = corpus.unique_column_name(docs, "_repeats")
    with corpus.scratch(docs.sparkSession) as store:
        repeats_by_doc = corpus.materialize(
            _group_by_document(
                _find_repeated_passages(texts, min_words, store), temp_name
            )
        )

    result_type = to_arrow_type(DataType.fromDDL(_REMOVAL_SCHEMA))

    def remove_repeats(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        results = (
            (
                _remove_passages(text.as_py(), *_unpack_passages(ranges), min_words)
                if ranges.is_valid
                else None
            )
            for text, ranges in zip(texts, repeats)
        )
        return pa.array(results, result_type)

    temp_col = F.col(temp_name)
    removal = arrays.nondeterministic_arrow_udf(remove_repeats, _REMOVAL_SCHEMA)(
        F.when(temp_col.isNotNull(), text_bytes), temp_col
    )
    joined = bloom_filter_join(
        docs, repeats_by_doc, "doc_id", keep_unmatched=True
    ).withColumn(temp_name, removal)
    report_col = F.struct(
        F.coalesce(temp_col["n_words"], F.lit(0)).alias("n_words"),
        F.coalesce(temp_col["spans"], F.array()).alias("spans"),
    )
    cleaned = joined.withColumns(
        {"text": F.coalesce(temp_col["text"], "text"), report: report_col}
    )
    return cleaned.drop(temp_name)


def _find_repeated_passages(
    texts: DataFrame, min_words: int, store: TableStore
) -> DataFrame:
    """Return ``doc_id, first, n`` for all passages that have an earlier occurrence."""
    chunks = store.save("chunks", _hash_chunks(texts, min_words))
    candidates = store.save("suspects", _filter_duplicate_candidates(chunks, store))
    originals = store.save(
        "originals", _first_occurrences(candidates, "digest", "context")
    )
    context_counts = originals.groupBy("digest").agg(
        F.count("*"), *map(F.min, _POSITION_COLUMNS)
    )
    single_context = context_counts.toDF(
        "digest", "n_contexts", *_POSITION_COLUMNS
    ).where(F.col("n_contexts") == 1)
    multi_context = store.save(
        "in_doubt",
        _group_by_document(
            originals.join(single_context, _POSITION_COLUMNS, "anti"), "led"
        ),
    )

    passages = store.save(
        "singles",
        _hash_passages(bloom_filter_join(texts, multi_context, "doc_id"), min_words),
    )
    passages = _filter_duplicate_candidates(passages, store)
    duplicate_chunks = candidates.join(originals, _POSITION_COLUMNS, "anti").select(
        *_POSITION_COLUMNS, "n"
    )
    duplicate_passages = passages.join(
        _first_occurrences(passages, "digest"), _POSITION_COLUMNS, "anti"
    )
    return duplicate_chunks.union(
        duplicate_passages.select(*_POSITION_COLUMNS, F.lit(1))
    )


def _filter_duplicate_candidates(df: DataFrame, store: TableStore) -> DataFrame:
    """Keep rows with a duplicated digest. False positives are harmless, being first occurrences."""
    duplicate_digests = store.save(
        "shared", df.groupBy("digest").count().where(F.col("count") > 1)
    )
    digest = F.col("digest")
    return BloomFilter.of(duplicate_digests, digest, duplicate_digests.count()).split(
        df, digest
    )[0]


def _first_occurrences(df: DataFrame, *keys: str) -> DataFrame:
    other_cols = [
        name for name in df.columns if name not in (*keys, *_POSITION_COLUMNS)
    ]
    earliest = F.min(F.struct(*_POSITION_COLUMNS, *other_cols)).alias("earliest")
    return df.groupBy(*keys).agg(earliest).select(*keys, "earliest.*")


def _group_by_document(passages: DataFrame, output_name: str) -> DataFrame:
    """Collect each document's ``first, n`` ranges into a sorted array, bounded by text length."""
    ranges = F.sort_array(F.collect_list(F.struct("first", "n")))
    return passages.groupBy("doc_id").agg(ranges.alias(output_name))


def _unpack_passages(ranges: pa.ListScalar) -> list[np.ndarray]:
    return [field.to_numpy() for field in ranges.values.flatten()]


def _hash_chunks(texts: DataFrame, min_words: int) -> DataFrame:
    """Hash each anchor chunk. The digest also covers the words that determine its start boundary."""

    def hash_anchors(data: bytes) -> list[np.ndarray] | None:
        starts, ends = word_spans(data)
        if len(starts) < min_words:
            return None
        chunk_bounds, passage_bounds = find_chunk_boundaries(data, starts, min_words)
        anchors = np.flatnonzero(passage_bounds[:-1] < passage_bounds[1:])
        first = passage_bounds[anchors]
        last = passage_bounds[anchors + 1] - 1
        digests = _hash_spans(
            data,
            starts[chunk_bounds[anchors] - HASH_WORDS],
            starts[chunk_bounds[anchors + 1]],
        )
        context_digests = _hash_spans(data, starts[first], ends[last + min_words - 1])
        return [first, last - first + 1, digests, context_digests]

    return _flat_map_texts(texts, hash_anchors, "first", "n", "digest", "context")


def _hash_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Hash every passage in the ranges attached to each text."""

    def hash_ranges(data: bytes, ranges: pa.ListScalar) -> list[np.ndarray]:
        starts, ends = word_spans(data)
        first = arrays.concat_ranges(*_unpack_passages(ranges))
        return [first, _hash_spans(data, starts[first], ends[first + min_words - 1])]

    return _flat_map_texts(texts, hash_ranges, "first", "digest")


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = zip(starts.tolist(), ends.tolist())
    digests = [xxhash.xxh3_64_digest(data[start:end]) for start, end in spans]
    return np.frombuffer(b"".join(digests), np.int64)


def _flat_map_texts(
    texts: DataFrame, func: Callable[..., list | None], *output_names: str
) -> DataFrame:
    """Apply ``func`` to each text and any later columns; return ``doc_id`` and its long outputs."""
    output_names = ["doc_id", *output_names]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                [np.full(len(columns[0]), doc_id.as_py()), *columns]
                for doc_id, data, *extra_args in zip(*batch.columns)
                if (columns := func(data.as_py(), *extra_args))
            ]
            if results:
                yield pa.record_batch(
                    [*map(np.concatenate, zip(*results))], output_names
                )

    return texts.mapInArrow(
        map_batches, ", ".join(f"{name} long" for name in output_names)
    )


def _remove_passages(
    data: bytes, first: np.ndarray, counts: np.ndarray, min_words: int
) -> tuple[str, int, list]:
    """Remove the given passages and return the text, the removed word count and the spans."""
    stop = first + counts + min_words - 1
    has_gap = first[1:] > stop[:-1]
    first = first[np.append(True, has_gap)]
    stop = stop[np.append(has_gap, True)]
    starts, ends = word_spans(data)
    byte_offsets = [
        0,
        *np.column_stack([starts[first], ends[stop - 1]]).ravel().tolist(),
        len(data),
    ]
    parts = [
        data[start:end].decode() for start, end in zip(byte_offsets, byte_offsets[1:])
    ]
    char_offsets = np.cumsum([*map(len, parts)]).tolist()
    spans = [*zip(char_offsets[::2], char_offsets[1::2])]
    return "".join(parts[::2]), int((stop - first).sum()), spans
