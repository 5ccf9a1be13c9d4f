"""Term counting and selection of class-indicative terms, based on words and word stems."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorloom.llm import arrays
from sectorloom.sources.store import TableStore

STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARK = "*"
SLICE_BYTES = 2 * 2**20

# Number of top-ranked terms kept as marker candidates per document and word form.
MIN_NOMINATIONS = 2

# Threshold for the lower confidence bound on a marker term's positive rate.
MIN_LOWER_BOUND = 0.4

# Cap on a term's count per text, which limits one text's influence on the positive rate.
MAX_WEIGHT = 5

_IS_LETTER = np.array([chr(byte).isalpha() or byte > 0x7F for byte in range(256)])


class TermCounts(NamedTuple):
    """Sparse document-term counts with a length-normalised strength.

    The strength is ``count / sqrt(n_words + 50)``. Unlike a raw count, it is not inflated by chance
    matches in long texts; unlike a relative frequency, it is not overly diluted by their length.
    """

    row: np.ndarray
    term: np.ndarray
    count: np.ndarray
    strength: np.ndarray


def stem_length(term: str) -> int:
    """Return the number of letters in a stem, or 0 for a whole word."""
    return len(term) - 1 if term.endswith(STEM_MARK) else 0


def count_terms(texts: pa.Array, vocabulary: Sequence[str]) -> TermCounts:
    """Count vocabulary terms in each text. Term ids are indices into ``vocabulary``."""
    rows, words = _words(texts)
    vocab_array = pa.array(vocabulary, pa.string())
    packed_keys = []
    for form in _word_forms(words.dictionary):
        term = pc.index_in(form, vocab_array).fill_null(-1).to_numpy()[words.indices]
        packed_keys.append(rows[term >= 0] << 32 | term[term >= 0])
    keys, count = np.unique(np.concatenate(packed_keys), return_counts=True)
    row, term = np.divmod(keys, 2**32)
    return TermCounts(row, term, count, count / np.sqrt(np.bincount(rows)[row] + 50))


def select_marker_terms(
    examples: DataFrame, store: TableStore, table_name: str
) -> list[str]:
    """Select positive-class marker terms from distinct ``text`` and ``label`` (0 to 1) rows.

    Terms are ranked by a lower confidence bound on the positive rate of their occurrences. A term
    is selected if it is among the top terms of its word form in at least two positive texts. This
    drops most words that occur in positive texts by chance, and returns at most five terms per
    positive text. The ranking is saved as ``table_name``.
    """
    partial_stats = examples.select("text", "label").mapInArrow(
        _compute_term_stats,
        "term string, n double, positive double, positive_texts double",
    )
    totals = partial_stats.groupBy("term").sum().toDF(*partial_stats.columns)
    scores = totals.withColumn(
        "bound", _wilson_lower_bound(F.col("positive"), F.col("n"))
    )
    scores = scores.where(
        (F.col("positive_texts") > 1.5) & (F.col("bound") > MIN_LOWER_BOUND)
    )
    scores = store.save(table_name, scores.select("term", "bound"))

    positives = examples.where(F.col("label") >= 0.5).select(
        "text", F.xxhash64("text").alias("id")
    )
    doc_terms = positives.mapInArrow(_explode_terms, "id long, form int, term string")
    rank_window = Window.partitionBy("id", "form").orderBy(
        F.desc(F.round("bound", 9)), "term"
    )
    ranked = doc_terms.join(scores, "term").withColumn(
        "place", F.row_number().over(rank_window)
    )
    top_term_counts = (
        ranked.where(F.col("place") <= MIN_NOMINATIONS).groupBy("term").count()
    )
    return sorted(
        row.term for row in top_term_counts.where(F.col("count") >= 2).collect()
    )


def iter_labelled_slices(
    batch: pa.RecordBatch, label_col: str = "label"
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield size-bounded slices of the ``text`` column with their ``label_col`` values."""
    remaining = batch[label_col].to_numpy()
    for texts in arrays.slices(batch["text"], SLICE_BYTES):
        labels, remaining = np.split(remaining, [len(texts)])
        yield texts, labels


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval with z = 2."""
    variance = F.greatest(successes * (trials - successes) / trials, F.lit(0.0))
    return (successes + 2 - 2 * F.sqrt(variance + 1)) / (trials + 4)


def _compute_term_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-term partial sums of capped counts, label-weighted counts and positive texts."""
    for batch in batches:
        for texts, labels in iter_labelled_slices(batch):
            for vocab, row, term, count in _count_terms_by_form(texts):
                label, n = labels[row], np.minimum(count, MAX_WEIGHT)
                sums = [
                    np.bincount(term, weights).astype(float)
                    for weights in (n, n * label, label)
                ]
                columns = ["term", "n", "positive", "positive_texts"]
                yield pa.record_batch([vocab, *sums], columns)


def _explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per text and distinct term, with the index of the term's word form."""
    for batch in batches:
        for texts, ids in iter_labelled_slices(batch, "id"):
            for form, (vocab, row, term, _) in enumerate(_count_terms_by_form(texts)):
                forms = np.full(len(row), form, np.int32)
                yield pa.record_batch(
                    {"id": ids[row], "form": forms, "term": vocab.take(term)}
                )


def _count_terms_by_form(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the vocabulary, row indices, term indices and counts for each word form."""
    rows, words = _words(texts)
    for form in map(pc.dictionary_encode, _word_forms(words.dictionary)):
        term = form.indices.fill_null(-1).to_numpy()[words.indices]
        keys, count = np.unique(
            rows[term >= 0] << 32 | term[term >= 0], return_counts=True
        )
        yield form.dictionary, *np.divmod(keys, 2**32), count


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts into lowercase runs of letters and return their row indices and the words."""
    data, bounds = arrays.byte_view(pc.utf8_lower(texts))
    is_letter = _IS_LETTER[data]
    # Exclude Latin-1 symbols, general punctuation and symbols, and emoji by their UTF-8 lead bytes.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        is_letter[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    starts, ends = arrays.word_spans(is_letter, bounds)
    words = arrays.to_binary_array(
        data[is_letter], arrays.lengths_to_offsets(ends - starts)
    ).view(pa.string())
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds)))
    return rows, words.dictionary_encode()


def _word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole words, then their stems of each length (null where a word is too short)."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, length, 2**31 - 1, STEM_MARK)
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)
