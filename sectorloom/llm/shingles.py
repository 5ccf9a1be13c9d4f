"""TF-IDF weighted word shingles, weighted MinHash and exact weighted Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from sectorloom.llm import arrays

# Intermediate matrices are processed in batches of roughly this many elements.
MATRIX_CELLS = 2**18


class ShingleBag(NamedTuple):
    """A text's distinct shingles with their counts and IDF weights (at most 1)."""

    shingles: np.ndarray
    counts: np.ndarray
    idf: np.ndarray


def count_shingles(
    texts: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and counts of each text's distinct ``width``-word shingles.

    A text with fewer words, including an empty one, yields one shingle for the whole text.
    """
    for word_hashes, bounds in map(arrays.word_hashes, arrays.slices(texts)):
        padded = np.insert(word_hashes, np.repeat(bounds[1:], width), 0)
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for i in range(width):
            hashes = hashes * arrays.GOLDEN_GAMMA + padded[i : i + len(hashes)]
        hashes = arrays.mix64(hashes).view(np.int64)
        starts = bounds[:-1] + width * np.arange(len(bounds) - 1)
        ends = starts + np.maximum(np.diff(bounds) - width + 1, 1)
        for start, end in zip(starts.tolist(), ends.tolist()):
            yield np.unique(hashes[start:end], return_counts=True)


def build_shingle_bags(
    texts: pa.Array, width: int, common_idf: pd.Series
) -> Iterator[ShingleBag]:
    """Yield a shingle bag per text. ``common_idf`` holds IDFs below 1; all others default to 1."""
    idf = np.append(common_idf.to_numpy(), 1.0)
    for part in arrays.slices(texts):
        shingles, counts = zip(*count_shingles(part, width))
        weights = idf[common_idf.index.get_indexer(np.concatenate(shingles))]
        yield from map(
            ShingleBag,
            shingles,
            counts,
            np.split(weights, np.cumsum([*map(len, shingles)])),
        )


class WeightedMinHash:
    """Improved consistent weighted sampling (Ioffe, 2010).

    The per-sample collision probability of two bags equals their weighted Jaccard similarity. For
    each shingle and sample, the method needs r and c from Gamma(2, 1) and a uniform beta. These
    are derived from three exponential variates as c = x + y, r = z + ln(c / x) and beta = z / r.
    The distribution is unchanged, and at weight 1 the value to minimise reduces to x. Nearly all
    shingles have weight 1, so one multiplication each finds the only candidate among them.
    """

    def __init__(self, n_samples: int, seed: int = 0):
        self._salts = np.random.SeedSequence(seed).generate_state(n_samples, np.uint64)[
            :, None
        ]

    def signature(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample, combining the sampled shingle and its quantised weight."""
        step = max(MATRIX_CELLS // len(shingles), 1)
        batches = (
            self._salts[start : start + step]
            for start in range(0, len(self._salts), step)
        )
        return np.concatenate(
            [_draw(shingles.view(np.uint64), weights, salts) for salts in batches]
        )


def weighted_jaccard_matrix(bags: Sequence[ShingleBag]) -> np.ndarray:
    """Compute exact pairwise weighted Jaccard similarities (sum of minima / sum of maxima).

    Treating each shingle occurrence as a feature turns the sums of minima into a matrix product.
    Features unique to one bag add nothing to the intersections and are skipped.
    """
    shingles, counts, idf = map(np.concatenate, zip(*bags))
    bag_ids = np.repeat(
        np.repeat(np.arange(len(bags)), [len(bag.idf) for bag in bags]), counts
    )
    weights = np.repeat(idf, counts)
    features = np.repeat(shingles, counts) + arrays.concat_ranges(0, counts)
    order = np.argsort(features)
    doc_freq = np.diff(
        np.flatnonzero(np.diff(features[order])), prepend=-1, append=len(order) - 1
    )
    shared = order[np.repeat(doc_freq > 1, doc_freq)]
    doc_freq = doc_freq[doc_freq > 1]
    columns = np.repeat(np.arange(len(doc_freq)), doc_freq)
    bounds = arrays.lengths_to_offsets(doc_freq)

    intersections = np.zeros((len(bags), len(bags)))
    step = math.ceil(4 * MATRIX_CELLS / len(bags))
    for start in range(0, len(doc_freq), step):
        end = min(start + step, len(doc_freq))
        part = slice(bounds[start], bounds[end])
        sqrt_weights = np.zeros((len(bags), end - start))
        sqrt_weights[bag_ids[shared[part]], columns[part] - start] = np.sqrt(
            weights[shared[part]]
        )
        intersections += sqrt_weights @ sqrt_weights.T
    totals = np.bincount(bag_ids, weights)
    np.fill_diagonal(intersections, totals)
    return intersections / (totals[:, None] + totals - intersections)


def _draw(shingles: np.ndarray, weights: np.ndarray, salts: np.ndarray) -> np.ndarray:
    seeds = shingles.astype(np.uint32) | 1
    multipliers = salts.astype(np.uint32) | 1
    unit_idx = np.flatnonzero(weights == 1)
    candidates = np.tile(np.flatnonzero(weights != 1), (len(salts), 1))
    if len(unit_idx):
        candidates = np.column_stack(
            [unit_idx[(seeds[unit_idx] * multipliers).argmin(axis=1)], candidates]
        )

    hashes = arrays.mix64(shingles[candidates] ^ salts)
    x = -np.log1p(seeds[candidates] * multipliers / -(2.0**32))
    y, z = (
        -np.log((bits + 0.5) / 2.0**32)
        for bits in (hashes >> 32, hashes.astype(np.uint32))
    )
    log_c = np.log(x + y)
    r = z + log_c - np.log(x)
    beta = z / r
    t = np.floor(np.log(weights)[candidates] / r + beta)
    selected = np.arange(len(salts)), (log_c - r * (t - beta + 1)).argmin(axis=1)
    return arrays.mix64(hashes[selected] + t[selected].astype(np.int64).view(np.uint64))
