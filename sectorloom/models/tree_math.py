"""Vectorized NumPy routines that one task runs on one block of regression trees.

All trees in a block are processed together, breadth-first, so loops run once per level rather than
once per node or row. Each tree is still bitwise reproducible from its own random draws alone.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

LEAF = -1

# Many small sorts, split at node boundaries, are faster than one large sort.
_SORT_BATCH_SIZE = 256

# Approximate number of samples per split-search chunk, so that its arrays fit in the CPU cache.
_SEARCHED_AT_ONCE = 16 * _SORT_BATCH_SIZE

# The two multipliers of the SplitMix64 generator.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Trees(NamedTuple):
    """Nodes of several trees. ``value`` is a split's threshold or a leaf's prediction."""

    roots: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    children: np.ndarray

    @classmethod
    def in_level_order(
        cls, n_trees: int, feature: np.ndarray, value: np.ndarray
    ) -> Trees:
        """Build trees from nodes in :func:`grow` order: roots, then the children of each split."""
        left = n_trees + 2 * (np.cumsum(feature != LEAF) - 1)
        return cls(
            np.arange(n_trees), feature, value, np.stack([left, left + 1], axis=1)
        )


class Level(NamedTuple):
    """Samples at one depth of all trees, by node: row indices, bootstrap counts and node sizes."""

    row: np.ndarray
    weight: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return self.sizes.cumsum() - self.sizes

    def per_sample(self, node_values: np.ndarray) -> np.ndarray:
        return node_values.repeat(self.sizes, axis=-1)

    def of_nodes(self, kept: np.ndarray) -> Level:
        if kept.all():
            return self
        sample_idx = np.flatnonzero(self.per_sample(kept))
        return Level(self.row[sample_idx], self.weight[sample_idx], self.sizes[kept])

    def summary(
        self, y: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's weighted mean label, total weight, and minimum and maximum label."""
        labels, starts = y[self.row], self.starts
        node_weights = np.add.reduceat(self.weight, starts)
        y_min = np.minimum.reduceat(labels, starts)
        y_max = np.maximum.reduceat(labels, starts)
        mean = np.add.reduceat(self.weight * labels, starts) / node_weights
        return np.clip(mean, y_min, y_max), node_weights, y_min, y_max


def grow(
    x: np.ndarray,
    y: np.ndarray,
    inbag_counts: np.ndarray,
    n_candidates: int,
    node_size: int,
    max_depth: int,
    seeds: np.ndarray,
    leaves: list[Level] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree per row of ``inbag_counts``, which holds each sample's bootstrap count.

    A node whose total count exceeds ``node_size`` takes the split that most reduces squared error
    among ``n_candidates`` random features. The candidates are determined by the tree's entry in
    ``seeds`` and the path to the node. Returns every node's feature, value and gain, and appends
    each level's leaf samples to ``leaves`` if given.
    """
    ranks = np.stack([np.unique(values, return_inverse=True)[1] for values in x.T])
    ranks = ranks.astype(np.uint32)
    tree, row = np.nonzero(inbag_counts)
    level = Level(row, inbag_counts[tree, row].astype(float), np.bincount(tree))
    seeds = seeds.astype(np.uint64)
    nodes_by_level = []
    while level.sizes.size:
        value, node_weights, y_min, y_max = level.summary(y)
        feature = np.full(value.size, LEAF, np.int16)
        gain = np.zeros(value.size)
        nodes_by_level.append((feature, value, gain))
        can_split = (node_weights > node_size) & (y_min < y_max)
        if len(nodes_by_level) > max_depth or not can_split.any():
            if leaves is not None:
                leaves.append(level)
            break

        # Min-max scale labels per node, so that one node's rounding error can't dominate another.
        full_level, level = level, level.of_nodes(can_split)
        y_range = (y_max - y_min)[can_split]
        node_weights = node_weights[can_split]
        scaled = (y[level.row] - level.per_sample(y_min[can_split])) / level.per_sample(
            y_range
        )
        seeds = seeds[can_split]
        candidates = _random_permutations(seeds, len(ranks))[:, :n_candidates].T
        best_feature, best_gain, n_left, level = _find_best_splits(
            level, node_weights, scaled, ranks, candidates
        )

        is_split = best_gain > 0
        nodes = np.flatnonzero(can_split)[is_split]
        first_right = (level.starts + n_left)[is_split]
        lower, upper = (
            x[level.row[i], best_feature[is_split]]
            for i in (first_right - 1, first_right)
        )
        feature[nodes] = best_feature[is_split]
        value[nodes] = threshold(lower, upper)
        gain[nodes] = (best_gain * y_range * y_range)[is_split]
        if leaves is not None:
            leaves.append(full_level.of_nodes(feature == LEAF))
        child_sizes = np.stack([n_left, level.sizes - n_left], axis=1)[is_split]
        level = level.of_nodes(is_split)._replace(sizes=child_sizes.ravel())
        seeds = _random_uint64(~seeds[is_split], 2).ravel()
    return tuple(np.concatenate(arrays) for arrays in zip(*nodes_by_level))


def threshold(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the midpoint of the values around a split, or ``lower`` if no float lies between."""
    midpoint = lower / 2 + upper / 2
    return np.where((lower <= midpoint) & (midpoint < upper), midpoint, lower)


def _random_uint64(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate a row of ``count`` random 64-bit integers for each seed."""
    bits = (
        seeds[:, None] + np.arange(1, count + 1, dtype=np.uint64) * _MIX_MULTIPLIERS[1]
    )
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        bits ^= bits >> shift
        bits *= multiplier
    return bits ^ (bits >> 31)


def _random_permutations(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate a random permutation of ``range(count)`` for each seed."""
    index_mask = np.uint32(2 ** count.bit_length() - 1)
    keys = (
        _random_uint64(seeds, (count + 1) // 2).view(np.uint32)[:, :count] & ~index_mask
    )
    keys |= np.arange(count, dtype=np.uint32)
    keys.sort()
    return (keys & index_mask).astype(np.intp)


def _find_best_splits(
    level: Level,
    node_weights: np.ndarray,
    labels: np.ndarray,
    ranks: np.ndarray,
    candidates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, Level]:
    """Return each node's best feature, gain and left size, and the level ordered left to right."""
    row, weight, sizes = level
    starts = level.starts
    nodes = np.arange(sizes.size)
    node = level.per_sample(nodes)
    sample_idx = np.arange(row.size)

    # Split gain is (left residual)**2 * node weight / (left weight * right weight). Residuals sum
    # to zero in every node, so one cumulative sum covers all nodes. They are quantized to integers
    # at the finest scale that doubles can sum exactly, so no rounding error carries over. Splits
    # after a node's last sample or between tied values are excluded. Packing residuals and weights
    # into complex numbers sums both in a single pass.
    scale = np.floor(2.0**52 / np.square(node_weights))
    quantized = np.rint(labels * scale[node])
    label_sums = np.add.reduceat(weight * quantized, starts)
    total_weight = node_weights[node]
    weight_offset = (node_weights.cumsum() - node_weights)[node]
    terms = np.empty(row.size, complex)
    terms.real, terms.imag = (
        weight * (quantized * total_weight - label_sums[node]),
        weight,
    )
    total_weight[starts + sizes - 1] = np.inf

    # All indices are in range; mode="wrap" is used only because it is faster than bounds checking.
    offsets = np.multiply(candidates, ranks.shape[1], order="C")
    results = []
    for first, stop in pairwise(
        [*dict.fromkeys(node[::_SEARCHED_AT_ONCE].tolist()), nodes.size]
    ):
        chunk_start = starts[first]
        local_sizes = sizes[first:stop]
        chunk = slice(chunk_start, starts[stop - 1] + local_sizes[-1])
        local_node = node[chunk] - first
        local_starts = starts[first:stop] - chunk_start
        flat_idx = offsets[:, first:stop].repeat(local_sizes, axis=1)
        flat_idx += row[chunk]
        order, is_tied = _sort_by_node_and_rank(
            ranks.take(flat_idx, mode="wrap"), ranks.shape[1], local_node, local_starts
        )

        sums = terms[chunk].take(order, mode="wrap")
        sums.imag[:, 0] += weight_offset[chunk_start]
        sums.cumsum(axis=1, out=sums)
        gain = np.square(sums.real)
        denominator = sums.imag - weight_offset[chunk]
        denominator *= total_weight[chunk] - denominator
        gain /= denominator
        np.putmask(gain, is_tied, 0)

        split_gain = gain.max(axis=0)
        best_gain = np.maximum.reduceat(split_gain, local_starts)
        local_idx = sample_idx[: split_gain.size]
        last_left = np.minimum.reduceat(
            np.where(split_gain == best_gain[local_node], local_idx, split_gain.size),
            local_starts,
        )
        best_candidate = gain.take(last_left, axis=1).argmax(axis=0)
        order = (
            order.take((best_candidate * split_gain.size)[local_node] + local_idx)
            + chunk_start
        )
        results.append((best_candidate, best_gain, last_left - local_starts + 1, order))

    best_candidate, best_gain, n_left, order = map(np.concatenate, zip(*results))
    best_gain /= node_weights * scale * scale
    return (
        candidates[best_candidate, nodes],
        best_gain,
        n_left,
        Level(row[order], weight[order], sizes),
    )


def _sort_by_node_and_rank(
    ranks: np.ndarray, n_ranks: int, node: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Argsort each row of ``ranks`` by node and rank, and flag samples that tie with the next.

    Packing (node, rank, index) into one integer key lets a plain sort order many nodes at a time.
    """
    index_bits = node.size.bit_length()
    key_dtype = np.uint32 if (starts.size * n_ranks) << index_bits < 2**32 else np.int64
    keys = np.left_shift(ranks, index_bits, dtype=key_dtype)
    keys += (node * (n_ranks << index_bits) + np.arange(node.size)).astype(key_dtype)
    for start, stop in pairwise([*starts[node[::_SORT_BATCH_SIZE]].tolist(), None]):
        keys[:, start:stop].sort()
    order = keys & (2**index_bits - 1)
    keys >>= index_bits
    is_tied = np.zeros(keys.shape, bool)
    np.equal(keys[:, 1:], keys[:, :-1], is_tied[:, :-1])
    return order, is_tied


def heap_indices(trees: Trees) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's tree and heap index (the root is 1; node k has children 2k and 2k + 1)."""
    tree = np.arange(trees.value.size)
    heap_idx = np.ones(trees.value.size, int)
    level = trees.roots
    while (parents := level[trees.feature[level] != LEAF]).size:
        level = trees.children[parents]
        tree[level] = tree[parents, None]
        heap_idx[level] = 2 * heap_idx[parents, None] + [0, 1]
    return tree, heap_idx


def votes(trees: Trees, x: np.ndarray, mask: np.ndarray | bool = True) -> np.ndarray:
    """Return predictions of shape (trees, rows of ``x``), with 0 where ``mask`` is false."""
    predictions = np.zeros((trees.roots.size, len(x)))
    pairs = np.flatnonzero(np.broadcast_to(mask, predictions.shape))
    tree, row = np.divmod(pairs, len(x))
    row_offset = row * x.shape[1]

    def read(path: np.ndarray, _: np.ndarray, feature: np.ndarray) -> np.ndarray:
        return x.take(row_offset[path] + feature)

    predictions.ravel()[pairs] = _descend(trees, trees.roots[tree], read)
    return predictions


def predict_with_permuted_features(
    trees: Trees, x: np.ndarray, tree: np.ndarray, row: np.ndarray, donor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Predict each ``(tree, row)`` pair as is, and with each feature in turn taken from ``donor``.

    Permuting a feature matters only from the first node on the decision path where the donor row's
    value takes the other branch. The baseline pass records those branches; only they are traversed.
    """
    n_features = x.shape[1]
    row_offset = row * n_features
    donor_offset = donor * n_features
    branch_node = np.full(row.size * n_features, -1)

    def read_and_record_branches(
        path: np.ndarray, node: np.ndarray, feature: np.ndarray
    ) -> np.ndarray:
        value = x.take(row_offset[path] + feature)
        threshold = trees.value[node]
        donor_side = x.take(donor_offset[path] + feature) > threshold
        diverging = np.flatnonzero((value > threshold) != donor_side)
        flat_idx = path[diverging] * n_features + feature[diverging]
        recorded = branch_node[flat_idx]
        child = trees.children.take(2 * node[diverging] + donor_side[diverging])
        branch_node[flat_idx] = np.where(recorded < 0, child, recorded)
        return value

    baseline = _descend(trees, trees.roots[tree], read_and_record_branches)
    diverged = np.flatnonzero(branch_node >= 0)
    pair_idx = diverged // n_features
    permuted_feature = diverged - pair_idx * n_features
    start = row_offset[pair_idx]
    donor_shift = (donor_offset - row_offset)[pair_idx]

    def read_permuted(
        path: np.ndarray, _: np.ndarray, feature: np.ndarray
    ) -> np.ndarray:
        return x.take(
            start[path]
            + (feature == permuted_feature[path]) * donor_shift[path]
            + feature
        )

    permuted = np.repeat(baseline, n_features)
    permuted[diverged] = _descend(trees, branch_node[diverged], read_permuted)
    return baseline, permuted.reshape(row.size, n_features)


def _descend(
    trees: Trees, node: np.ndarray, read: Callable[..., np.ndarray]
) -> np.ndarray:
    """Traverse each ``node`` to its leaf value; ``read(paths, nodes, features)`` gets inputs."""
    leaf_node = np.empty(node.size, int)
    path = np.arange(node.size)
    features = trees.feature.astype(int)
    while path.size:
        feature = features[node]
        if not (is_internal := feature != LEAF).all():
            leaf_node[path] = node
            active = np.flatnonzero(is_internal)
            path = path[active]
            node = node[active]
            feature = feature[active]
        node = trees.children.take(
            2 * node + (read(path, node, feature) > trees.value[node])
        )
    return trees.value[leaf_node]
