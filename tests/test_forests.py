"""Random forest tests: splits against brute-force search, and jobs against holdout accuracy."""

import tracemalloc
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from sectorloom.models import tree_math
from sectorloom.models.tree_math import LEAF, Trees
from tests.by_hand import rmse
from tests.helpers import (
    make_df,
    weekdays,
)


def random_trees(seed, n_rows=40, n_trees=5):
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [rng.normal(size=n_rows), rng.integers(4, size=n_rows), np.ones(n_rows)]
    )
    y = 2.5e6 + x[:, 0] + x[:, 1] + rng.normal(size=n_rows)
    bags = rng.multinomial(n_rows, np.ones(n_rows) / n_rows, n_trees)
    feature, value, gain = tree_math.grow(x, y, bags, 3, 5, 62, np.arange(n_trees))
    return x, y, bags, Trees.in_level_order(n_trees, feature, value), gain


@pytest.mark.parametrize("seed, n_rows", [(0, 1), (1, 6), (2, 40), (3, 40), (4, 150)])
def test_splits_match_brute_force_optimum(seed, n_rows):
    x, y, bags, trees, gain = random_trees(seed, n_rows)

    def compute_gain(rows, left_mask):
        return sum(
            sign * len(subset) * y[subset].var()
            for sign, subset in (
                (1, rows),
                (-1, rows[left_mask]),
                (-1, rows[~left_mask]),
            )
        )

    def check_subtree(node, rows):
        candidates = [
            x[rows, f] <= threshold
            for f in range(3)
            for threshold in np.unique(x[rows, f])[:-1]
        ]
        if len(rows) <= 5 or not candidates:
            assert trees.feature[node] == LEAF
            assert trees.value[node] == pytest.approx(y[rows].mean(), rel=1e-14)
            return
        left_mask = x[rows, trees.feature[node]] <= trees.value[node]
        best_gain = max(compute_gain(rows, mask) for mask in candidates)
        assert (gain[node], compute_gain(rows, left_mask)) == pytest.approx(
            (best_gain, best_gain), abs=1e-5
        )
        check_subtree(trees.children[node, 0], rows[left_mask])
        check_subtree(trees.children[node, 1], rows[~left_mask])

    for root, bag in zip(trees.roots, bags):
        check_subtree(root, np.repeat(np.arange(n_rows), bag))


@settings(deadline=None, database=None)
@given(arrays(float, (25, 3), elements=st.floats(-1e70, 1e70)))
def test_fully_grown_tree_reproduces_training_labels_of_any_magnitude(table):
    x = np.column_stack([table[:, :2], np.arange(25)])
    y = table[:, 2]
    feature, value, _ = tree_math.grow(
        x, y, np.ones((2, 25), int), 3, 1, 62, np.arange(2)
    )
    predictions = tree_math.votes(Trees.in_level_order(2, feature, value), x)
    np.testing.assert_array_equal(predictions, [y, y])


@pytest.mark.parametrize("at_once", [1, 70, 10**9])
@pytest.mark.parametrize("n_rows", [40, 3000])
def test_trees_are_independent_of_split_search_batch_size(monkeypatch, n_rows, at_once):
    expected = random_trees(6, n_rows)
    monkeypatch.setattr(tree_math, "_SEARCHED_AT_ONCE", at_once)
    np.testing.assert_equal(random_trees(6, n_rows), expected)


def test_split_search_peak_memory_is_bounded():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 21))
    bags = np.ones((100, 600), int)
    tracemalloc.start()
    try:
        tree_math.grow(x, x[:, 0], bags, 21, 5, 2, np.arange(100))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * len(bags) * x.nbytes


def test_permuted_feature_predictions_match_full_rescoring():
    x, _, _, trees, _ = random_trees(5)
    tree_idx, row_idx = np.divmod(np.arange(5 * 40), 40)
    baseline, permuted = tree_math.predict_with_permuted_features(
        trees, x, tree_idx, row_idx, 39 - row_idx
    )
    np.testing.assert_array_equal(baseline, tree_math.votes(trees, x).ravel())
    for feature in range(3):
        x_permuted = x.copy()
        x_permuted[:, feature] = x[::-1, feature]
        np.testing.assert_array_equal(
            permuted[:, feature], tree_math.votes(trees, x_permuted).ravel()
        )


def test_permuted_traversal_starts_below_divergence_node():
    stump = Trees.in_level_order(
        1, np.array([0, LEAF, LEAF]), np.array([0.5, 10.0, 20.0])
    )
    x = np.array([[0.0, 7.0], [1.0, 8.0]])
    row_idx = np.arange(2)
    with mock.patch.object(
        tree_math, "_descend", wraps=tree_math._descend
    ) as mock_descend:
        baseline, permuted = tree_math.predict_with_permuted_features(
            stump, x, np.zeros(2, int), row_idx, 1 - row_idx
        )
    assert (baseline.tolist(), permuted.tolist()) == ([10, 20], [[20, 10], [10, 20]])
    assert [call.args[1].tolist() for call in mock_descend.call_args_list] == [
        [0, 0],
        [2, 1],
    ]


@pytest.fixture(scope="module")
def toy(spark):
    """Build four series with labels: (1) linear in signal, (2) constant, (3) one NaN, (4) huge."""
    rng, rows = np.random.default_rng(0), []
    for n, day in enumerate(weekdays(120)):
        signal, noise = rng.normal(size=2).tolist()
        labels = {
            1: 10 * signal,
            2: 0.1,
            3: np.nan if n == 7 else noise,
            4: 1e300 * noise,
        }
        rows += [
            (key, day, label, signal, noise, 1, n % 5 > 0)
            for key, label in labels.items()
        ]
    columns = "label double, signal double, noise double, flat int, is_train boolean"
    return make_df(spark, rows, f"index_id bigint, trade_date date, {columns}")
