"""Test branch-and-bound top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from sectorloom.llm import vector_search
from tests.helpers import assert_identical, assert_same_rows, make_df
from tests.llm.samples import with_conflicting_columns


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), candidate_id)
            for candidate_id, vector in vectors.items()
            if candidate_id != query_id
        ]
        for rank, (negated_score, candidate_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, candidate_id, -negated_score


def table(spark, rows, element_type="long"):
    return make_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


@pytest.mark.parametrize("block_values", [900, vector_search.BLOCK_VALUES])
def test_top_k_with_tied_integer_scores_and_duplicate_vectors(spark, block_values):
    values = np.random.default_rng(0).integers(-2, 3, (400, 13))
    values[::3] = values[0]
    vectors = dict(enumerate(values.tolist(), -200))
    df = table(spark, vectors.items())
    actual = vector_search.top_k(
        df.where("vec_id % 4 = 0"), df, 7, block_values=block_values
    )
    assert_identical(actual, brute_force_top_k(vectors, range(-200, 200, 4), 7))


def test_top_k_with_double_vectors_of_widely_varying_norms(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(3000, 32)) * rng.lognormal(size=(3000, 1))
    vectors = dict(enumerate(values.tolist()))
    df = table(spark, vectors.items(), "double")
    actual = vector_search.top_k(df.where("vec_id < 10"), df, 3)
    assert_same_rows(actual, brute_force_top_k(vectors, range(10), 3))


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors = {n: [2**30, n % 7] for n in range(200)}
    df = table(spark, vectors.items())
    actual = vector_search.top_k(df.where("vec_id = 1"), df, 2)
    assert_identical(actual, brute_force_top_k(vectors, [1], 2))


def test_handles_invalid_vectors_duplicate_ids_and_empty_input(spark):
    valid_vectors = {1: [1.0, 2.0], 2: [3.0], 3: [], 4: [-1.0, 0.0, 9.0]}
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    df = table(
        spark, [*valid_vectors.items(), *invalid_rows, (2, [3.0]), (2, [1.0])], "double"
    )
    df = with_conflicting_columns(df, "score", "rank", "query_block")
    assert_identical(
        vector_search.top_k(df, df), brute_force_top_k(valid_vectors, valid_vectors, 20)
    )
    assert vector_search.top_k(df, df.limit(0)).isEmpty()
    assert vector_search.top_k(df.limit(0), df).isEmpty()


def test_pruning_drops_exactly_the_pairs_below_threshold():
    rng = np.random.default_rng(2)
    queries, candidates = (
        rng.normal(size=(n, 64)) * 0.9 ** np.arange(64) for n in (5, 2000)
    )
    blocks = [
        vector_search.VerticalBlock.of(np.arange(len(rows)), rows, np.arange(64))
        for rows in (queries, candidates)
    ]
    scores = queries @ candidates.T
    thresholds = np.sort(scores)[:, -10]
    remaining_pairs = vector_search.prune_candidate_pairs(*blocks, thresholds)
    assert set(zip(*remaining_pairs)) == set(
        zip(*np.nonzero(scores >= thresholds[:, None]))
    )


def test_integer_score_overflow_raises(spark):
    vectors = make_df(
        spark, [(0, [2**32]), (1, [2**31])], "vec_id long, embedding array<long>"
    )
    with pytest.raises(PythonException, match="exceeds 64 bits"):
        vector_search.top_k(vectors, vectors).collect()
