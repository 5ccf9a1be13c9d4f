"""Test that vectors are packed losslessly using the smallest sufficient dtype."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from sectorloom.llm import vector_blocks
from sectorloom.llm.whitening import fit_whitening
from tests.helpers import make_df

RANDOM_VECTORS = np.random.default_rng(0).uniform(-1, 1, (1_300, 64))


def make_vectors_df(spark, vectors, element_type="double"):
    return make_df(
        spark, [(vector,) for vector in vectors], f"embedding array<{element_type}>"
    ).coalesce(1)


@pytest.mark.parametrize(
    "matrix, entry, n_bytes",
    [
        ((100 * RANDOM_VECTORS).astype(int), "tinyint", 1),
        ((1_000 * RANDOM_VECTORS).astype(int) + 10**12, "long", 2),
        ((2**40 * RANDOM_VECTORS).astype(int), "long", 8),
        (RANDOM_VECTORS.astype(np.float32).astype(float), "float", 4),
        (1e300 * RANDOM_VECTORS, "double", 8),
    ],
)
def test_round_trip_is_lossless(spark, matrix, entry, n_bytes):
    blocks = vector_blocks.pack_vectors(
        make_vectors_df(spark, matrix.tolist(), entry), "embedding"
    )
    block_rows = blocks.collect()
    assert [block.n_rows for block in block_rows] == [512, 512, 276]
    assert sum(len(block.entries) for block in block_rows) == n_bytes * matrix.size

    def count_set_bits(rows):
        return np.unpackbits(rows.view(np.uint8), axis=1).sum(axis=0)

    bit_counts = vector_blocks.centred_sum(blocks, np.zeros(64), count_set_bits)
    assert bit_counts.tolist() == count_set_bits(matrix.astype(float)).tolist()


def test_invalid_vectors_are_detected_at_any_slice_offset():
    vectors = pa.array(
        [[None], [], [1.0], None, [], [2.0, math.inf], [math.nan], [3.0, 4.0]]
    )
    expected = [False, True, True, False, True, False, False, True]
    for start in range(len(vectors) + 1):
        assert (
            vector_blocks.valid_vector_mask(vectors[start:]).tolist()
            == expected[start:]
        )


def test_blocks_with_different_dimensions_are_zero_padded(spark):
    partitions = [[[2.0, 2.0]] * 2, [[2.0]], [[]], [None]]
    df, *other_dfs = (make_vectors_df(spark, partition) for partition in partitions)
    for other_df in other_dfs:
        df = df.union(other_df)
    model = fit_whitening(df)
    covariance = np.cov([[2, 2, 2, 0], [2, 2, 0, 0]], bias=True)
    assert (model.n, model.sums.tolist()) == (4, [6, 4])
    assert model.variances == pytest.approx(np.linalg.eigvalsh(covariance)[::-1])


def test_integer_sum_overflow_raises(spark):
    with pytest.raises(PythonException, match="may not fit a long"):
        vector_blocks.pack_vectors(
            make_vectors_df(spark, [[2**62]] * 2, "long"), "embedding"
        ).collect()
