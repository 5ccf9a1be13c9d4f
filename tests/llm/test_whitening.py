"""Test PCA whitening against a full eigendecomposition of the covariance matrix."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sectorloom.llm import jobs
from sectorloom.llm.subspace import ConvergenceError, leading_eigenpairs
from sectorloom.llm.whitening import fit_whitening
from tests.helpers import (
    add_input_files,
    make_arrow_table,
    make_df,
    read_input,
    to_tuples,
)
from tests.llm.samples import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"

SPECTRA = {
    "flat": np.linspace(1.15, 1, 64),
    "one giant": np.r_[1e7, np.linspace(1.3, 1, 99)],
    "power law": 1 / np.arange(1, 301),
    "steep": 10.0 ** -np.arange(60),
    "ties across the last component": np.r_[
        3, 3, 3, np.full(40, 2), np.linspace(1, 0, 30)
    ],
    "a cluster wider than the subspace": np.r_[np.linspace(1.02, 1, 40), np.zeros(30)],
    "all equal": np.ones(50),
    "low rank": np.r_[5, 4, 3, np.zeros(61)],
}


def make_matrix_with_spectrum(spectrum):
    basis = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    ).Q
    return basis * spectrum @ basis.T


@pytest.mark.parametrize("name", SPECTRA)
def test_eigensolver_converges_on_difficult_spectra(name):
    spectrum = SPECTRA[name]
    matrix = make_matrix_with_spectrum(spectrum)
    block_widths = []

    def matmul(block):
        block_widths.append(block.shape[1])
        return matrix @ block

    values, vectors, _, n_passes = leading_eigenpairs(
        matmul, len(matrix), 8, 1e-13, 1_000
    )
    assert values == pytest.approx(spectrum[:8], rel=0, abs=1e-12 * spectrum[0])
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * spectrum[0]
    assert vectors.T @ vectors == pytest.approx(np.eye(8), abs=1e-12)
    assert n_passes == len(block_widths) < 200
    assert max(block_widths) == 25 or spectrum[7] == spectrum[24]


def test_filtered_iteration_needs_under_a_tenth_of_unfiltered_passes():
    spectrum = SPECTRA["flat"]
    baseline_passes = math.log(1e-13) / math.log(spectrum[24] / spectrum[7])
    assert (
        leading_eigenpairs(
            make_matrix_with_spectrum(spectrum).dot, 64, 8, 1e-13, 1_000
        ).n_passes
        < baseline_passes / 10
    )
    with pytest.raises(ConvergenceError):
        leading_eigenpairs(make_matrix_with_spectrum(spectrum).dot, 64, 8, 1e-13, 3)


def test_whitening_job_matches_full_eigendecomposition(spark, tiny_data, tmp_path):
    rows = sorted(
        to_tuples(read_input(tiny_data, "embeddings").select(["vec_id", "embedding"]))
    )
    invalid_vectors = [None, [None] * 64, [math.nan] * 64, [0.0] * 63 + [-math.inf]]
    table = make_arrow_table(
        [*rows, *((-1, vector) for vector in invalid_vectors)], VECTORS_SCHEMA
    )
    actual = jobs.whitened_embeddings(
        spark, add_input_files(tmp_path, embeddings=table)
    )
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 2,
        *["double"] * 3,
    ]
    actual = actual.orderBy("vec_id", "component").toPandas()

    x = np.floor(1024 * np.array([vector for _, vector in rows])).astype(int) + 100_000
    values, vectors = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(x.T, bias=True))
    )
    expected = (x - x.mean(axis=0)) @ vectors[:, :8] / np.sqrt(values[:8])
    whitened = actual.whitened.to_numpy().reshape(-1, 8)
    assert whitened == pytest.approx(
        expected * np.sign((whitened * expected).sum(axis=0)), abs=1e-9
    )
    assert actual.component.tolist() == [*range(1, 9)] * len(x) and set(actual.n) == {
        len(x)
    }
    assert (
        actual.deviation[::8].tolist()
        == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    assert actual.explained[:8].tolist() == pytest.approx(
        values[:8] / values.sum(), rel=1e-12
    )
    assert actual.identity_error.nunique() == 1 and actual.identity_error[0] < 1e-12


def test_handles_low_rank_input_with_invalid_and_duplicate_rows(spark):
    vectors = [
        [3.0, 0.0, 0.0],
        [-3.0],
        [0.0, 1.0],
        [0.0, -1.0, 0.0],
        [],
        None,
        [1.0, math.nan],
    ]
    df = with_conflicting_columns(
        make_df(spark, enumerate(vectors), VECTORS_SCHEMA), "vector", "pos", "col"
    )
    model = fit_whitening(df.union(df))
    assert (model.n, model.variances) == (10, pytest.approx([3.6, 0.4]))
    whitened_df = df.orderBy("vec_id").select(model.whiten(F.col("embedding")))
    whitened = [vector for (vector,) in whitened_df.collect()]
    directions = np.array([[1, 0], [-1, 0], [0, 1], [0, -1], [0, 0]])
    assert (
        np.array(whitened[:5]) == pytest.approx(math.sqrt(2.5) * directions)
        and whitened[5:] == [None] * 2
    )


def test_large_mean_does_not_reduce_precision(spark):
    x = np.random.default_rng(0).integers(-50, 50, (300, 4)) * [4, 3, 2, 1]
    model = fit_whitening(
        make_df(spark, enumerate((x + 1e10).tolist()), VECTORS_SCHEMA)
    )
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1], 1e-12
    )


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.1, 0.7]], [[0.1, 0.7]] * 7])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    data = add_input_files(
        tmp_path, embeddings=make_arrow_table(enumerate(vectors), VECTORS_SCHEMA)
    )
    assert jobs.whitened_embeddings(spark, data).collect() == []
    assert len(fit_whitening(jobs.read(spark, data, "embeddings")).variances) == 0


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    data = add_input_files(
        tmp_path,
        embeddings=make_arrow_table(enumerate([[-1e7], [0.0], [1e7]]), VECTORS_SCHEMA),
    )
    actual = jobs.whitened_embeddings(spark, data).orderBy("vec_id").collect()
    assert [row.deviation for row in actual] == [None, 0, None]
