"""PCA whitening of embeddings along their leading principal components.

The covariance matrix is never materialised. Each pass computes XᵀXQ for every block of centred
vectors X and a thin matrix Q, and Spark sums the partial results. The driver holds only Q and that
sum, whose sizes depend on the dimension and the number of components, not on the row count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorloom.llm import arrays, corpus, vector_blocks
from sectorloom.llm.subspace import leading_eigenpairs


@dataclass(frozen=True)
class WhiteningSettings:
    """Configuration for the number of components and the convergence criteria.

    A fit converges when no component's residual exceeds ``tolerance`` times the largest variance,
    and fails if that takes more than ``max_passes``. Components with a variance below
    ``least_variance`` times the largest are dropped as numerical noise.
    """

    n_components: int = 8
    tolerance: float = 1e-13
    least_variance: float = 1e-11
    max_passes: int = 1_000

    def __post_init__(self):
        if min(self.n_components, self.tolerance) <= 0:
            raise ValueError("n_components and the tolerance are positive")


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted to ``n`` vectors.

    ``sums`` holds the per-dimension sums, which are exact for integers. ``variances`` holds the
    population variances in descending order, and ``components`` has a unit column for each.
    ``identity_error`` is the maximum absolute difference between the identity matrix and the
    covariance of the whitened vectors, measured on the full dataset.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0
    residual: float = 0.0
    n_passes: int = 0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def whiten(self, vector: Column) -> Column:
        """Centre the vector, project it onto the components and scale to unit variance.

        Returns null for vectors that fail :func:`is_valid_vector`. Shorter vectors are zero-padded,
        and longer ones are truncated to the fitted dimension.
        """
        mean = self.sums / max(self.n, 1)
        projection = self.components / np.sqrt(self.variances)

        def project(vectors: pa.Array) -> pa.Array:
            is_valid = vector_blocks.valid_vector_mask(vectors)
            matrix = vector_blocks.to_dense_matrix(vectors.filter(is_valid), len(mean))
            whitened = (matrix[:, : len(mean)] - mean) @ projection
            offsets = arrays.lengths_to_offsets(is_valid * projection.shape[1])
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=pa.array(~is_valid)
            )

        return arrays.nondeterministic_arrow_udf(project, "array<double>")(
            vector.cast("array<double>")
        )


def is_valid_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and contains only finite values."""
    entries = vector.cast("array<double>")
    return F.coalesce(
        F.forall(entries, lambda entry: F.abs(entry) < float("inf")), F.lit(False)
    )


def fit_whitening(
    df: DataFrame,
    vector_col: str = "embedding",
    settings: WhiteningSettings = WhiteningSettings(),
) -> Whitening:
    """Compute the leading principal components of a numeric array column, without sampling.

    Null vectors and vectors with a null or non-finite element are ignored. Duplicates are kept,
    and shorter vectors are zero-padded. Components with equal variance form an arbitrary
    orthonormal basis of their eigenspace. The number of components is capped by the rank of the
    centred data, so empty input or a single vector yields none. Other columns are not read.
    """
    with corpus.scratch(df.sparkSession) as store:
        blocks = store.save("blocks", vector_blocks.pack_vectors(df, vector_col))
        n, sums, has_variance = _aggregate_block_stats(blocks)
        if not has_variance:
            return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0))

        def average(block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
            return vector_blocks.centred_sum(blocks, sums / n, block_fn) / n

        eigenpairs = leading_eigenpairs(
            lambda basis: average(lambda x: x.T @ (x @ basis)).reshape(basis.shape),
            len(sums),
            min(settings.n_components, len(sums)),
            settings.tolerance,
            settings.max_passes,
        )
        above_cutoff = (
            eigenpairs.values > settings.least_variance * eigenpairs.values[0]
        )
        components = eigenpairs.vectors[:, above_cutoff]
        variances = eigenpairs.values[above_cutoff]

        def compute_moments(centred: np.ndarray) -> np.ndarray:
            whitened = centred @ (components / np.sqrt(variances))
            return np.append(whitened.T @ whitened, np.square(centred).sum())

        covariance, (total_variance,) = np.split(average(compute_moments), [-1])
    identity_error = float(
        np.abs(covariance - np.eye(len(variances)).ravel()).max(initial=0)
    )
    convergence_stats = eigenpairs.residual, eigenpairs.n_passes
    return Whitening(
        n,
        sums,
        components,
        variances,
        float(total_variance),
        identity_error,
        *convergence_stats,
    )


def _aggregate_block_stats(blocks: DataFrame) -> tuple[int, np.ndarray, bool]:
    """Return the vector count, the per-dimension sums, and whether any two vectors differ."""
    exploded = blocks.select(
        "n_rows", F.posexplode(F.arrays_zip("sums", "lowest", "highest"))
    )
    totals = exploded.groupBy("pos").agg(
        F.sum("col.sums").alias("sum"),
        F.sum("n_rows").alias("n"),
        (F.min("col.lowest") < F.max("col.highest")).alias("varies"),
    )
    totals = totals.toArrow().sort_by("pos")
    sums, counts, has_variance = (
        totals[name].to_numpy() for name in ("sum", "n", "varies")
    )
    n = blocks.agg(F.zeroifnull(F.sum("n_rows"))).first()[0]
    return n, sums, bool((has_variance | ((counts < n) & (sums != 0))).any())
