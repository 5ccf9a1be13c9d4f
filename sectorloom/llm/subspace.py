"""Matrix-free solver for the leading eigenpairs of a covariance matrix.

Uses Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006), which only
needs products with tall, thin matrices. Each product is a pass over the data, so the filter's
interval and degree are chosen to keep the number of passes low.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

# The subspace has twice the requested dimensions plus this many, which separates the damped part
# of the spectrum from the requested eigenvalues.
OVERSAMPLING_VECTORS = 8

# Expand the subspace if that gap is below this fraction of the damped interval, as happens with
# repeated eigenvalues.
MIN_SPECTRAL_GAP = 0.005

INITIAL_DEGREE = 4
MAX_DEGREE = 32

# Maximum amplification of one direction relative to another before QR loses the weaker one.
MAX_GAIN = 1e10


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, unit eigenvectors as columns, and convergence diagnostics.

    ``residual`` is the largest norm of ``V q - e q``, relative to the largest eigenvalue.
    """

    values: np.ndarray
    vectors: np.ndarray
    residual: float
    n_passes: int


class ConvergenceError(ArithmeticError):
    """Raised when the eigenpairs do not converge within the maximum number of passes."""


def leading_eigenpairs(
    product: MatrixProduct, dimension: int, k: int, tolerance: float, max_passes: int
) -> Eigenpairs:
    """Compute the top ``k`` eigenpairs, iterating until their residuals meet the tolerance.

    Each iteration filters, orthonormalises and rotates the subspace. Signs are chosen so that each
    eigenvector's largest-magnitude entry is positive.
    """
    rng = np.random.default_rng(0)
    tracker = _PassTracker(product, rng.standard_normal((dimension, 1)))
    block = rng.standard_normal(
        (dimension, min(dimension, 2 * k + OVERSAMPLING_VECTORS))
    )
    degree_limit = INITIAL_DEGREE
    while True:
        values, vectors, residuals = _rayleigh_ritz(tracker, np.linalg.qr(block).Q)
        residual = float(residuals[:k].max())
        if residual <= tolerance:
            signs = np.sign(
                vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
            )
            return Eigenpairs(
                values[:k], (vectors * signs)[:, :k], residual, tracker.count
            )
        if tracker.count >= max_passes:
            raise ConvergenceError(
                f"the residual is still {residual:.1e} after {tracker.count} passes"
            )

        n_locked = int((residuals > tolerance).argmax())
        upper_bound = max(values[-1], tolerance * values[0])
        lower_bound = tracker.spectrum_floor()
        lower_bound = lower_bound if lower_bound < (1 - 1e-6) * upper_bound else 0.0
        centre = (upper_bound + lower_bound) / 2
        radius = (upper_bound - lower_bound) / 2
        growth = np.arccosh(np.maximum((values - centre) / radius, 1 + 1e-9))
        required_degree = math.log(10 * residual / tolerance) / growth[k - 1]
        degree = max(
            min(
                math.ceil(required_degree),
                int(math.log(MAX_GAIN) / growth[n_locked]),
                degree_limit,
            ),
            1,
        )
        locked, active = np.hsplit(vectors, [n_locked])
        block = np.hstack(
            [
                locked,
                _apply_chebyshev_filter(
                    tracker, active, locked, centre, radius, degree
                ),
            ]
        )
        degree_limit = min(2 * degree_limit, MAX_DEGREE)
        if values[k - 1] - upper_bound < MIN_SPECTRAL_GAP * 2 * radius:
            n_extra = min(len(values) // 2, dimension - len(values))
            block = np.hstack([block, rng.standard_normal((dimension, n_extra))])


class _PassTracker:
    """Count matrix products and append a Lanczos vector to estimate the spectrum's lower bound."""

    def __init__(self, product: MatrixProduct, start: np.ndarray):
        self.count = 0
        self._product = product
        self._basis = start / np.linalg.norm(start)
        self._images = start[:, :0]

    def __call__(self, block: np.ndarray) -> np.ndarray:
        self.count += 1
        lanczos_vec = self._basis[:, self._images.shape[1] :]
        result, image = np.hsplit(
            self._product(np.hstack([block, lanczos_vec])), [block.shape[1]]
        )
        self._images = np.hstack([self._images, image])
        if self.count < min(MAX_DEGREE, len(block)):
            next_vec = np.linalg.qr(np.hstack([self._basis, image])).Q[:, -1:]
            self._basis = np.hstack([self._basis, next_vec])
        return result

    def spectrum_floor(self) -> float:
        """Return the smallest Ritz value minus its residual norm.

        The result is clamped at zero because a covariance matrix has no negative eigenvalues.
        """
        basis = self._basis[:, : self._images.shape[1]]
        values, rotation = np.linalg.eigh(basis.T @ self._images)
        residual = np.linalg.norm((self._images - values[0] * basis) @ rotation[:, 0])
        return max(float(values[0] - residual), 0.0)


def _rayleigh_ritz(product: MatrixProduct, basis: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the subspace's Ritz values, Ritz vectors and relative residual norms."""
    image = product(basis)
    values, rotation = (part[..., ::-1] for part in np.linalg.eigh(basis.T @ image))
    vectors = basis @ rotation
    residuals = (image @ rotation - vectors * values) / (values[0] or 1.0)
    return values, vectors, np.linalg.norm(residuals, axis=0)


def _apply_chebyshev_filter(
    product: MatrixProduct,
    block: np.ndarray,
    locked: np.ndarray,
    centre: float,
    radius: float,
    degree: int,
) -> np.ndarray:
    """Apply the Chebyshev polynomial bounded by 1 on ``[centre - radius, centre + radius]``.

    The ``locked`` vectors are projected out at every step so rounding errors cannot reintroduce
    them.
    """

    def shifted_product(columns: np.ndarray) -> np.ndarray:
        shifted = (product(columns) - centre * columns) / radius
        return shifted - locked @ (locked.T @ shifted)

    previous, current = block, shifted_product(block)
    for _ in range(degree - 1):
        previous, current = current, 2 * shifted_product(current) - previous
    return current
