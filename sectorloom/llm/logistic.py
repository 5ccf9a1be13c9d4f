"""Logistic regression on soft labels, for a bounded sample with sparse features."""

from __future__ import annotations

import numpy as np

N_ITERATIONS = 1_500


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    rows: np.ndarray,
    cols: np.ndarray,
    values: np.ndarray,
    *,
    targets: np.ndarray,
    counts: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with sample weights ``counts``, returning the weights and bias.

    ``rows``, ``cols`` and ``values`` hold the positive entries of the feature matrix in COO format.
    Weights are constrained to be non-negative, so one feature cannot offset another. A synthetic
    negative sample with no features keeps the bias well defined. The solver is accelerated
    projected gradient descent, with per-weight step sizes derived from a bound on the curvature.
    """
    targets = np.append(targets, 0.0)
    counts = np.append(counts, 1)
    all_rows = np.arange(len(targets))
    rows = np.append(rows, all_rows)
    values = np.append(values, np.ones(len(targets)))
    cols = np.append(cols, np.full(len(targets), n_features))
    penalties = np.append(np.full(n_features, penalty), 0)
    lower_bounds = np.append(np.zeros(n_features), -np.inf)
    curvature = (
        np.bincount(cols, values * (counts * np.bincount(rows, values))[rows]) / 4
    )
    step = 1 / np.maximum(curvature + penalties, 1e-9)

    weights = lookahead = np.zeros(n_features + 1)
    for n in range(N_ITERATIONS):
        errors = counts * (
            sigmoid(np.bincount(rows, values * lookahead[cols])) - targets
        )
        gradient = np.bincount(cols, values * errors[rows]) + penalties * lookahead
        previous = weights
        weights = np.maximum(lookahead - step * gradient, lower_bounds)
        lookahead = weights + n / (n + 3) * (weights - previous)
    return weights[:-1], float(weights[-1])
