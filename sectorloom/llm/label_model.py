"""A generative label model for weak supervision (Dawid and Skene, 1979; Ratner et al., 2017).

A latent class determines how likely each noisy labeling function (LF) is to fire. Each LF may
depend on one other, following the tree of strongest within-class correlations (Chow and Liu, 1968),
so that redundant LFs are not double-counted. The model is fitted by expectation maximization on
vote pattern counts, which are sufficient statistics for the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sectorloom.llm.logistic import sigmoid

MAX_ITERATIONS = 1_000
CONVERGENCE_TOLERANCE = 1e-6

# LFs whose absolute within-class correlation is below this are treated as independent.
MIN_CORRELATION = 0.2

# Pseudo-count, in documents, used to smooth every estimate.
PRIOR_ROWS = 1.0

# Prior probability that an LF fires on clean and on toxic texts, respectively.
PRIOR_FIRING_RATES = np.array([[0.01], [0.2]])


@dataclass(frozen=True)
class LabelModel:
    """Fitted class priors and per-class LF firing rates, ``firing[class, lf]``.

    ``correlation[lf, other]`` is the within-class correlation, ``parent[lf]`` is the LF it depends
    on (itself if independent), and ``given[class, parent_vote, lf]`` is its conditional firing
    rate. Class 0 is clean and class 1 is toxic.
    """

    prior: np.ndarray
    firing: np.ndarray
    correlation: np.ndarray
    parent: np.ndarray
    given: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit to vote patterns that occur ``counts`` times; ``labels`` is NaN for unlabeled rows.

        Labels are optional. If both classes are labeled, the total weight of the unlabeled rows is
        capped at that of the labeled rows, so that unlabeled data cannot dominate and change what
        the classes represent (Nigam et al., 2000).
        """
        votes = votes.astype(float)
        weights = counts.astype(float)
        unlabeled = np.isnan(labels)
        if unlabeled.any() and len(set(labels[~unlabeled])) == 2:
            weights[unlabeled] *= min(
                weights[~unlabeled].sum() / weights[unlabeled].sum(), 1
            )
        p_toxic = 1 - 0.2 ** votes.sum(axis=1)
        for _ in range(MAX_ITERATIONS):
            soft_labels = np.where(unlabeled, p_toxic, labels)
            model = cls._estimate(
                votes, weights * np.stack([1 - soft_labels, soft_labels])
            )
            previous = p_toxic
            p_toxic = model.posterior(votes)
            if np.allclose(p_toxic, previous, rtol=0, atol=CONVERGENCE_TOLERANCE):
                break
        return model

    @property
    def accuracy(self) -> np.ndarray:
        """The precision of each LF: the probability that a text is toxic when the LF fires."""
        return self.prior[1] * self.firing[1] / (self.prior @ self.firing)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each row of votes."""
        votes = votes.astype(int)
        p_fire = self.given[:, votes[:, self.parent], np.arange(len(self.parent))]
        loglik_clean, loglik_toxic = np.log(np.where(votes, p_fire, 1 - p_fire)).sum(
            axis=2
        )
        return sigmoid(
            loglik_toxic - loglik_clean + np.log(self.prior[1] / self.prior[0])
        )

    @classmethod
    def _estimate(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        """Estimate the model parameters from per-class row weights (the M-step)."""
        totals = weights.sum(axis=1)
        fired = weights @ votes
        cooccurrence = (weights[:, None, :] * votes.T) @ votes
        prior = (totals + PRIOR_ROWS * np.array([0.9, 0.1])) / (
            totals.sum() + PRIOR_ROWS
        )
        firing = (fired + PRIOR_ROWS * PRIOR_FIRING_RATES) / (
            totals[:, None] + PRIOR_ROWS
        )

        expected = (
            fired[:, :, None]
            * fired[:, None, :]
            / np.maximum(totals, 1e-9)[:, None, None]
        )
        covariance = (cooccurrence - expected).sum(axis=0)
        std = np.sqrt(np.abs(covariance.diagonal()) + PRIOR_ROWS)
        correlation = covariance / np.outer(std, std)
        parent = _maximum_spanning_tree(np.abs(correlation))
        lf_idx = np.arange(len(parent))
        parent = np.where(
            np.abs(correlation[lf_idx, parent]) < MIN_CORRELATION, lf_idx, parent
        )

        both_fired = cooccurrence[:, lf_idx, parent]
        parent_fired = fired[:, parent]
        hits = np.stack([fired - both_fired, both_fired], axis=1)
        trials = np.stack([totals[:, None] - parent_fired, parent_fired], axis=1)
        conditional = (hits + PRIOR_ROWS * firing[:, None]) / (trials + PRIOR_ROWS)
        conditional = np.where(parent == lf_idx, firing[:, None], conditional)
        return cls(
            prior, firing, correlation, parent, conditional.clip(1e-12, 1 - 1e-12)
        )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree. The root is its own parent."""
    parent = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -1)
        src, dst = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parent[dst], in_tree[dst] = src, True
    return parent
