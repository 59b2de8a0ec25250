"""Estimate labeler accuracies from agreement alone and train a classifier on the soft labels.

Uses the Dawid-Skene model (1979) with one accuracy per labeler: votes are conditionally independent given
the true label, and abstentions carry no information. The input is a small table of vote pattern counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Probability that a span is positive when every labeler abstains.
CLASS_PRIOR = 0.3

# Prior accuracy of each labeler and its pseudo-count. The prior also breaks the symmetry between
# the two classes and gives a sensible weight to labelers that never vote.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 20

# Clip accuracies so that every labeler is treated as imperfect but better than chance.
ACCURACY_RANGE = (0.55, 0.95)

MAX_ITERATIONS, TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic model in which a span's log-odds are the bias plus the weighted sum of its votes."""

    accuracies: list[float]
    vote_weights: list[float]
    bias: float


def train_span_classifier(
    patterns: Sequence[tuple[Sequence[int], int]], n_labelers: int
) -> SpanClassifier:
    """Train a classifier on (votes, count) rows. Empty input falls back to the priors."""
    votes = np.array([pattern for pattern, _ in patterns], float).reshape(
        -1, n_labelers
    )
    counts = np.array([count for _, count in patterns], float)

    accuracies = estimate_accuracies(votes, counts)
    features = np.column_stack([votes, np.ones(len(votes))])
    prior = _logit(np.array([PRIOR_ACCURACY] * n_labelers + [CLASS_PRIOR]))
    *weights, bias = _fit_logistic_regression(
        features, _compute_posteriors(votes, accuracies), counts, prior
    ).tolist()
    return SpanClassifier(accuracies.tolist(), weights, bias)


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeler accuracies by expectation-maximisation, alternating posterior and accuracy updates."""
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    n_votes = counts @ np.abs(votes)
    for _ in range(MAX_ITERATIONS):
        posteriors = _compute_posteriors(votes, accuracies)[:, None]
        n_correct = counts @ ((votes > 0) * posteriors + (votes < 0) * (1 - posteriors))
        previous = accuracies
        accuracies = np.clip(
            (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (n_votes + PRIOR_VOTES),
            *ACCURACY_RANGE
        )
        if np.abs(accuracies - previous).max() < TOLERANCE:
            break
    return accuracies


def _compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    return _sigmoid(_logit(CLASS_PRIOR) + votes @ _logit(accuracies))


def _fit_logistic_regression(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with an L2 penalty centred on `prior`.

    Steps use the 1/4 upper bound on the logistic loss curvature, so they cannot overshoot.
    """
    hessian_bound = features.T @ (features * counts[:, None]) / 4 + np.eye(len(prior))
    weights = prior
    for _ in range(MAX_ITERATIONS):
        gradient = features.T @ (
            counts * (soft_labels - _sigmoid(features @ weights))
        ) - (weights - prior)
        step = np.linalg.solve(hessian_bound, gradient)
        weights = weights + step
        if np.abs(step).max() < TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
