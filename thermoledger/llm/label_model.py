"""Weak supervision: estimate labeler accuracies from votes alone and train a classifier on the result.

Both steps operate on a table of distinct feature patterns and their counts, which Spark aggregates
over the whole corpus. The table's size depends only on the number of features.
"""

from __future__ import annotations

import numpy as np

# Prior on each labeler's accuracy, and its strength as a pseudo-count of votes.
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTE_COUNT = 20
_ACCURACY_RANGE = (0.55, 0.99)
# Fraction of each pattern's training weight assigned to copies with one vote masked.
_VOTE_DROPOUT_RATE = 0.15
_L2_PENALTY = 4.0
_MAX_ITERATIONS = 500


def log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def estimate_accuracies(
    votes: np.ndarray, priors: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation (Dawid and Skene, 1979).

    ``votes[pattern, labeler]`` is +1, -1 or 0 (abstain). Only agreement and disagreement between
    labelers are informative, so patterns with a single vote get zero weight.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    for _ in range(_MAX_ITERATIONS):
        posteriors = _sigmoid(log_odds(priors) + votes @ log_odds(accuracies))
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_VOTE_COUNT * _PRIOR_ACCURACY) / (
            counts @ np.abs(votes) + _PRIOR_VOTE_COUNT
        )
        previous = accuracies
        accuracies = estimate.clip(*_ACCURACY_RANGE)
        if np.allclose(previous, accuracies, rtol=0, atol=1e-9):
            break
    return accuracies


def train_classifier(
    features: np.ndarray,
    num_labelers: int,
    initial_weights: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights to the soft labels produced by ``initial_weights``.

    The first ``num_labelers`` features are votes. Vote dropout makes the classifier use the other
    features too, so it can score candidates on which labelers abstain. The L2 penalty shrinks the
    weights towards ``initial_weights``.
    """
    soft_labels = np.tile(_sigmoid(features @ initial_weights), num_labelers + 1)
    augmented = np.vstack(
        [
            features,
            *(
                features * (np.arange(len(initial_weights)) != i)
                for i in range(num_labelers)
            ),
        ]
    )
    sample_weights = np.outer(
        [1 - _VOTE_DROPOUT_RATE, *[_VOTE_DROPOUT_RATE / num_labelers] * num_labelers],
        counts,
    ).ravel()
    # A fixed bound on the Hessian guarantees that every step improves the objective (Böhning and Lindsay, 1988).
    inverse_hessian = np.linalg.inv(
        (augmented.T * sample_weights) @ augmented / 4
        + _L2_PENALTY * np.eye(len(initial_weights))
    )
    weights = initial_weights
    for _ in range(_MAX_ITERATIONS):
        errors = soft_labels - _sigmoid(augmented @ weights)
        weights = weights + inverse_hessian @ (
            augmented.T @ (sample_weights * errors)
            - _L2_PENALTY * (weights - initial_weights)
        )
    return weights
