"""Weak supervision from labeler votes, without ground truth (Dawid and Skene, 1979; Ratner et al., "Snorkel", 2017).

Both models are fitted on a histogram: each distinct row of binary evidence, with its candidate count.
The histogram's size depends on the number of labelers, not on the size of the corpus.
"""

from __future__ import annotations

import numpy as np

# Prior on labeler reliability, and its strength as a pseudo-count of votes.
ASSUMED_RELIABILITY, ASSUMED_VOTES = 0.85, 20
# Clipping bounds: labelers stay better than chance but imperfect, and neither class collapses to zero.
RELIABILITY_RANGE = (0.55, 0.99)
PREVALENCE_RANGE = (0.25, 0.75)
L2_PENALTY = 0.01
MAX_STEPS, TOLERANCE = 500, 1e-9


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate each labeler's accuracy when it does not abstain, and the prevalence of the positive class.

    `votes` has one column per labeler, with values 1 (positive), -1 (negative) and 0 (abstain).
    Expectation-maximisation alternates between updating candidate posteriors and labeler reliabilities.
    Rows with fewer than two votes are excluded, since no other labeler can confirm or contradict them.
    """
    has_overlap = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_overlap]
    counts = counts[has_overlap]
    reliabilities = np.full(votes.shape[1], ASSUMED_RELIABILITY)
    prevalence = 0.5
    for _ in range(MAX_STEPS):
        posteriors = compute_posteriors(votes, reliabilities, prevalence)
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        accuracies = (expected_correct + ASSUMED_RELIABILITY * ASSUMED_VOTES) / (
            counts @ np.abs(votes) + ASSUMED_VOTES
        )
        prevalence = np.clip(
            (counts @ posteriors + ASSUMED_VOTES / 2) / (counts.sum() + ASSUMED_VOTES),
            *PREVALENCE_RANGE,
        )
        reliabilities, previous = np.clip(accuracies, *RELIABILITY_RANGE), reliabilities
        if np.abs(reliabilities - previous).max(initial=0) < TOLERANCE:
            break
    return reliabilities, float(prevalence)


def compute_posteriors(
    votes: np.ndarray, reliabilities: np.ndarray, prevalence: float
) -> np.ndarray:
    """Return the probability that each candidate is positive given its votes, assuming independent labeler errors."""
    return _logistic(_log_odds(prevalence) + votes @ _log_odds(reliabilities))


def fit_classifier(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on soft labels with damped Newton steps; return the bias followed by the weights."""
    design = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(MAX_STEPS):
        predictions = _logistic(design @ weights)
        gradient = (
            design.T @ (counts * (predictions - soft_labels)) + L2_PENALTY * weights
        )
        hessian = (
            design.T * (counts * predictions * (1 - predictions))
        ) @ design + L2_PENALTY * np.eye(len(weights))
        step = np.linalg.lstsq(hessian, gradient)[0]
        weights -= step / max(1, step_norm := np.abs(step).max())
        if step_norm < TOLERANCE:
            break
    return weights


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _log_odds(probability):
    return np.log(probability / (1 - probability))
