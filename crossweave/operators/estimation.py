"""Fit small statistical models to record pairs.

All features have low cardinality, so one aggregation reduces any number of pairs to a bounded table
of patterns and their counts. The models are fitted on that table, which also makes the results
exactly reproducible regardless of how the pairs are partitioned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

NEWTON_STEPS = 25
L2_PENALTY = 0.5


def _count_patterns(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    pattern_counts = np.array(
        sorted(df.groupBy(*columns).count().collect()), dtype=np.int64
    ).reshape(-1, len(columns) + 1)
    return pattern_counts[:, :-1], pattern_counts[:, -1]


def fit_agreement_weights(
    pairs: DataFrame,
    comparisons: Sequence[str],
    iterations: int = 20,
    epsilon: float = 0.001,
) -> DataFrame:
    """Fit an unsupervised Fellegi-Sunter model to boolean `comparisons` using expectation-maximization.

    Returns one row per `comparison`, with its agreement probability among matches (`m_probability`)
    and non-matches (`u_probability`), and the overall proportion of matches (`match_share`).
    Estimates are clipped to [`epsilon`, 1 - `epsilon`].
    """
    patterns, counts = _count_patterns(pairs, comparisons)
    m = np.full(len(comparisons), 0.9)
    u = np.full(len(comparisons), 0.1)
    prior = 0.5
    for _ in range(iterations if len(counts) else 0):
        p_match = prior * np.where(patterns, m, 1 - m).prod(axis=1)
        p_non_match = (1 - prior) * np.where(patterns, u, 1 - u).prod(axis=1)
        matches, non_matches = (
            counts * joint_prob / (p_match + p_non_match)
            for joint_prob in (p_match, p_non_match)
        )
        estimates = (
            matches @ patterns / matches.sum(),
            non_matches @ patterns / non_matches.sum(),
            matches.sum() / counts.sum(),
        )
        m, u, prior = (
            np.clip(estimate, epsilon, 1 - epsilon) for estimate in estimates
        )
    columns = {
        "comparison": comparisons,
        "m_probability": m,
        "u_probability": u,
        "match_share": np.full(len(m), prior),
    }
    return pairs.sparkSession.createDataFrame(pa.table(columns))


def fit_level_weights(
    pairs: DataFrame, levels: Mapping[str, int], label_column: str
) -> dict[str, list[float]]:
    """Fit a logistic regression of the boolean `label_column` on one-hot encoded categorical features.

    `levels` maps each feature to its number of levels, which are indexed from 0. Returns the weight
    of each level by feature; a pair's log-odds is the sum of the weights of its levels.
    """
    patterns, counts = _count_patterns(pairs, [*levels, label_column])
    design_matrix = np.hstack(
        [
            np.eye(num_levels)[patterns[:, index]]
            for index, num_levels in enumerate(levels.values())
        ]
    )
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (counts * (patterns[:, -1] - probs))
            - L2_PENALTY * weights
        )
        hessian = design_matrix.T * (
            counts * probs * (1 - probs)
        ) @ design_matrix + L2_PENALTY * np.eye(len(weights))
        weights += np.linalg.solve(hessian, gradient)
    weights_by_feature = np.split(weights.round(6), np.cumsum([*levels.values()])[:-1])
    return {
        name: level_weights.tolist()
        for name, level_weights in zip(levels, weights_by_feature)
    }
