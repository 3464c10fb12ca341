"""Block-wise fitting of lexicon term weights, with the blocks optimized in parallel tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crossweave.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_ITERATIONS = 600
# The weight at which the L2 and L1 penalty terms have equal gradients.
RIDGE_SCALE = 20


def fit_block(
    block: pa.Table,
    labels: np.ndarray,
    logits: np.ndarray,
    n_blocks: int,
    sparsity: float,
) -> pa.Table:
    """Update the non-negative `weight` of each `term`, whose sparse feature column is given by `rows` and `values`.

    Runs elastic-net logistic regression with projected Adam, starting from the current `logits`. Each block
    assumes that every other block shifts the logits as much as it does. By convexity, the combined updates
    then reduce the loss (Smith et al., "CoCoA", 2018). With a single block, this finds the optimum.
    """
    block = block.sort_by("term").combine_chunks()
    rows, values = (
        pc.list_flatten(block[name]).to_numpy() for name in ("rows", "values")
    )
    columns = pc.list_parent_indices(block["rows"]).to_numpy()
    initial_weights = block["weight"].to_numpy()
    # The last element is the bias update.
    delta, first_moment, second_moment = np.zeros((3, len(initial_weights) + 1))
    for step in range(NUM_ITERATIONS):
        updated_logits = logits + n_blocks * (
            delta[-1] + np.bincount(rows, delta[columns] * values, len(labels))
        )
        errors = _logistic(updated_logits) - labels
        penalty_grad = sparsity * (1 + (initial_weights + delta[:-1]) / RIDGE_SCALE)
        grad = np.append(
            np.bincount(columns, errors[rows] * values, len(initial_weights))
            + penalty_grad,
            errors.sum(),
        )
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad * grad - second_moment)
        delta -= (
            0.2
            / n_blocks
            * (1 - step / NUM_ITERATIONS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        delta[:-1] = np.maximum(delta[:-1], -initial_weights)
    return block.set_column(
        block.schema.get_field_index("weight"), "weight", [initial_weights + delta[:-1]]
    )


def fit_bias(labels: np.ndarray, margins: np.ndarray) -> float:
    """Use bisection to find the bias at which the mean score equals the smoothed fraction of toxic labels."""
    toxic_rate = (labels.sum() + 0.5) / (len(labels) + 1.5)
    low = -50 - margins.max(initial=0)
    high = 50
    for _ in range(80):
        middle = (low + high) / 2
        too_high = _logistic(middle + np.append(margins, 0)).mean() > toxic_rate
        low, high = (low, middle) if too_high else (middle, high)
    return float(low)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
