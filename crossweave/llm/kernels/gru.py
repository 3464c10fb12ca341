"""A GRU language model with a class-factored softmax, trained by truncated backpropagation through time.

Token ID 0 is the end token, which also serves as each document's start token. Consecutive IDs form
equal-sized classes, and a token's probability is P(class) * P(token | class).
"""

from collections.abc import Iterator

import numpy as np

from crossweave.functions.workers import register_pickle_by_value
from crossweave.llm.kernels.batches import lengths_to_offsets, spans

register_pickle_by_value(__name__)

END_TOKEN_ID = 0
# Number of tokens whose hidden states are held in memory at once during scoring.
SCORING_WINDOW = 16_384
# Target number of updates per token stream, and bounds on the batch size (lanes) chosen to reach it.
UPDATES, LEAST_LANES, MOST_LANES = 64, 16, 512

Weights = dict[str, np.ndarray]


def init_weights(
    token_frequencies: np.ndarray, class_size: int, hidden: int, seed: int
) -> Weights:
    """Initialize weights that predict the unigram distribution of `token_frequencies`, regardless of context."""
    frequencies = np.maximum(token_frequencies, 1e-12).reshape(-1, class_size, 1)
    n_classes = len(frequencies)
    rng = np.random.default_rng(seed)
    weights = {
        "embedding": rng.normal(0, 0.3, (frequencies.size, hidden)),
        # Stacked as update gate, reset gate, candidate state. The initial bias favours keeping the previous state.
        "input": rng.normal(0, hidden**-0.5, (3, hidden, hidden)),
        "recurrent": rng.normal(0, hidden**-0.5, (3, hidden, hidden)),
        "gate_bias": np.array([1.0, 0, 0]).reshape(3, 1, 1) * np.ones(hidden),
        "class": np.zeros((n_classes, hidden)),
        "class_bias": np.log(frequencies.sum(axis=1) / frequencies.sum()),
        "word": np.zeros((n_classes, class_size, hidden)),
        "word_bias": np.log(frequencies / frequencies.sum(axis=1, keepdims=True)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_log_likelihoods(
    weights: Weights,
    tokens: np.ndarray,
    offsets: np.ndarray,
    window: int = SCORING_WINDOW,
) -> np.ndarray:
    """Return the natural log-likelihood of each document.

    Documents are delimited by `offsets` and must finish with the end token. They are scored together
    as a packed batch, longest first. Hidden states carry over between windows, so the window size
    affects memory use but not the result.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    prev_tokens = np.roll(tokens, 1)
    state = np.zeros(
        (len(lengths), weights["embedding"].shape[1]), weights["embedding"].dtype
    )
    totals, start_step = np.zeros(len(lengths)), 0
    while start_step < len(batch_sizes):
        end_step = max(
            start_step + 1,
            np.searchsorted(step_offsets, step_offsets[start_step] + window, "right")
            - 1,
        )
        step_sizes = batch_sizes[start_step:end_step]
        doc_indices = order[spans(np.zeros_like(step_sizes), step_sizes)]
        positions = offsets[doc_indices] + np.repeat(
            np.arange(start_step, end_step), step_sizes
        )
        inputs = (
            weights["embedding"][prev_tokens[positions]] @ weights["input"]
            + weights["gate_bias"]
        )
        states = np.empty_like(inputs[0])
        bounds = lengths_to_offsets(step_sizes).tolist()
        for start, end in zip(bounds, bounds[1:]):
            states[start:end] = state = _gru_step(
                weights, inputs[:, start:end], state[: end - start]
            )[0]
        totals += np.bincount(
            doc_indices,
            _compute_token_log_probs(weights, states, tokens[positions])[0],
            len(totals),
        )
        start_step = end_step
    return totals


def compute_gradients(
    weights: Weights, prev_tokens: np.ndarray, tokens: np.ndarray, state: np.ndarray
) -> tuple[float, Weights, np.ndarray]:
    """Return the loss, truncated gradients and final state for one window of `tokens`, shaped (steps, batch size)."""
    n_steps, batch_size = tokens.shape
    embedded = weights["embedding"][prev_tokens]
    states, activations = np.empty_like(embedded), []
    for step in range(n_steps):
        prev_state = state.copy()
        prev_state[prev_tokens[step] == END_TOKEN_ID] = 0
        state, *intermediates = _gru_step(
            weights,
            embedded[step] @ weights["input"] + weights["gate_bias"],
            prev_state,
        )
        states[step] = state
        activations.append((prev_state, *intermediates))

    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    log_probs, grad_states = _compute_token_log_probs(
        weights, states.reshape(n_steps * batch_size, -1), tokens.ravel(), grads
    )
    grad_states = grad_states.reshape(states.shape)
    grad_embedded = np.empty_like(embedded)
    grad_carry = np.zeros_like(state)
    grad_gates = np.empty((3, *state.shape), state.dtype)
    ones = np.ones((1, batch_size), state.dtype)
    input_transposed, recurrent_transposed = (
        weights[name].transpose(0, 2, 1).copy() for name in ("input", "recurrent")
    )
    for step in reversed(range(n_steps)):
        prev_state, (update, reset), candidate, recurrent_term = activations[step]
        grad_state = grad_states[step] + grad_carry
        grad_candidate = grad_state * (1 - update)
        grad_gates[2] = grad_candidate * (1 - candidate * candidate)
        grad_recurrent_term = grad_gates[2] * reset
        grad_gates[1] = grad_recurrent_term * recurrent_term * (1 - reset)
        grad_gates[0] = grad_candidate * update * (prev_state - candidate)
        grads["input"] += embedded[step].T @ grad_gates
        grads["gate_bias"] += ones @ grad_gates
        grad_embedded[step] = (grad_gates @ input_transposed).sum(axis=0)
        grad_gates[2] = grad_recurrent_term
        grads["recurrent"] += prev_state.T @ grad_gates
        grad_carry = grad_state * update + (grad_gates @ recurrent_transposed).sum(
            axis=0
        )
        grad_carry[prev_tokens[step] == END_TOKEN_ID] = 0
    vocab_size, hidden = weights["embedding"].shape
    flat_indices = prev_tokens.reshape(-1, 1).astype(np.int64) * hidden + np.arange(
        hidden
    )
    grads["embedding"][:] = np.bincount(
        flat_indices.ravel(), grad_embedded.ravel(), vocab_size * hidden
    ).reshape(vocab_size, hidden)
    return -float(log_probs.sum()), grads, state


def train(
    weights: Weights, streams: Iterator[np.ndarray], window: int, learning_rate: float
) -> None:
    """Update `weights` in place with one epoch of Adam over token streams of whole documents."""
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    n_updates = 0
    for stream in streams:
        batch_size = int(
            np.clip(len(stream) // (window * UPDATES), LEAST_LANES, MOST_LANES)
        )
        # Pad the last sequence in the batch by wrapping around to the start of the stream.
        shape = (batch_size, -(-len(stream) // batch_size))
        tokens = np.resize(stream, shape).T
        prev_tokens = np.resize(np.roll(stream, 1), shape).T
        state = np.zeros((batch_size, weights["embedding"].shape[1]), np.float32)
        # Small batches give noisy gradients, so scale the learning rate down.
        scaled_rate = learning_rate * (batch_size / MOST_LANES) ** 0.25
        for start in range(0, len(tokens), window):
            steps = slice(start, start + window)
            _, grads, state = compute_gradients(
                weights, prev_tokens[steps], tokens[steps], state
            )
            n_updates += 1
            step_size = (
                scaled_rate * (1 - 0.99**n_updates) ** 0.5 / (1 - 0.9**n_updates)
            )
            for name, grad in grads.items():
                first_moments[name] += 0.1 * (grad - first_moments[name])
                second_moments[name] += 0.01 * (grad * grad - second_moments[name])
                weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-3)
                )


def _gru_step(
    weights: Weights, inputs: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next state, the update and reset gates, the candidate state and the candidate's recurrent term."""
    recurrent_terms = state @ weights["recurrent"]
    gates = 0.5 + 0.5 * np.tanh(0.5 * (inputs[:2] + recurrent_terms[:2]))
    candidate = np.tanh(inputs[2] + gates[1] * recurrent_terms[2])
    return (
        candidate + gates[0] * (state - candidate),
        gates,
        candidate,
        recurrent_terms[2],
    )


def _compute_token_log_probs(
    weights: Weights,
    states: np.ndarray,
    tokens: np.ndarray,
    grads: Weights | None = None,
):
    """Return each token's log probability and the loss gradient with respect to `states`.

    Output-layer gradients are accumulated into `grads` in place. Without `grads`, the returned gradient is None.
    """

    def log_softmax(layer: str, index, inputs: np.ndarray, targets: np.ndarray):
        logits = weights[layer][index] @ inputs.T
        logits += weights[f"{layer}_bias"][index]
        logits -= logits.max(axis=0)
        target_indices = targets, np.arange(len(targets))
        target_logits = logits[target_indices]
        probs = np.exp(logits, out=logits)
        normalizers = probs.sum(axis=0)
        if grads is None:
            return target_logits - np.log(normalizers), None
        probs /= normalizers
        probs[target_indices] -= 1
        grads[layer][index] += probs @ inputs
        grads[f"{layer}_bias"][index] += probs.sum(axis=1, keepdims=True)
        return target_logits - np.log(normalizers), probs.T @ weights[layer][index]

    n_classes, class_size, _ = weights["word"].shape
    class_ids, word_indices = np.divmod(tokens, class_size)
    log_probs, grad_states = log_softmax("class", ..., states, class_ids)
    bounds = lengths_to_offsets(np.bincount(class_ids, minlength=n_classes)).tolist()
    order = np.argsort(class_ids.astype(np.uint16), kind="stable")
    grouped = states[order]
    word_indices = word_indices[order]
    word_log_probs = np.empty(len(order), states.dtype)
    for class_id, (start, end) in enumerate(zip(bounds, bounds[1:])):
        if start < end:
            word_log_probs[start:end], grad = log_softmax(
                "word", class_id, grouped[start:end], word_indices[start:end]
            )
            if grads is not None:
                grouped[start:end] = grad
    log_probs[order] += word_log_probs
    if grads is not None:
        grad_states[order] += grouped
    return log_probs, grad_states
