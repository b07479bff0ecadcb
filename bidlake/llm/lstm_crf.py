"""A bidirectional LSTM with a linear-chain CRF on top (Huang et al., 2015), which tags sequences of symbols.

Arrays are time-major, with the batch dimension last. One time step of a whole batch, in both directions, is then a
single matrix product and a few operations on contiguous rows, which makes numpy fast enough to process a corpus.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# The tag of a symbol outside any span.
OUTSIDE_TAG = 0

_EMBEDDING_SIZE = 7
_BATCH_SIZE = 64
_LEARNING_RATE = 0.045


class Tagger(NamedTuple):
    """The model weights, or their gradients."""

    embedding: np.ndarray
    """Embedding matrix with one column per symbol."""
    gates: np.ndarray
    """Per-direction weights from [hidden state, embedding, 1] to the output, input, forget and candidate gates."""
    emissions: np.ndarray
    """Per-direction projection from the hidden state to tag scores."""
    biases: np.ndarray
    transitions: np.ndarray
    """CRF transition scores, indexed by [previous tag, next tag]."""


def fit_tagger(
    symbols: np.ndarray,
    tags: np.ndarray,
    vocab_size: int,
    num_tags: int,
    hidden_size: int,
    steps: int,
    seed: int = 0,
) -> Tagger:
    """Maximise the likelihood of ``tags`` with Adam. ``symbols`` and ``tags`` have one column per sequence."""
    rng = np.random.default_rng(seed)
    tagger = init_tagger(vocab_size, num_tags, hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(symbols.shape[1], size=_BATCH_SIZE)
        _, grads = loss_and_gradient(
            tagger, symbols.take(batch, axis=1), tags.take(batch, axis=1)
        )
        # Clip gradients by global norm so that a single batch cannot destabilise training.
        clip_scale = 1 / max(
            float(sum(np.vdot(grad, grad) for grad in grads)) ** 0.5, 1
        )
        step_size = (
            _LEARNING_RATE
            * min(2 * (1 - step / steps), 1)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            tagger, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_scale * grad - first_moment)
            second_moment += 0.01 * ((clip_scale * grad) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        # Cap transitions at the outside-to-outside score, so a span always needs support from the emission scores.
        np.minimum(
            tagger.transitions,
            tagger.transitions[OUTSIDE_TAG, OUTSIDE_TAG],
            out=tagger.transitions,
        )
    return tagger


def init_tagger(
    vocab_size: int, num_tags: int, hidden_size: int, rng: np.random.Generator
) -> Tagger:
    """Initialise the weights randomly, with positive forget gate biases."""
    gates = rng.normal(0, 0.3, (2, 4 * hidden_size, hidden_size + _EMBEDDING_SIZE + 1))
    gates[:, 2 * hidden_size : 3 * hidden_size, -1] = np.linspace(0.5, 3, hidden_size)
    embedding = rng.normal(0, 0.3, (_EMBEDDING_SIZE, vocab_size))
    emissions = rng.normal(0, 0.3, (2, num_tags, hidden_size))
    weights = (
        embedding,
        gates,
        emissions,
        np.zeros((num_tags, 1)),
        np.zeros((num_tags, num_tags)),
    )
    return Tagger(*(array.astype(np.float32) for array in weights))


def tag_scores(tagger: Tagger, symbols: np.ndarray) -> np.ndarray:
    """Return emission scores indexed by step, tag and sequence. Uses :func:`tabulated_tanh` for float32 weights."""
    tanh = tabulated_tanh() if tagger.gates.dtype == np.float32 else np.tanh
    scores = np.tile(tagger.biases, (len(symbols), 1, symbols.shape[1]))
    for step, (state, _, _) in enumerate(_iter_lstm_steps(tagger, symbols, tanh)):
        forward_scores, backward_scores = tagger.emissions @ state
        scores[step] += forward_scores
        scores[-1 - step] += backward_scores
    return scores


def tabulated_tanh() -> Callable[..., np.ndarray]:
    """Return a fast float32 tanh that uses a lookup table keyed on the upper 16 bits. The error is below 0.002."""
    midpoints = (np.arange(1 << 16, dtype=np.uint32) << 16 | 1 << 15).view(np.float32)
    lookup_table = np.tanh(np.nan_to_num(midpoints))
    return lambda x, out: lookup_table.take(
        x.view(np.uint32) >> 16, out=out, mode="wrap"
    )


def decode_tags(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the most likely tags, indexed by step and sequence.

    Most sequences have no span. If no tag outscores :data:`OUTSIDE_TAG` at any step, even with the maximum gain from
    transitions, the all-outside path is optimal. Viterbi decoding runs only on the remaining sequences.
    """
    transition_gains = transitions - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    max_gain = max(transition_gains[1:].max(), 0) + max(
        transition_gains[OUTSIDE_TAG].max(), 0
    )
    candidate_indices = np.flatnonzero(
        (scores[:, 1:].max(axis=1) + max_gain > scores[:, OUTSIDE_TAG]).any(axis=0)
    )
    tags = np.full((len(scores), scores.shape[2]), OUTSIDE_TAG, np.uint8)
    if len(candidate_indices):
        tags[:, candidate_indices] = _viterbi(
            scores.take(candidate_indices, axis=2), transitions
        )
    return tags


def loss_and_gradient(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Return the mean loss (CRF negative log likelihood plus per-symbol cross-entropy) and its gradient.

    The cross-entropy term makes emissions alone favour :data:`OUTSIDE_TAG` on plain text, for :func:`decode_tags`.
    """
    (seq_len, batch_size), hidden_size, dtype = (
        symbols.shape,
        tagger.emissions.shape[2],
        tagger.gates.dtype,
    )
    # Index 0 of each array holds the initial value, before the first step.
    states, gates, cells = (
        np.zeros((seq_len + 1, 2, size, batch_size), dtype)
        for size in (hidden_size, 4 * hidden_size, hidden_size)
    )
    for step, activations in enumerate(_iter_lstm_steps(tagger, symbols), 1):
        states[step], gates[step], cells[step] = activations
    emissions = tagger.emissions @ states[1:]
    scores = emissions[:, 0] + emissions[::-1, 1] + tagger.biases
    scores -= scores.max(axis=1, keepdims=True)

    one_hot = (tags[:, None] == np.arange(len(tagger.biases))[:, None]).astype(dtype)
    loss, d_scores, d_transitions = _crf_loss(scores, tagger.transitions, one_hot)
    probs = np.exp(scores)
    probs /= probs.sum(axis=1, keepdims=True)
    loss -= np.log((probs * one_hot).sum(axis=1)).sum() / batch_size
    d_scores += (probs - one_hot) / batch_size

    d_emissions = _stack_bidirectional(d_scores)
    d_gates, d_inputs = _backprop_through_time(
        tagger, gates[1:], cells, tagger.emissions.mT @ d_emissions
    )
    embedded = _stack_bidirectional(_embedding_table(tagger).take(symbols, axis=0))
    d_embedded = (
        d_inputs[:, 0, hidden_size:-1] + d_inputs[::-1, 1, hidden_size:-1]
    ).swapaxes(0, 1)
    return loss, Tagger(
        np.array(
            [
                np.bincount(symbols.ravel(), row.ravel(), tagger.embedding.shape[1])
                for row in d_embedded
            ],
            dtype,
        ),
        np.concatenate(
            [(d_gates @ inputs).sum(axis=0) for inputs in (states[:-1].mT, embedded)],
            axis=2,
        ),
        (d_emissions @ states[1:].mT).sum(axis=0),
        d_scores.sum(axis=(0, 2))[:, None],
        d_transitions,
    )


def _iter_lstm_steps(
    tagger: Tagger, symbols: np.ndarray, tanh: Callable = np.tanh
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's hidden state, gates and cell state per direction. The next step overwrites these buffers."""
    hidden_size = tagger.emissions.shape[2]
    table = _embedding_table(tagger)
    sizes = tagger.gates.shape[2], 4 * hidden_size, hidden_size, hidden_size
    inputs, gates, cell, scratch = (
        np.zeros((size, 2, symbols.shape[1]), table.dtype) for size in sizes
    )
    (output_gate, input_gate, forget_gate, candidate), sigmoid_gates, state = (
        np.split(gates, 4),
        gates[: 3 * hidden_size],
        inputs[:hidden_size],
    )
    # The sigmoid is a scaled tanh, so one tanh call activates all four gates.
    weights = (
        tagger.gates
        * np.repeat([0.5, 0.5, 0.5, 1], hidden_size).astype(table.dtype)[:, None]
    )
    for step_symbols in _stack_bidirectional(symbols):
        inputs[hidden_size:] = table.take(step_symbols, axis=0).transpose(2, 0, 1)
        np.matmul(weights, inputs.swapaxes(0, 1), out=gates.swapaxes(0, 1))
        tanh(gates, out=gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        cell *= forget_gate
        cell += np.multiply(input_gate, candidate, out=scratch)
        np.multiply(output_gate, tanh(cell, out=scratch), out=state)
        yield state.swapaxes(0, 1), gates.swapaxes(0, 1), cell.swapaxes(0, 1)


def _backprop_through_time(
    tagger: Tagger, gates: np.ndarray, cells: np.ndarray, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate the hidden state gradients to the gate pre-activations and the inputs."""
    hidden_size = cells.shape[2]
    output_gate, input_gate, forget_gate, candidate = np.split(gates, 4, axis=2)
    tanh_cells = np.tanh(cells[1:])
    d_state_d_cell = output_gate * (1 - tanh_cells**2)
    d_gates = gates * (1 - gates)
    d_gates_view = d_gates.reshape(len(gates), 2, 4, hidden_size, -1)
    d_gates_view[:, :, 0] *= tanh_cells
    d_gates_view[:, :, 1] *= candidate
    d_gates_view[:, :, 2] *= cells[:-1]
    d_gates_view[:, :, 3] = input_gate * (1 - candidate**2)
    weights_t = tagger.gates.mT.copy()
    d_cell = np.zeros_like(cells[0])
    d_inputs = np.zeros((len(cells), *weights_t.shape[:2], cells.shape[3]), cells.dtype)
    for step in reversed(range(len(gates))):
        d_state = d_states[step] + d_inputs[step + 1, :, :hidden_size]
        d_cell += d_state * d_state_d_cell[step]
        d_gates_view[step, :, 0] *= d_state
        d_gates_view[step, :, 1:] *= d_cell[:, None]
        np.matmul(weights_t, d_gates[step], out=d_inputs[step])
        d_cell *= forget_gate[step]
    return d_gates, d_inputs[:-1]


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _embedding_table(tagger: Tagger) -> np.ndarray:
    """Return one row per symbol: its embedding followed by a constant 1 for the bias."""
    return np.ascontiguousarray(
        np.pad(tagger.embedding, [(0, 1), (0, 0)], constant_values=1).T
    )


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, one_hot: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean loss and its score and transition gradients with the forward-backward algorithm."""
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)
    batch_size = one_hot.shape[2]
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    normalizers = np.empty_like(exp_scores[:, :1])
    for step, alpha in enumerate(forward):
        if step:
            alpha *= exp_transitions.T @ forward[step - 1]
        alpha /= np.add.reduce(alpha, axis=0, keepdims=True, out=normalizers[step])
    exp_scores /= normalizers
    for step in reversed(range(1, len(exp_scores))):
        exp_scores[step] *= backward[step]
        np.matmul(exp_transitions, exp_scores[step], out=backward[step - 1])
    transition_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    # A dot product of this length would wake a BLAS thread on every core, and they would busy-wait between steps.
    loss = (
        np.log(normalizers).sum()
        - (one_hot * scores).sum()
        - np.vdot(transition_counts, transitions)
    )
    grads = (
        forward * backward - one_hot,
        exp_transitions * (forward[:-1] @ exp_scores[1:].mT).sum(axis=0)
        - transition_counts,
    )
    return loss / batch_size, *(grad / batch_size for grad in grads)


def _viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    path_scores = scores.copy()
    transition_scores = transitions[:, :, None]
    for step in range(1, len(path_scores)):
        path_scores[step] += np.maximum.reduce(
            path_scores[step - 1, :, None] + transition_scores
        )
    tags = np.empty((len(path_scores), path_scores.shape[2]), np.intp)
    tags[-1] = path_scores[-1].argmax(axis=0)
    for step in reversed(range(len(path_scores) - 1)):
        tags[step] = (
            path_scores[step] + transitions.take(tags[step + 1], axis=1)
        ).argmax(axis=0)
    return tags
