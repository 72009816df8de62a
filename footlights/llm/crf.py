"""A linear-chain conditional random field (CRF), vectorized over batches of sequences.

Sequences are sorted by length and packed, so each time step is one array operation over all active
sequences, with no padding. State 0 is the implicit start and end state of every sequence.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np

from footlights.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges


class PackedSequences:
    """Positions of concatenated sequences in time-major order: all of step 0, then step 1, etc."""

    def __init__(self, lengths: np.ndarray) -> None:
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        sequence_ids = longest_first[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ]
        self.positions = lengths_to_offsets(lengths)[sequence_ids] + parent_indices(
            batch_sizes
        )
        self._edges = lengths_to_offsets(batch_sizes).tolist()
        self._widths = [*batch_sizes.tolist(), 0]
        self.firsts = slice(0, self._widths[0])

    def steps(self, backward: bool = False) -> Iterator[tuple[slice, slice, slice]]:
        """Yield slices per time step: continuing positions, their successors, final positions."""
        time_steps = range(len(self._edges) - 1)
        for step in reversed(time_steps) if backward else time_steps:
            start = self._edges[step]
            end = self._edges[step + 1]
            next_size = self._widths[step + 1]
            yield slice(start, start + next_size), slice(end, end + next_size), slice(
                start + next_size, end
            )


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, packed: PackedSequences
) -> np.ndarray:
    """Return each position's state on its sequence's best path. Ties go to the lower state."""
    scores = np.ascontiguousarray(emissions.take(packed.positions, axis=0).T)
    scores[:, packed.firsts] += transitions[0][:, None]
    for continuing, successors, _ in packed.steps():
        scores[:, successors] += (
            scores[:, None, continuing] + transitions[:, :, None]
        ).max(axis=0)

    path = np.zeros(len(emissions), np.int64)
    for continuing, successors, ending in packed.steps(backward=True):
        step = slice(continuing.start, ending.stop)
        path[continuing] = path[successors]
        path[step] = (scores[:, step] + transitions[:, path[step]]).argmax(axis=0)
    states = np.empty_like(path)
    states[packed.positions] = path
    return states


def log_likelihood(
    emissions: np.ndarray,
    transitions: np.ndarray,
    packed: PackedSequences,
    states: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood of `states` and its emission and transition gradients.

    Each gradient is the observed count minus the expected count, computed by forward-backward.
    """
    scores = (emissions - emissions.max(axis=1, keepdims=True))[packed.positions]
    exp_emissions = np.exp(scores)
    exp_transitions = np.exp(transitions)
    observed = np.eye(len(exp_transitions))[states[packed.positions]]
    forward = exp_emissions.copy()
    backward = np.empty_like(exp_emissions)
    forward[packed.firsts] *= exp_transitions[0]
    log_prob = (scores * observed).sum() + (
        observed[packed.firsts] @ transitions[0]
    ).sum()
    for continuing, successors, ending in packed.steps():
        step = slice(continuing.start, ending.stop)
        log_prob -= np.log(forward[step].sum(axis=1)).sum()
        forward[step] = _normalize_rows(forward[step])
        forward[successors] *= forward[continuing] @ exp_transitions
        log_prob += (observed[continuing] @ transitions * observed[successors]).sum()
        log_prob += (observed[ending] @ transitions[:, 0]).sum()
        log_prob -= np.log(forward[ending] @ exp_transitions[:, 0]).sum()

    transition_grad = np.zeros_like(exp_transitions)
    residuals = np.empty_like(exp_emissions)
    for continuing, successors, ending in packed.steps(backward=True):
        step = slice(continuing.start, ending.stop)
        next_weights = exp_emissions[successors] * backward[successors]
        raw_backward = next_weights @ exp_transitions.T
        scaled_forward = forward[continuing] / (forward[continuing] * raw_backward).sum(
            axis=1, keepdims=True
        )
        transition_grad += observed[continuing].T @ observed[
            successors
        ] - exp_transitions * (scaled_forward.T @ next_weights)
        backward[continuing], backward[ending] = (
            _normalize_rows(raw_backward),
            exp_transitions[:, 0],
        )
        residuals[step] = observed[step] - _normalize_rows(
            forward[step] * backward[step]
        )
        transition_grad[:, 0] += residuals[ending].sum(axis=0)
    transition_grad[0] += residuals[packed.firsts].sum(axis=0)
    emission_grad = np.empty_like(residuals)
    emission_grad[packed.positions] = residuals
    return log_prob, emission_grad, transition_grad


def maximise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Maximise a concave function with L-BFGS. `objective` returns its value and gradient."""
    (value, grad), history = objective(params), deque(maxlen=10)
    scale = 1 / max(1, np.linalg.norm(grad))
    for _ in range(max_iterations):
        direction, alphas = grad.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        direction *= scale
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step
        if grad @ direction < 1e-6:
            break
        while (
            not (result := objective(params + direction))[0]
            >= value + grad @ direction / 1e4
        ):
            direction /= 2
        grad_diff = grad - result[1]
        history.append((direction, grad_diff))
        params, (value, grad), scale = (
            params + direction,
            result,
            direction @ grad_diff / (grad_diff @ grad_diff),
        )
    return params


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
