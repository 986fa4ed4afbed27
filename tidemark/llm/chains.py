"""Exact inference for a linear-chain conditional random field (CRF) with binary tags.

Sequences are concatenated, and each is assumed to be preceded by tag 0. The recurrences are
evaluated with a parallel prefix scan, so a sequence of length n takes O(log n) array operations
and O(n) total work.
"""

from typing import NamedTuple

import numpy as np


class Beliefs(NamedTuple):
    """Per-token results of forward-backward inference.

    Attributes:
        marked: the marginal probability of tag 1.
        before: the distribution of the previous tag, conditioned only on preceding tokens.
        scale: the token's scaling factor in its sequence's partition function.
    """

    marked: np.ndarray
    before: np.ndarray
    scale: np.ndarray


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> Beliefs:
    """Run forward-backward on log-potentials for tag 1 emissions and ``[from, to]`` transitions.

    ``is_start`` marks the first token of each sequence.
    """
    exp_transitions = np.exp(transitions)
    exp_emissions = np.exp(emissions)
    potentials = np.empty((2, 2, len(emissions)))
    potentials[:, 0] = exp_transitions[:, :1]
    potentials[:, 1] = exp_transitions[:, 1:] * exp_emissions
    # Identical rows stop messages from crossing a sequence boundary in either direction.
    start_indices = np.flatnonzero(is_start)
    potentials[1][:, start_indices] = potentials[0][:, start_indices]

    prev_forward = _forward_states(potentials, np.array([1.0, 0.0]))
    backward = _forward_states(
        potentials.transpose(1, 0, 2)[..., ::-1], np.array([0.5, 0.5])
    )[:, ::-1]
    prev_forward[:, start_indices] = [[1.0], [0.0]]
    forward = prev_forward[0] * potentials[0] + prev_forward[1] * potentials[1]
    joint = forward * backward
    return Beliefs(
        joint[1] / (joint[0] + joint[1]), prev_forward, forward[0] + forward[1]
    )


def pair_marginals(beliefs: Beliefs, transitions: np.ndarray) -> np.ndarray:
    """Return the marginal probability of each ``[from, to]`` tag pair at each token."""
    weights = beliefs.before[:, None] * np.exp(transitions)[:, :, None]
    return (
        weights
        / (weights[0] + weights[1])
        * np.stack([1 - beliefs.marked, beliefs.marked])
    )


def _forward_states(potentials: np.ndarray, initial_state: np.ndarray) -> np.ndarray:
    """Multiply ``initial_state`` by each exclusive prefix product, normalizing to sum to one."""
    states = np.empty(potentials.shape[1:])
    if potentials.shape[2] <= 1:
        states[:] = initial_state[:, None]
        return states
    even = np.ascontiguousarray(potentials[..., 0::2])
    odd = np.ascontiguousarray(potentials[..., 1::2])
    n_pairs = odd.shape[2]
    products = even.copy()
    products[..., :n_pairs] = (
        even[:, :1, :n_pairs] * odd[0] + even[:, 1:, :n_pairs] * odd[1]
    )
    products /= products[0, 0] + products[1, 1]
    states[:, 0::2] = even_states = _forward_states(products, initial_state)
    odd_states = (
        even_states[0, :n_pairs] * even[0, :, :n_pairs]
        + even_states[1, :n_pairs] * even[1, :, :n_pairs]
    )
    states[:, 1::2] = odd_states / (odd_states[0] + odd_states[1])
    return states
