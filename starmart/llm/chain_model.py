"""Linear-chain conditional random fields in numpy, over many sequences at once.

Sequences lie behind each other in one array of scores; ``lengths`` tells where they part. All are worked
through side by side, one position at a time, so short and long ones mix without padding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def positions(lengths: np.ndarray) -> list[np.ndarray]:
    """For each position, the rows of the sequences that reach it, longest sequence first."""
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    reach = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    return [starts[:n] + t for t, n in enumerate(reach)]


def log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(axis=1, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=1)) + top[:, 0]


@dataclass
class ChainModel:
    """Weights of features by state, and scores of a state after another."""

    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each state in each row, and the expected number of moves between states."""
        rows = positions(lengths)
        ahead, behind = scores.astype(float), np.zeros(scores.shape)
        for before, now in zip(rows, rows[1:]):
            ahead[now] += log_sum(ahead[before[: len(now)], :, None] + self.moves)
        for before, now in reversed(list(zip(rows, rows[1:]))):
            behind[before[: len(now)]] = log_sum((scores[now] + behind[now])[:, :, None] + self.moves.T)
        both = ahead + behind
        both -= both.max(axis=1, keepdims=True)
        chance = np.exp(both) / np.exp(both).sum(axis=1, keepdims=True)
        expected = np.zeros(self.moves.shape)
        for before, now in zip(rows, rows[1:]):
            pair = ahead[before[: len(now)], :, None] + self.moves + (scores[now] + behind[now])[:, None, :]
            pair = np.exp(pair - pair.max(axis=(1, 2), keepdims=True))
            expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        return chance, expected

    def best(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The likeliest sequence of states (Viterbi)."""
        rows = positions(lengths)
        total, came_from, state = scores.astype(float), np.zeros(scores.shape, int), np.zeros(len(scores), int)
        for before, now in zip(rows, rows[1:]):
            paths = total[before[: len(now)], :, None] + self.moves
            came_from[now] = paths.argmax(axis=1)
            total[now] += paths.max(axis=1)
        ends = np.cumsum(lengths)[lengths > 0] - 1
        state[ends] = total[ends].argmax(axis=1)
        for before, now in reversed(list(zip(rows, rows[1:]))):
            state[before[: len(now)]] = came_from[now, state[now]]
        return state


def train(features: np.ndarray, states: np.ndarray, lengths: np.ndarray, n_states: int, rounds: int = 300, rate: float = 0.1, decay: float = 1e-3) -> ChainModel:
    """Fit a model to labelled sequences by gradient steps (Adam) on their penalised likelihood."""
    model = ChainModel(np.zeros((features.shape[1], n_states)), np.zeros((n_states, n_states)))
    own = np.eye(n_states)[states]
    follows = np.zeros((n_states, n_states))
    inner = np.ones(len(states), bool)
    inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False  # the first row of each sequence
    at = np.flatnonzero(inner)
    np.add.at(follows, (states[at - 1], states[at]), 1)
    parts = [model.weights, model.moves]
    mean, square = [np.zeros(p.shape) for p in parts], [np.zeros(p.shape) for p in parts]
    for step in range(1, rounds + 1):
        chance, expected = model.marginals(features @ model.weights, lengths)
        for k, slope in enumerate((features.T @ (own - chance) / len(states), (follows - expected) / len(states))):
            slope = slope - decay * parts[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope**2
            parts[k] += rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model
