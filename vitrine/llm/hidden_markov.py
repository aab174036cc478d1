"""A hidden Markov model over a bounded alphabet, for many sequences at once.

Sequences are sorted by length and advance together, one position a step, so
every step is a few array operations over all sequences still running. The
forward recursion is scaled at each position; its scales give the likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Model:
    """Probabilities: ``start`` (state), ``move`` (state, next state), ``emit`` (symbol, state)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def guess(unigrams: np.ndarray, states: int, seed: int) -> Model:
    """States that tend to last, each with the corpus's own symbol shares, shaken at random."""
    rng = np.random.default_rng(seed)
    emit = unigrams[:, None] * rng.gamma(2.0, size=(len(unigrams), states))
    move = np.full((states, states), 0.3 / states) + 0.7 * np.eye(states)
    return Model(np.full(states, 1 / states), move, emit / emit.sum(axis=0))


def improved(counts: np.ndarray, unigrams: np.ndarray, states: int) -> Model:
    """The model that fits expected ``counts`` best, lightly smoothed so that nothing is impossible."""
    start, move = counts[:states], counts[states:states * (states + 1)].reshape(states, states)
    emit = counts[states * (states + 1):].reshape(-1, states)
    start, move, emit = start + 0.1, move + 0.1, emit + (1 + 0.001 * emit.sum(axis=0)) * unigrams[:, None]
    return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def walk(model: Model, sequences: list[np.ndarray], learn: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Log10 likelihood of each non-empty symbol sequence and, to learn, the expected counts over all of them."""
    lengths = np.array([len(s) for s in sequences])
    order = np.argsort(-lengths, kind="stable")
    flat = np.concatenate([sequences[i] for i in order])
    starts = np.concatenate([[0], np.cumsum(lengths[order])[:-1]])
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    score = np.zeros(len(sequences))
    states = len(model.start)
    if learn:
        ahead, scales = np.empty((len(flat), states)), np.empty(len(flat))
    here = np.tile(model.start, (len(sequences), 1))
    for t, n in enumerate(running):
        at = starts[:n] + t
        here = (here[:n] if t == 0 else here[:n] @ model.move) * model.emit[flat[at]]
        scale = here.sum(axis=1)
        here /= scale[:, None]
        score[:n] += np.log10(scale)
        if learn:
            ahead[at], scales[at] = here, scale
    found = np.empty(len(sequences))
    found[order] = score
    if not learn:
        return found, None
    moves, back = np.zeros((states, states)), np.ones((len(sequences), states))
    for t in range(len(running) - 1, 0, -1):
        n = running[t]
        at = starts[:n] + t
        later = model.emit[flat[at]] * back[:n] / scales[at][:, None]
        moves += ahead[at - 1].T @ later
        ahead[at] *= back[:n]
        back[:n] = later @ model.move.T
    ahead[starts] *= back
    emitted = np.stack([np.bincount(flat, ahead[:, k], len(model.emit)) for k in range(states)], axis=1)
    return found, np.concatenate([ahead[starts].sum(axis=0), (moves * model.move).ravel(), emitted.ravel()])
