"""A character-level bidirectional LSTM with CRF transitions, in numpy.

All functions take many windows of one length at a time, as an array of
character codes (window, position). Position runs first inside, so each step
works on one position of all windows.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def fresh(codes: int, hidden: int, tags: int, seed: int) -> Weights:
    """Small random weights; forget gates start open."""
    rng = np.random.default_rng(seed)
    w: Weights = {"out": rng.normal(0, 0.1, (2 * hidden, tags)), "bias": np.zeros(tags), "move": np.zeros((tags, tags))}
    for side in "fb":
        w["in_" + side] = rng.normal(0, 0.2, (codes, 4 * hidden))
        w["in_" + side][:, hidden:2 * hidden] += 1
        w["rec_" + side] = rng.normal(0, 0.2, (hidden, 4 * hidden))
    return w


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _lstm(codes: np.ndarray, into: np.ndarray, rec: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """Hidden states (position, window, unit) and what the backward pass needs."""
    steps, n, size = *codes.shape, len(rec)
    h, c = np.zeros((n, size)), np.zeros((n, size))
    out, kept = np.empty((steps, n, size)), []
    for t in range(steps):
        gates = into[codes[t]] + h @ rec
        gates[:, :3 * size] = _sigmoid(gates[:, :3 * size])
        gates[:, 3 * size:] = np.tanh(gates[:, 3 * size:])
        i, f, o, g = np.split(gates, 4, axis=1)
        before, c = c, f * c + i * g
        kept.append((gates, before, np.tanh(c), h))
        h = o * kept[-1][2]
        out[t] = h
    return out, kept


def _lstm_back(codes: np.ndarray, rec: np.ndarray, kept: list[tuple], d_out: np.ndarray,
               d_into: np.ndarray, d_rec: np.ndarray) -> None:
    dh, dc = np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
    at_gates = np.empty((*codes.shape, rec.shape[1]))
    for t in range(len(codes) - 1, -1, -1):
        gates, before, tanh_c, h = kept[t]
        i, f, o, g = np.split(gates, 4, axis=1)
        dh = dh + d_out[t]
        dc = dc + dh * o * (1 - tanh_c ** 2)
        at_gates[t] = d = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g ** 2)])
        d_rec += h.T @ d
        dh, dc = d @ rec.T, dc * f
    seen = codes.ravel()[None, :] == np.arange(len(d_into))[:, None]
    d_into += seen.astype(float) @ at_gates.reshape(-1, rec.shape[1])


def _both_ways(w: Weights, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
    ahead, kept_f = _lstm(codes, w["in_f"], w["rec_f"])
    behind, kept_b = _lstm(codes[::-1], w["in_b"], w["rec_b"])
    states = np.concatenate([ahead, behind[::-1]], axis=2)
    return states @ w["out"] + w["bias"], states, kept_f, kept_b


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def gradients(w: Weights, windows: np.ndarray, tags: np.ndarray) -> tuple[float, Weights]:
    """Mean negative log likelihood of the labelled ``tags`` and its gradients."""
    codes, tags = windows.T, tags.T
    steps, n = codes.shape
    scores, states, kept_f, kept_b = _both_ways(w, codes)
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + w["move"], 1)
    for t in range(steps - 2, -1, -1):
        behind[t] = _log_sum(w["move"] + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    rows = np.arange(n)
    truth = sum(scores[t, rows, tags[t]] for t in range(steps)) + sum(
        w["move"][tags[t - 1], tags[t]] for t in range(1, steps))
    d_scores = np.exp(ahead + behind - total[:, None])
    grads = {k: np.zeros_like(v) for k, v in w.items()}
    for t in range(1, steps):
        pair = ahead[t - 1][:, :, None] + w["move"] + (scores[t] + behind[t])[:, None, :] - total[:, None, None]
        grads["move"] += np.exp(pair).sum(axis=0)
    kinds = len(w["move"])
    taken = np.bincount((tags[:-1] * kinds + tags[1:]).ravel(), minlength=kinds ** 2)
    grads["move"] -= taken.reshape(kinds, kinds)
    for t in range(steps):
        d_scores[t, rows, tags[t]] -= 1
    grads["out"] = np.einsum("tnh,tnk->hk", states, d_scores)
    grads["bias"] = d_scores.sum(axis=(0, 1))
    d_states = d_scores @ w["out"].T
    size = len(w["rec_f"])
    _lstm_back(codes, w["rec_f"], kept_f, d_states[:, :, :size], grads["in_f"], grads["rec_f"])
    _lstm_back(codes[::-1], w["rec_b"], kept_b, d_states[::-1, :, size:], grads["in_b"], grads["rec_b"])
    return float((total - truth).mean()), {k: g / n for k, g in grads.items()}


def trained(windows: np.ndarray, tags: np.ndarray, codes: int, kinds: int, hidden: int = 16, steps: int = 300,
            batch: int = 32, rate: float = 0.02, seed: int = 1) -> Weights:
    """Weights fitted to labelled windows with Adam; the same input gives the same weights."""
    w = fresh(codes, hidden, kinds, seed)
    rng = np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        some = rng.integers(0, len(windows), batch)
        _, grads = gradients(w, windows[some], tags[some])
        length = np.sqrt(sum((g ** 2).sum() for g in grads.values()))
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for k, g in grads.items():
            g = g * min(1, 5 / (length + 1e-9))
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g ** 2
            w[k] -= pace * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return w


def decoded(w: Weights, windows: np.ndarray) -> np.ndarray:
    """The likeliest tags of each window (window, position)."""
    codes = windows.T
    scores = _both_ways(w, codes)[0]
    best, came = scores[0], np.empty(scores.shape, np.int8)
    for t in range(1, len(codes)):
        paths = best[:, :, None] + w["move"]
        came[t] = paths.argmax(axis=1)
        best = paths.max(axis=1) + scores[t]
    tags = np.empty(codes.shape, np.int8)
    tags[-1] = best.argmax(axis=1)
    rows = np.arange(codes.shape[1])
    for t in range(len(codes) - 1, 0, -1):
        tags[t - 1] = came[t][rows, tags[t]]
    return tags.T
