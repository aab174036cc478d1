"""Cutting stock by column generation: which mixes of item sizes fill bins best.

The linear program chooses how often to use each pattern (a mix of sizes that
fits one bin). It starts from one pattern per size; a knapsack over the current
prices of the sizes finds the pattern that would save most, until none saves
enough. Use counts are rounded down and the few items left are placed by best fit.
"""

from __future__ import annotations

import numpy as np

# Stop when the plan is proven to lie within this share of the fewest bins possible.
GAP = 1e-3


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable mix of sizes that fits, each used any number of times."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        n = np.searchsorted(sizes, room, side="right")
        value[room] = value[room - 1]
        if n:
            worth = value[room - sizes[:n]] + prices[:n]
            if worth[k := int(worth.argmax())] > value[room] + 1e-12:
                value[room], last[room] = worth[k], k
    mix, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            mix[last[room]] += 1
            room -= sizes[last[room]]
    return value[capacity], mix


def _first_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """One pattern per size, largest first: the size as often as it fits, topped up with smaller sizes in supply."""
    patterns, uses, left = np.zeros((len(sizes), len(sizes))), np.zeros(len(sizes)), demand.copy()
    for i in range(len(sizes) - 1, -1, -1):
        patterns[i, i] = capacity // sizes[i]
        uses[i] = left[i] / patterns[i, i]
        room = capacity - patterns[i, i] * sizes[i]
        left[i] = 0
        for j in range(i - 1, -1, -1):
            if uses[i] > 0 and sizes[j] <= room and left[j] >= uses[i]:
                patterns[j, i] = min(room // sizes[j], left[j] // uses[i])
                left[j] -= patterns[j, i] * uses[i]
                room -= patterns[j, i] * sizes[j]
    return patterns, uses


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Gauss-Jordan by whole rows. The driver's threaded linear algebra can stall beside a Spark session."""
    n = len(matrix)
    both = np.hstack([matrix, np.eye(n)])
    for i in range(n):
        k = i + int(np.abs(both[i:, i]).argmax())
        both[[i, k]] = both[[k, i]]
        both[i] /= both[i, i]
        factors = both[:, i].copy()
        factors[i] = 0
        both -= np.outer(factors, both[i])
    return both[:, n:]


def _relaxed(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a column) and their fractional use counts, by the revised simplex method."""
    patterns, uses = _first_patterns(sizes, demand, capacity)
    inverse = _inverse(patterns)
    # Steadier than the prices of one step: the mean with those that gave the best bound so far.
    steady, fewest = sizes / capacity, float((demand * sizes).sum()) / capacity
    for step in range(200 * len(sizes)):
        if uses.sum() <= fewest * (1 + GAP):
            break
        prices = np.maximum(inverse.sum(axis=0), 0)
        for guess in ((steady + prices) / 2, prices):
            value, mix = _best_pattern(sizes, guess, capacity)
            if (bound := float((guess * demand).sum()) / value) > fewest:
                steady, fewest = guess, bound
            if (inverse.sum(axis=0) * mix).sum() > 1 + GAP / 2:
                break
        else:
            break
        change = (inverse * mix).sum(axis=1)
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        leave = int(ratio.argmin())
        amount = ratio[leave]
        uses = np.maximum(uses - amount * change, 0)
        uses[leave] = amount
        patterns[:, leave] = mix
        if step % 50 == 49:
            inverse = _inverse(patterns)
        else:
            row = inverse[leave] / change[leave]
            inverse = inverse - np.outer(change, row)
            inverse[leave] = row
    return patterns, uses


def cut(demand: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns that place every item: (how many bins, items of each size in one such bin).

    ``demand`` maps sizes from 1 to ``capacity`` to their numbers of items.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0), dtype=int)
    if not len(sizes):
        return []
    left = np.array([demand[s] for s in sizes], dtype=np.int64)
    patterns, uses = _relaxed(sizes, left.astype(float), capacity)
    plan = []
    for j in np.argsort(-uses):
        mix = np.rint(patterns[:, j]).astype(np.int64)
        held = mix > 0
        if held.any() and (n := min(int(uses[j] + 1e-6), int((left[held] // mix[held]).min()))) > 0:
            plan.append((n, {int(s): int(k) for s, k in zip(sizes, mix) if k}))
            left -= n * mix
    # What rounding has left is less than one bin for each pattern.
    bins: list[tuple[int, dict[int, int]]] = []
    for size, n in zip(sizes[::-1], left[::-1]):
        for _ in range(n):
            fits = [i for i, (room, _) in enumerate(bins) if room >= size]
            if fits:
                i = min(fits, key=lambda i: bins[i][0])
            else:
                i = len(bins)
                bins.append((capacity, {}))
            room, mix = bins[i]
            mix[int(size)] = mix.get(int(size), 0) + 1
            bins[i] = (room - int(size), mix)
    return plan + [(1, mix) for _, mix in bins]
