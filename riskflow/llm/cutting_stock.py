"""The cutting-stock problem by column generation.

Items of a few sizes are to fill as few bins of one capacity as possible. A
linear program chooses how often to use each bin pattern; its dual prices say
what an item of each size is worth, and a knapsack dynamic program finds the
pattern worth most, which joins the program until none is worth more than the
bin it takes. Everything here works on the histogram of sizes, whose length is
bounded by the capacity, never on the items.
"""

from __future__ import annotations

from itertools import count

import numpy as np

_EPS = 1e-7
# Simplex steps after which the basis is inverted anew.
_REFRESH = 200


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits the capacity, and its value (unbounded knapsack)."""
    value = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        n = int(np.searchsorted(sizes, room, "right"))
        options = value[room - sizes[:n]] + prices[:n]
        k = int(options.argmax())
        if options[k] > value[room - 1]:
            value[room], last[room] = options[k], k
        else:
            value[room] = value[room - 1]
    pattern = np.zeros(len(sizes), dtype=np.int64)
    room = capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= int(sizes[last[room]])
    return float(value[capacity]), pattern


def relaxed_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per row) and their fractional uses in the linear program's solution."""
    m = len(sizes)
    patterns = np.diag(capacity // sizes).astype(np.int64)
    inverse = np.diag(1.0 / np.diag(patterns))
    # Tiny distinct surcharges on the demand keep the simplex steps from cycling.
    uses = inverse @ (demand + _EPS * np.arange(1, m + 1))
    for step_no in count(1):
        if step_no % _REFRESH == 0:  # rounding errors add up over the steps
            inverse = np.linalg.inv(patterns.T.astype(float))
            uses = np.maximum(inverse @ (demand + _EPS * np.arange(1, m + 1)), 0.0)
        prices = np.maximum(inverse.sum(axis=0), 0.0)
        value, pattern = best_pattern(sizes, prices, capacity)
        if value <= 1 + 1e-6:
            break
        direction = inverse @ pattern
        steps = np.full(m, np.inf)
        up = direction > 1e-9
        steps[up] = uses[up] / direction[up]
        leaving = int(steps.argmin())
        step = steps[leaving]
        uses -= step * direction
        uses[leaving] = step
        row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, row)
        inverse[leaving] = row
        patterns[leaving] = pattern
    return patterns, np.maximum(uses, 0.0)


def plan_bins(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """(pattern, times) pairs that hold exactly ``demand[i]`` items of ``sizes[i]``.

    ``sizes`` ascend and are at most ``capacity``. The linear program's uses are
    rounded down; what is left, less than one bin per size, is filled largest
    first.
    """
    sizes, left = np.asarray(sizes, dtype=np.int64), np.asarray(demand, dtype=np.int64).copy()
    plan: list[tuple[np.ndarray, int]] = []
    if not len(sizes):
        return plan
    patterns, uses = relaxed_patterns(sizes, left.astype(float), capacity)
    for pattern, use in sorted(zip(patterns, uses, strict=True), key=lambda x: -x[1]):
        has = pattern > 0
        times = min(int(use + 1e-4), int((left[has] // pattern[has]).min()))
        if times > 0:
            plan.append((pattern, times))
            left -= times * pattern
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for k in np.flatnonzero(left)[::-1]:
            take = min(int(left[k]), room // int(sizes[k]))
            pattern[k], room = take, room - take * int(sizes[k])
        has = pattern > 0
        times = int((left[has] // pattern[has]).min())
        plan.append((pattern, times))
        left -= times * pattern
    return plan
