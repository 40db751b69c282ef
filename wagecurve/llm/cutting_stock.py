"""A cutting-stock solver using column generation (Gilmore and Gomory, 1961).

All functions operate on a histogram of lengths, whose size is bounded by the capacity.
"""

from collections.abc import Iterator

import numpy as np

_EPSILON = 1e-7


def bucket_lengths(
    lengths: np.ndarray, counts: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round ascending lengths up into at most ``max_buckets``, greedily minimizing padding."""
    counts = counts.copy()
    while len(lengths) > max_buckets:
        cheapest = np.argmin(counts[:-1] * np.diff(lengths))
        counts[cheapest + 1] += counts[cheapest]
        lengths = np.delete(lengths, cheapest)
        counts = np.delete(counts, cheapest)
    return lengths, counts


def plan_patterns(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, repeat count) pairs that meet the demand exactly.

    A pattern holds an item count per length. The LP solution is rounded down, which leaves fewer
    sequences' worth of items than there are lengths. These are packed with best-fit decreasing.
    """
    if not len(lengths):
        return []
    patterns, amounts = solve_relaxation(lengths, demand, capacity, tolerance)
    remaining, plan = demand.copy(), []
    for pattern, amount in zip(patterns, amounts):
        used = pattern > 0
        if repeats := int(min(amount + 1e-3, (remaining[used] // pattern[used]).min())):
            plan.append((pattern, repeats))
            remaining -= repeats * pattern
    return plan + [
        (pattern, 1) for pattern in _best_fit_patterns(lengths, remaining, capacity)
    ]


def sort_plan_by_fill(
    plan: list[tuple[np.ndarray, int]],
    lengths: np.ndarray,
    capacity: int,
    max_padding: float,
) -> tuple[list[tuple[np.ndarray, int]], int]:
    """Sort the plan by descending fill and count the leading sequences within ``max_padding``."""
    plan = sorted(plan, key=lambda entry: -(entry[0] @ lengths))
    n_sequences = padding = 0
    for pattern, repeats in plan:
        padding += repeats * int(capacity - pattern @ lengths)
        if padding > max_padding * capacity * (n_sequences + repeats):
            break
        n_sequences += repeats
    return plan, n_sequences


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional amounts within a factor ``1 + tolerance`` of the LP optimum.

    Revised simplex minimizes the sequence count over the patterns found so far, and a knapsack
    over the dual prices generates better ones. The best knapsack value also gives a lower bound.
    """
    # Perturb the demand slightly to prevent the simplex from cycling.
    target = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(demand))
    simplex = _Simplex(target)
    lower_bound = lengths @ target / capacity
    for pattern in _first_fit_patterns(lengths, target, capacity):
        simplex.bring_in(pattern)
    while True:
        candidates = _generate_knapsack_patterns(
            lengths, simplex.prices(), capacity
        ).astype(float)
        values = _matvec(candidates, simplex.prices())
        best_value = values.max()
        n_sequences = simplex.amounts.sum()
        lower_bound = max(lower_bound, n_sequences / best_value)
        if best_value <= 1 + tolerance or n_sequences <= (1 + tolerance) * lower_bound:
            return simplex.patterns, simplex.amounts
        while values.max() > 1 + (best_value - 1) / 4:
            simplex.bring_in(candidates[values.argmax()])
            values = _matvec(candidates, simplex.prices())


class _Simplex:
    """A simplex basis of as many patterns as lengths, with amounts that meet the target exactly.

    The initial basis puts each item in its own sequence.
    """

    def __init__(self, target: np.ndarray):
        self.patterns = np.eye(len(target), dtype=np.int64)
        self.amounts = target
        self._inverse = np.eye(len(target))

    def prices(self) -> np.ndarray:
        return self._inverse.sum(axis=0)

    def bring_in(self, pattern: np.ndarray) -> None:
        """Pivot ``pattern`` into the basis; the minimum ratio test picks the leaving pattern."""
        direction = _matvec(self._inverse[:, pattern > 0], pattern[pattern > 0])
        eligible = np.flatnonzero(direction > _EPSILON)
        leaving = eligible[np.argmin(self.amounts[eligible] / direction[eligible])]
        row, amount = (
            old[leaving] / direction[leaving] for old in (self._inverse, self.amounts)
        )
        self._inverse -= np.outer(direction, row)
        self.amounts = np.maximum(self.amounts - amount * direction, 0)
        self.patterns[leaving], self._inverse[leaving], self.amounts[leaving] = (
            pattern,
            row,
            amount,
        )


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    # Avoid BLAS: on a busy machine, waking its threads costs far more than this small product.
    return np.einsum("ij,j->i", matrix, vector)


def _first_fit_patterns(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Yield first-fit decreasing patterns as a warm start, each exhausting one length's demand."""
    available, remaining = list(reversed(range(len(lengths)))), demand.copy()
    while available:
        pattern, free_space = np.zeros_like(lengths), capacity
        for item in available:
            pattern[item], free_space = divmod(free_space, lengths[item])
        limiting_item = min(
            np.flatnonzero(pattern), key=lambda i: remaining[i] / pattern[i]
        )
        remaining -= pattern * remaining[limiting_item] / pattern[limiting_item]
        available.remove(limiting_item)
        yield pattern


def _generate_knapsack_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each length, using one unbounded knapsack."""
    value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(prices > 0):
        size, price = int(lengths[item]), prices[item]
        while size <= capacity:
            value_with_item = value[:-size] + price
            last_item[size:][value_with_item > value[size:]] = item
            np.maximum(value[size:], value_with_item, out=value[size:])
            size, price = 2 * size, 2 * price

    patterns = np.eye(len(lengths), dtype=np.int64)
    free_space = capacity - lengths
    while len(unfinished := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[unfinished]]
        patterns[unfinished, items] += 1
        free_space[unfinished] -= lengths[items]
    return patterns


def _best_fit_patterns(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> list[np.ndarray]:
    patterns, free_space = [], []
    for item in np.flatnonzero(counts)[::-1]:
        size, remaining = lengths[item], counts[item]
        while remaining:
            if not any(free >= size for free in free_space):
                patterns.append(np.zeros_like(counts))
                free_space.append(capacity)
            _, best_bin = min(
                (free, i) for i, free in enumerate(free_space) if free >= size
            )
            n_packed = min(remaining, free_space[best_bin] // size)
            patterns[best_bin][item] += n_packed
            free_space[best_bin] -= n_packed * size
            remaining -= n_packed
    return patterns
