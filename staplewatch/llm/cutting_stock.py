"""Cutting-stock solver that plans sequence packing from a histogram of item sizes.

A pattern specifies how many items of each size share one sequence. A linear program chooses how
often to use each pattern. Starting from a greedy basis, column generation adds better patterns by
solving a knapsack over the dual prices. Runtime depends on the number of sizes, not of items.
"""

import numpy as np

# Stop once the relative optimality gap is within this tolerance.
TOLERANCE = 1e-4
# Every basis is feasible, so hitting this limit can add padding but never drops an item.
MAX_PRICING_ITERATIONS = 150


def plan_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return patterns with integer usage counts that exactly meet ``demand`` for each size."""
    patterns, usage = solve_relaxation(sizes, demand, capacity)
    plan, remaining = [], demand.copy()

    def add_pattern(pattern: np.ndarray, max_count: int) -> None:
        count = min(max_count, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        if count > 0:
            plan.append((pattern, int(count)))
            remaining[:] -= count * pattern

    integer_part, fraction = np.divmod(usage + 1e-9, 1)
    for pattern, count in zip(patterns, integer_part):
        add_pattern(pattern, int(count))
    for index in np.argsort(-fraction, kind="stable"):
        add_pattern(patterns[index], int(fraction[index] > 1e-6))
    while remaining.any():
        add_pattern(_pack_largest_first(sizes, remaining, capacity), remaining.max())
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by revised simplex, returning pattern rows and fractional usage."""
    patterns, usage = _build_greedy_basis(sizes, demand, capacity)
    lower_bound = sizes @ demand / capacity
    for _ in range(MAX_PRICING_ITERATIONS):
        basis_inverse = np.linalg.inv(patterns)
        dual_prices = basis_inverse.sum(axis=1)
        columns = find_best_patterns(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, usage.sum() / (columns @ dual_prices).max())
        if usage.sum() <= lower_bound * (1 + TOLERANCE):
            break
        _pivot(patterns, usage, columns, columns @ basis_inverse)
    return patterns, usage


def find_best_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each size."""
    value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(dual_prices > 0):
        previous_value = value.copy()
        size = sizes[item]
        price = dual_prices[item]
        # Binary decomposition: trying 1, 2, 4, ... copies in turn covers every possible count.
        while size <= capacity:
            value[size:] = np.maximum(value[size:], value[:-size] + price)
            size, price = 2 * size, 2 * price
        last_item[value > previous_value + 1e-12] = item
    patterns = np.eye(len(sizes), dtype=np.int64)
    free_capacity = capacity - sizes
    while len(active := np.flatnonzero(last_item[free_capacity] >= 0)):
        items = last_item[free_capacity[active]]
        patterns[active, items] += 1
        free_capacity[active] -= sizes[items]
    return patterns


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial basis. Each pattern exhausts one size, ensuring linear independence."""
    patterns = np.zeros((len(sizes),) * 2, np.int64)
    usage = np.zeros(len(sizes))
    remaining = demand.astype(float)
    limits = np.full(len(sizes), capacity)
    while limits.any():
        pattern = _pack_largest_first(sizes, limits, capacity)
        items = np.flatnonzero(pattern)
        exhausted = items[(remaining[items] / pattern[items]).argmin()]
        patterns[exhausted], usage[exhausted], limits[exhausted] = (
            pattern,
            remaining[exhausted] / pattern[exhausted],
            0,
        )
        remaining = np.maximum(remaining - usage[exhausted] * pattern, 0)
    return patterns, usage


def _pivot(
    patterns: np.ndarray, usage: np.ndarray, columns: np.ndarray, tableau: np.ndarray
):
    """Apply steepest-edge pivots in place while they reduce the number of sequences.

    Each tableau row gives the amount of each basic pattern that one use of that column replaces.
    """
    for _ in range(len(columns)):
        savings = tableau.sum(axis=1) - 1
        is_improving = savings > 1e-7
        if not is_improving.any():
            break
        columns = columns[is_improving]
        tableau = tableau[is_improving]
        entering = (savings[is_improving] / np.linalg.norm(tableau, axis=1)).argmax()
        direction = tableau[entering].copy()
        limiting = np.flatnonzero(direction > 1e-7)
        leaving = limiting[(usage[limiting] / direction[limiting]).argmin()]
        step = usage[leaving] / direction[leaving]
        factors = tableau[:, leaving] / direction[leaving]
        tableau -= np.outer(factors, direction)
        usage[:] = np.maximum(usage - step * direction, 0)
        patterns[leaving], usage[leaving], tableau[:, leaving] = (
            columns[entering],
            step,
            factors,
        )


def _pack_largest_first(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    while (fits := (sizes <= capacity) & (pattern < remaining)).any():
        item = np.where(fits, sizes, 0).argmax()
        pattern[item] = min(remaining[item], capacity // sizes[item])
        capacity -= pattern[item] * sizes[item]
    return pattern
