"""Solve the cutting stock problem for a length histogram (Gilmore and Gomory, 1961).

A pattern is a list of lengths that fit in one bin. The linear program chooses how often to use each
pattern to meet the demand for every length with the fewest bins. There are too many patterns to
enumerate, so it uses column generation: the simplex method starts with a few, and a knapsack over
the dual prices finds improving ones. Runtime depends only on bin capacity, not on the item count.
"""

from collections import Counter
from itertools import count

import numpy as np

# Column generation stops at this relative optimality gap or after this many iterations. Every
# iteration leaves a feasible solution, so stopping early only costs some extra padding.
OPTIMALITY_GAP = 1e-6
MAX_PASSES = 60

_EPSILON = 1e-9

Pattern = tuple[int, ...]


def plan_patterns(histogram: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of bins per pattern such that every item has exactly one slot.

    The LP solution is rounded down. The residual demand, less than one bin per length, is packed
    longest first, solving a knapsack to fill each bin as fully as possible.
    """
    lengths = np.array(sorted(histogram, reverse=True), np.int64)
    remaining = np.array([histogram[length] for length in lengths], np.int64)
    plan: Counter[Pattern] = Counter()

    def allocate_bins(column: np.ndarray, max_bins: int) -> None:
        in_pattern = column > 0
        num_bins = min(
            max_bins, int((remaining[in_pattern] // column[in_pattern]).min())
        )
        if num_bins:
            plan[tuple(np.repeat(lengths, column).tolist())] += num_bins
            remaining[in_pattern] -= num_bins * column[in_pattern]

    if len(lengths):
        columns, solution = solve_relaxation(lengths, remaining, capacity)
        for column, num_bins in zip(columns, solution):
            allocate_bins(column, int(num_bins + 1e-6))
    while remaining.any():
        allocate_bins(
            _find_fullest_bin(lengths, remaining, capacity), int(remaining.sum())
        )
    return plan


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LP's basis patterns (rows of counts by length) and their fractional bin counts."""
    # Randomly perturb the demand to break pivot ties and prevent the simplex method from cycling.
    demand = demand * (1 + 1e-9) + 1e-4 * np.random.default_rng(0).random(len(demand))
    basis = _build_initial_basis(lengths, demand, capacity)
    lower_bound = lengths @ demand / capacity
    for iteration in count():
        basis_inverse = _invert_matrix(basis.T)
        solution = np.maximum(basis_inverse @ demand, 0)
        dual_prices = basis_inverse.sum(axis=0)
        columns = price_columns(lengths, dual_prices, capacity)
        # Prices scaled so that no pattern's value exceeds one bin are dual feasible (Farley, 1990).
        lower_bound = max(
            lower_bound, dual_prices @ demand / (columns @ dual_prices).max()
        )
        if (
            lower_bound >= (1 - OPTIMALITY_GAP) * solution.sum()
            or iteration == MAX_PASSES
        ):
            return basis, solution
        _pivot_into_basis(columns, basis, basis_inverse, solution)


def price_columns(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each length."""
    best_values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(lengths)), np.int64)
    for size in range(1, capacity + 1):
        candidates = np.where(
            lengths <= size, best_values[size - lengths] + dual_prices, -np.inf
        )
        best_idx = candidates.argmax()
        if candidates[best_idx] > best_values[size - 1]:
            best_values[size], patterns[size] = (
                candidates[best_idx],
                patterns[size - lengths[best_idx]],
            )
            patterns[size, best_idx] += 1
        else:
            best_values[size], patterns[size] = (
                best_values[size - 1],
                patterns[size - 1],
            )
    return patterns[capacity - lengths] + np.eye(len(lengths), dtype=np.int64)


def _build_initial_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a greedy basis. Each pattern exhausts one length, ensuring linear independence."""
    remaining = demand.copy()
    basis = np.zeros((len(lengths), len(lengths)), np.int64)
    for column in basis:
        free_capacity = capacity
        while len(
            candidates := np.flatnonzero((remaining > 0) & (lengths <= free_capacity))
        ):
            longest_idx = candidates[lengths[candidates].argmax()]
            column[longest_idx], free_capacity = divmod(
                free_capacity, lengths[longest_idx]
            )
        nonzero = np.flatnonzero(column)
        limiting_idx = nonzero[(remaining[nonzero] / column[nonzero]).argmin()]
        remaining -= remaining[limiting_idx] / column[limiting_idx] * column
        remaining[limiting_idx] = 0
    return basis


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert by Gauss-Jordan elimination, as threaded LAPACK can hang after forking a JVM."""
    size = len(matrix)
    augmented = np.hstack([matrix, np.eye(size)])
    for col in range(size):
        pivot = col + np.abs(augmented[col:, col]).argmax()
        augmented[[col, pivot]] = augmented[[pivot, col]]
        pivot_row = augmented[col] / augmented[col, col]
        nonzero_rows = np.flatnonzero(augmented[:, col])
        augmented[nonzero_rows] -= np.outer(augmented[nonzero_rows, col], pivot_row)
        augmented[col] = pivot_row
    return augmented[:, size:]


def _pivot_into_basis(
    columns: np.ndarray,
    basis: np.ndarray,
    basis_inverse: np.ndarray,
    solution: np.ndarray,
) -> None:
    """Pivot columns that reduce the bin count into ``basis``, using the steepest-edge rule."""
    tableau = columns @ basis_inverse.T
    for _ in range(len(columns)):
        savings = tableau.sum(axis=1) - 1
        improving = np.flatnonzero(savings > _EPSILON)
        if not len(improving):
            return
        tableau = tableau[improving]
        columns = columns[improving]
        savings = savings[improving]
        entering = (savings**2 / (1 + np.einsum("ij,ij->i", tableau, tableau))).argmax()
        direction = tableau[entering].copy()
        decreasing = np.flatnonzero(direction > 1e-7)
        leaving = decreasing[(solution[decreasing] / direction[decreasing]).argmin()]
        step = solution[leaving] / direction[leaving]
        solution -= step * direction
        solution[leaving] = step
        multipliers = tableau[:, leaving] / direction[leaving]
        tableau -= np.outer(multipliers, direction)
        tableau[:, leaving] = multipliers
        basis[leaving] = columns[entering]


def _find_fullest_bin(
    lengths: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve a subset sum to find the fullest pattern containing the longest remaining item."""
    items = np.repeat(
        np.arange(len(lengths)), np.minimum(remaining, capacity // lengths)
    ).tolist()
    sizes = lengths[items].tolist()
    free_capacity = capacity - sizes[0]
    # Bit s of entry i is set if a subset of items 1..i sums to s. Item 0 is already in the bin.
    subset_sums = [1]
    for size in sizes[1:]:
        if subset_sums[-1] >> free_capacity:
            break
        subset_sums.append(
            (subset_sums[-1] | subset_sums[-1] << size) & ((2 << free_capacity) - 1)
        )
    selected = [items[0]]
    total = subset_sums[-1].bit_length() - 1
    for i in range(len(subset_sums) - 1, 0, -1):
        if not subset_sums[i - 1] >> total & 1:
            selected.append(items[i])
            total -= sizes[i]
    return np.bincount(selected, minlength=len(lengths))
