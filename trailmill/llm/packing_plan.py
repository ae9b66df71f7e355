"""Plan sequence packing with non-negative least squares histogram packing (Krell et al., 2021).

Planning uses only the length histogram, so its cost does not grow with the number of pieces.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]


def plan_packing(histogram: np.ndarray, depth: int = 3) -> dict[Pattern, int]:
    """Return length patterns and repeat counts that exactly cover ``histogram``, whose last index is the window size.

    Repeat counts are fitted to the histogram over all patterns of up to ``depth`` lengths that fill a window, then
    rounded and capped by the available pieces. Remaining pieces are packed greedily with no depth limit.
    """
    window = len(histogram) - 1
    patterns = list(full_patterns(window, depth, window))
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=window + 1) for pattern in patterns], float
    ).T
    repeats = non_negative_least_squares(packing_matrix, histogram.astype(float))
    remaining, plan = histogram.copy(), Counter()
    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        length_counts = Counter(patterns[idx])
        count = min(
            round(repeats[idx]),
            *(int(remaining[length]) // n for length, n in length_counts.items()),
        )
        plan[patterns[idx]] = count
        for length, n in length_counts.items():
            remaining[length] -= count * n
    return dict(sorted((plan + _best_fit_decreasing(remaining)).items(), reverse=True))


def full_patterns(capacity: int, depth: int, max_length: int) -> Iterator[Pattern]:
    """Yield all non-increasing tuples of at most ``depth`` lengths, each <= ``max_length``, summing to ``capacity``."""
    if capacity == 0:
        yield ()
    elif depth:
        for first in range(
            min(capacity, max_length), math.ceil(capacity / depth) - 1, -1
        ):
            for rest in full_patterns(capacity - first, depth - 1, first):
                yield first, *rest


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise ``||matrix @ x - target||`` subject to ``x >= 0`` using the Lawson-Hanson active set method.

    The solution has no more non-zero entries than the matrix has rows, so rounding it introduces little error.
    """
    tolerance = 1e-9 * max(np.abs(target).max(), 1)
    passive_set = np.zeros(0, np.intp)
    coefs = np.zeros(0)
    for _ in range(10 * len(target)):
        neg_gradient = (target - matrix[:, passive_set] @ coefs) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        coefs = np.append(coefs, 0)
        while len(passive_set):
            columns = matrix[:, passive_set]
            unconstrained = np.linalg.solve(columns.T @ columns, target @ columns)
            if unconstrained.min() >= 0:
                coefs = unconstrained
                break
            infeasible = np.flatnonzero(unconstrained < 0)
            steps = coefs[infeasible] / (coefs[infeasible] - unconstrained[infeasible])
            coefs = (coefs + steps.min() * (unconstrained - coefs)).clip(0)
            passive_set = np.delete(passive_set, infeasible[steps.argmin()])
            coefs = np.delete(coefs, infeasible[steps.argmin()])
    solution = np.zeros(matrix.shape[1])
    solution[passive_set] = coefs
    return solution


def _best_fit_decreasing(histogram: np.ndarray) -> Counter:
    """Assign pieces, longest first, to the fullest pack they fit in, updating identical packs in a single step."""
    window = len(histogram) - 1
    packs_by_space = defaultdict(list)
    for length in range(window, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            space = next(
                (space for space in range(length, window) if packs_by_space[space]),
                window,
            )
            pattern, n_available = (
                packs_by_space[space].pop() if space < window else ((), remaining)
            )
            pieces_per_pack = min(space // length, remaining)
            n_used = min(n_available, remaining // pieces_per_pack)
            packs_by_space[space - pieces_per_pack * length].append(
                (pattern + (length,) * pieces_per_pack, n_used)
            )
            if pattern and n_available > n_used:
                packs_by_space[space].append((pattern, n_available - n_used))
            remaining -= pieces_per_pack * n_used
    plan = Counter()
    for packs in packs_by_space.values():
        for pattern, count in packs:
            plan[pattern] += count
    return plan
