"""Plan sequence packing from a chunk length histogram, whose size is independent of corpus size.

All patterns that fill a sequence with up to three chunks are enumerated, and non-negative least
squares (NNLS) finds the repeat counts that best approximate the histogram. The counts are rounded,
and the remaining chunks are packed with best-fit decreasing.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from itertools import product
from typing import NamedTuple

import numpy as np

from lienhouse.errors import DataQualityError

# Maximum number of buckets in the fit; adjacent lengths share a bucket to stay within it.
NUM_LENGTH_BUCKETS = 512


class PackingLayout(NamedTuple):
    """The chunk `lengths` shared by `repeats` sequences, each with `room` unused tokens."""

    room: int
    lengths: tuple[int, ...]
    repeats: int


def plan_layouts(histogram: dict[int, int], capacity: int) -> list[PackingLayout]:
    """Return layouts that pack exactly the chunks in `histogram`, a map of length to count."""
    remaining = Counter(histogram)
    return pack_residuals(
        allocate_fitted_patterns(remaining, capacity), remaining, capacity
    )


def allocate_fitted_patterns(remaining: Counter, capacity: int) -> list[PackingLayout]:
    """Build layouts from the rounded fit, subtracting their chunks from `remaining` in place."""
    bucket_width = math.ceil(capacity / NUM_LENGTH_BUCKETS)
    max_size = capacity // bucket_width
    buckets: list[list[int]] = [[] for _ in range(max_size + 1)]
    for length in sorted(+remaining):
        buckets[
            min(max((length + bucket_width // 2) // bucket_width, 1), max_size)
        ].append(length)
    counts = np.array(
        [sum(remaining[length] for length in lengths) for lengths in buckets], float
    )

    patterns = enumerate_packing_patterns(max_size)
    fitted = fit_pattern_counts(
        patterns, counts, np.sqrt(np.arange(max_size + 1) / max_size)
    )
    layouts = []
    for pattern_idx in np.argsort(-fitted, kind="stable")[: np.count_nonzero(fitted)]:
        quota = round(fitted[pattern_idx])
        candidates = product(*(buckets[size] for size in patterns[pattern_idx] if size))
        for lengths in sorted(
            (c for c in candidates if sum(c) <= capacity), key=sum, reverse=True
        ):
            required = Counter(lengths)
            if repeats := min(
                quota, *(remaining[length] // n for length, n in required.items())
            ):
                layouts.append(PackingLayout(capacity - sum(lengths), lengths, repeats))
                remaining.subtract(
                    {length: n * repeats for length, n in required.items()}
                )
                quota -= repeats
    return layouts


def pack_residuals(
    layouts: list[PackingLayout], remaining: Counter, capacity: int
) -> list[PackingLayout]:
    """Pack the `remaining` chunks with best-fit decreasing, adding layouts as needed."""
    layouts = sorted(layouts)
    for length, count in sorted((+remaining).items(), reverse=True):
        while count:
            idx = bisect_left(layouts, (length,))
            best_fit = (
                layouts.pop(idx)
                if idx < len(layouts)
                else PackingLayout(capacity, (), count)
            )
            chunks_per_seq = min(best_fit.room // length, count)
            repeats = min(best_fit.repeats, count // chunks_per_seq)
            lengths = best_fit.lengths + (length,) * chunks_per_seq
            insort(
                layouts,
                PackingLayout(
                    best_fit.room - chunks_per_seq * length, lengths, repeats
                ),
            )
            if best_fit.lengths and repeats < best_fit.repeats:
                insort(layouts, best_fit._replace(repeats=best_fit.repeats - repeats))
            count -= chunks_per_seq * repeats
    return layouts


def enumerate_packing_patterns(max_size: int) -> np.ndarray:
    """Return all non-increasing size triples that sum to `max_size`; zero marks an empty slot."""
    smallest, middle = np.triu_indices(max_size // 2 + 1)
    patterns = np.column_stack([max_size - middle - smallest, middle, smallest])
    return patterns[patterns[:, 0] >= middle]


def fit_pattern_counts(
    patterns: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve weighted NNLS for the repeat counts of `patterns` that best approximate `counts`.

    Uses the Lawson-Hanson active-set method. The solution has no more nonzero patterns than there
    are sizes, so rounding it introduces little error.
    """
    target = weights * counts
    active_set = _ActiveSet(target)
    tolerance = 1e-7 * max(np.linalg.norm(target), 1)
    scale = np.linalg.norm(weights[patterns], axis=1)
    repeats = np.zeros(0)
    for _ in range(100 * len(counts)):
        correlations = (weights * active_set.residual(repeats))[patterns].sum(
            axis=1
        ) / scale
        correlations[active_set.members] = 0
        if correlations[best_idx := np.argmax(correlations)] <= tolerance:
            fitted = np.zeros(len(patterns))
            fitted[active_set.members] = repeats
            return fitted
        active_set.add(
            best_idx, weights * np.bincount(patterns[best_idx], minlength=len(counts))
        )
        repeats = np.append(repeats, 0)
        while (
            negative := np.flatnonzero((unconstrained := active_set.solve()) < 0)
        ).size:
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            blocking_idx = negative[np.argmin(step_sizes)]
            repeats = np.maximum(
                repeats + step_sizes.min() * (unconstrained - repeats), 0
            )
            repeats = np.delete(repeats, blocking_idx)
            active_set.remove(blocking_idx)
        repeats = unconstrained
    raise DataQualityError("The fit of the length patterns did not converge")


class _ActiveSet:
    """A least-squares solver that updates its pseudo-inverse as columns are added and removed."""

    def __init__(self, target: np.ndarray):
        self.members: list[int] = []
        self._target = target
        self._columns = np.zeros((0, len(target)))
        self._inverse = np.zeros((0, len(target)))

    def residual(self, coeffs: np.ndarray) -> np.ndarray:
        return self._target - coeffs @ self._columns

    def solve(self) -> np.ndarray:
        return self._project(self._target)

    def add(self, member: int, column: np.ndarray) -> None:
        coeffs = self._project(column)
        residual = column - coeffs @ self._columns
        row = residual / (residual @ residual)
        self._inverse = np.vstack([self._inverse - np.outer(coeffs, row), row])
        self._columns = np.vstack([self._columns, column])
        self.members.append(member)

    def remove(self, idx: int) -> None:
        row = self._inverse[idx]
        other_rows = np.delete(self._inverse, idx, axis=0)
        self._inverse = other_rows - np.outer(other_rows @ row / (row @ row), row)
        self._columns = np.delete(self._columns, idx, axis=0)
        del self.members[idx]

    def _project(self, vector: np.ndarray) -> np.ndarray:
        """Return least-squares coefficients, refined once to correct rounding in the updates."""
        coeffs = self._inverse @ vector
        return coeffs + self._inverse @ (vector - coeffs @ self._columns)
