"""Plan sequence packing from a histogram of piece lengths.

Lengths are rounded up into buckets, and each combination of a few buckets that exactly fills a
sequence is a pattern. Non-negative least squares (NNLS) finds the repeat count per pattern that
best matches the histogram. Counts are rounded down, and the remaining pieces are packed with
best-fit decreasing. The cost depends on the sequence length, not on the number of pieces.

Based on Krell et al., "Efficient sequence packing without cross-contamination", 2021.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from math import ceil
from typing import NamedTuple

import numpy as np

LENGTH_CLASSES = 256
PATTERN_DEPTH = 4

# Relative convergence tolerance: NNLS stops when no pattern offers a larger error reduction.
TOLERANCE = 1e-9


class Pattern(NamedTuple):
    """A layout of ordered (length, piece count) runs shared by ``repeats`` sequences."""

    runs: tuple[tuple[int, int], ...]
    repeats: int

    @property
    def used(self) -> int:
        return sum(length * count for length, count in self.runs)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that cover the histogram exactly. Lengths must be 1 to ``capacity``."""
    fitted, residual = fit_patterns(histogram, capacity)
    return pack_best_fit_decreasing(fitted, residual, capacity)


def fit_patterns(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], Counter]:
    """Return the NNLS patterns, filled with actual lengths, and the residual histogram."""
    num_buckets = min(LENGTH_CLASSES, capacity)
    buckets: list[list[int]] = [[] for _ in range(num_buckets + 1)]
    for length in sorted(histogram):
        buckets[ceil(length * num_buckets / capacity)].append(length)
    counts = np.array(
        [sum(histogram[length] for length in bucket) for bucket in buckets], float
    )

    candidates = np.array(
        list(_integer_partitions(num_buckets, PATTERN_DEPTH, num_buckets))
    )
    remaining = Counter(histogram)
    patterns = []
    for bucket_ids, fitted_repeats in _solve_nnls(candidates, counts):
        repeats = int(fitted_repeats + 1e-6)
        while repeats and (
            pattern := _fill_pattern(bucket_ids, repeats, buckets, remaining)
        ):
            patterns.append(pattern)
            repeats -= pattern.repeats
    return patterns, +remaining


def pack_best_fit_decreasing(
    patterns: list[Pattern], histogram: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Add each piece, longest first, to the sequence with the least free space that fits it.

    Identical sequences are processed as a batch. A new sequence is opened only if none fits.
    """
    bins = sorted((capacity - pattern.used, pattern) for pattern in patterns)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, (length,))
            has_fit = index < len(bins)
            free_space, best = (
                bins.pop(index) if has_fit else (capacity, Pattern((), remaining))
            )
            count = min(free_space // length, remaining)
            filled = Pattern(
                (*best.runs, (length, count)), min(best.repeats, remaining // count)
            )
            insort(bins, (free_space - length * count, filled))
            if has_fit and best.repeats > filled.repeats:
                insort(
                    bins,
                    (free_space, Pattern(best.runs, best.repeats - filled.repeats)),
                )
            remaining -= count * filled.repeats
    return [pattern for _, pattern in bins]


def _integer_partitions(
    total: int, num_parts: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield the partitions of ``total`` into ``num_parts`` non-increasing parts, allowing zeros."""
    if num_parts == 1:
        yield (total,)
        return
    for first in range(min(total, max_part), ceil(total / num_parts) - 1, -1):
        for rest in _integer_partitions(total - first, num_parts - 1, first):
            yield (first, *rest)


def _solve_nnls(
    candidates: np.ndarray, counts: np.ndarray
) -> list[tuple[list[int], float]]:
    """Return the candidates with positive repeat counts, using the Lawson-Hanson active-set method.

    Each bucket's squared error is weighted by its piece size, so padding bucket 0 has no cost.
    Each iteration adds the candidate whose column correlates most with the residual.
    """
    weights = np.sqrt(np.arange(len(counts)))
    target = weights * counts
    slots = np.ascontiguousarray(candidates.T)
    norms = np.sqrt(sum(slot * (slot == other) for slot in slots for other in slots))

    active, repeats = np.empty(0, int), np.empty(0)
    columns = np.empty((0, len(counts)))
    for _ in range(10 * len(counts)):
        gains = (weights * (target - repeats @ columns))[slots].sum(axis=0) / norms
        best = gains.argmax()
        if gains[best] <= TOLERANCE * target.max() or best in active:
            break
        column = weights * np.bincount(candidates[best], minlength=len(counts))
        active = np.append(active, best)
        repeats = np.append(repeats, 0)
        columns = np.vstack([columns, column])
        while (solution := _solve_least_squares(columns, target)).min() < 0:
            negative = np.flatnonzero(solution < 0)
            steps = repeats[negative] / (repeats[negative] - solution[negative])
            repeats += steps.min() * (solution - repeats)
            mask = np.arange(len(active)) != negative[steps.argmin()]
            active = active[mask]
            repeats = repeats[mask].clip(0)
            columns = columns[mask]
        repeats = solution
    return sorted(zip(candidates[active].tolist(), repeats.tolist()), reverse=True)


def _solve_least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve unconstrained least squares. A small ridge term handles nearly collinear columns."""
    return np.linalg.solve(
        columns @ columns.T + 1e-10 * np.eye(len(columns)), columns @ target
    )


def _fill_pattern(
    bucket_ids: list[int],
    max_repeats: int,
    buckets: list[list[int]],
    remaining: Counter,
) -> Pattern | None:
    """Build a pattern from each bucket's longest pieces and subtract them from ``remaining``.

    Repeat it as often as those pieces allow, up to ``max_repeats``. Return None if a bucket has
    too few pieces.
    """
    selected: Counter = Counter()
    for bucket_id in filter(None, bucket_ids):
        available = [
            length
            for length in buckets[bucket_id]
            if remaining[length] > selected[length]
        ]
        if not available:
            return None
        selected[available[-1]] += 1
    repeats = min(
        max_repeats, *(remaining[length] // count for length, count in selected.items())
    )
    remaining.subtract({length: count * repeats for length, count in selected.items()})
    return Pattern(tuple(selected.items()), repeats)
