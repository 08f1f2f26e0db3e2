"""Sequence packing plans computed from a length histogram.

Implements Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021): enumerate
the combinations of lengths that fill a window, up to a maximum packing depth, then use non-negative
least squares to find the repeat counts that best match the histogram. The counts are rounded, and
the remaining pieces are packed with best-fit decreasing. The cost depends only on the window size,
not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Number of classes that lengths are bucketed into. Without bucketing, a window of 4,096 has
# 1.4 million combinations of three lengths.
LENGTH_CLASSES = 256
MAX_DEPTH = 3


class PackingPattern(NamedTuple):
    """A layout of ordered ``(length, num_pieces)`` slots, shared by ``repeats`` sequences."""

    repeats: int
    slots: tuple[tuple[int, int], ...]

    @property
    def tokens(self) -> int:
        """The number of tokens in each sequence."""
        return sum(length * num_pieces for length, num_pieces in self.slots)


def integer_partitions(
    total: int, max_depth: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield partitions of ``total`` into at most ``max_depth`` descending parts <= ``max_part``."""
    if total == 0:
        yield ()
    elif max_depth:
        for part in range(min(total, max_part), (total - 1) // max_depth, -1):
            for rest in integer_partitions(total - part, max_depth - 1, part):
                yield part, *rest


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise ``|matrix @ x - target|`` for ``x >= 0`` with the Lawson-Hanson active-set method.

    The solution has at most one positive element per matrix row, which keeps rounding error small.
    """
    solution = np.zeros(matrix.shape[1])
    support = np.empty(0, int)
    tolerance = 1e-10 * (target @ matrix).max()
    residual, error = target, np.inf
    while (
        residual @ residual < error
        and (gradient := residual @ matrix).max() > tolerance
    ):
        error = residual @ residual
        support = np.union1d(support, gradient.argmax())
        while True:
            submatrix = matrix[:, support]
            trial = np.linalg.solve(submatrix.T @ submatrix, target @ submatrix)
            if (trial > 0).all():
                break
            # Move towards the unconstrained optimum until the first element reaches zero.
            current = solution[support]
            step_sizes = np.where(trial > 0, np.inf, 1.0)
            np.divide(current, current - trial, out=step_sizes, where=trial < 0)
            solution[support] = np.maximum(
                current + step_sizes.min() * (trial - current), 0
            )
            solution[support[step_sizes.argmin()]] = 0
            support = np.delete(support, step_sizes.argmin())
        solution[support] = trial
        residual = target - submatrix @ trial
    return solution


def solve_repeats(
    class_counts: np.ndarray, max_depth: int
) -> list[tuple[tuple[int, ...], int]]:
    """Solve for the repeat count of each combination of length classes.

    Class ``n`` has ``class_counts[n - 1]`` pieces of ``n`` units each, and the last class fills a
    window. The residual is measured in tokens, which shifts the error onto short pieces, the
    easiest to pack greedily.
    """
    num_classes = len(class_counts)
    combinations = [
        parts
        for parts in integer_partitions(num_classes, max_depth, num_classes)
        if all(class_counts[part - 1] for part in parts)
    ]
    if not combinations:
        return []
    matrix = np.zeros((num_classes, len(combinations)), order="F")
    for column, parts in enumerate(combinations):
        for part in parts:
            matrix[part - 1, column] += part
    repeats = non_negative_least_squares(
        matrix, class_counts * np.arange(1.0, num_classes + 1)
    )
    return [
        (parts, int(count))
        for parts, count in zip(combinations, np.rint(repeats))
        if count
    ]


def _fill_slots(
    lengths_by_slot: list[list[int]], repeats: int, available: Counter[int]
) -> Iterator[PackingPattern]:
    """Fill each slot from its candidate lengths, consuming pieces from ``available`` in place."""
    while repeats:
        slots: Counter[int] = Counter()
        for lengths in lengths_by_slot:
            length = next((n for n in lengths if available[n] > slots[n]), None)
            if length is None:
                return
            slots[length] += 1
        count = min(
            repeats,
            *(available[length] // num_pieces for length, num_pieces in slots.items()),
        )
        available.subtract(
            {length: num_pieces * count for length, num_pieces in slots.items()}
        )
        repeats -= count
        yield PackingPattern(count, tuple(slots.items()))


def _best_fit_decreasing(
    initial_patterns: list[PackingPattern], available: Counter[int], window: int
) -> list[PackingPattern]:
    """Pack the remaining pieces, longest first, into the fullest sequences that can hold them."""
    by_capacity = sorted(
        (window - pattern.tokens, pattern) for pattern in initial_patterns
    )
    for length, remaining in sorted(available.items(), reverse=True):
        while remaining:
            index = bisect_left(by_capacity, (length,))
            is_new = index == len(by_capacity)
            capacity, pattern = (
                (window, PackingPattern(remaining, ()))
                if is_new
                else by_capacity.pop(index)
            )
            num_pieces = min(capacity // length, remaining)
            count = min(pattern.repeats, remaining // num_pieces)
            extended_pattern = PackingPattern(
                count, (*pattern.slots, (length, num_pieces))
            )
            insort(by_capacity, (capacity - num_pieces * length, extended_pattern))
            if count < pattern.repeats and not is_new:
                insort(
                    by_capacity,
                    (capacity, PackingPattern(pattern.repeats - count, pattern.slots)),
                )
            remaining -= count * num_pieces
    return [pattern for _, pattern in by_capacity]


def plan_packing(
    histogram: Mapping[int, int],
    window: int,
    max_depth: int = MAX_DEPTH,
    classes: int = LENGTH_CLASSES,
) -> list[PackingPattern]:
    """Return packing patterns that exactly cover a ``{length: count}`` histogram."""
    class_width = -(-window // classes)
    available = Counter(histogram)
    class_counts = np.zeros(window // class_width)
    lengths_by_class = defaultdict(list)
    for length in sorted(available, reverse=True):
        if (length_class := -(-length // class_width)) <= len(class_counts):
            class_counts[length_class - 1] += available[length]
            lengths_by_class[length_class].append(length)
    initial_patterns = [
        pattern
        for parts, repeats in solve_repeats(class_counts, max_depth)
        for pattern in _fill_slots(
            [lengths_by_class[part] for part in parts], repeats, available
        )
    ]
    return _best_fit_decreasing(initial_patterns, available, window)
