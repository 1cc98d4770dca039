"""Packing plans made from a histogram of lengths.

A plan is found for lengths, not for documents: its size depends on the
capacity alone, however many documents there are.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np

GRID = 64
MOST_DOCUMENTS = (2, 3)


def length_patterns(grid: int, most: int) -> list[tuple[int, ...]]:
    """Every multiset of up to ``most`` length classes that fills a sequence, largest class first."""
    found = []
    for n in range(1, most + 1):
        for smaller in combinations_with_replacement(range(1, grid + 1), n - 1):
            largest = grid - sum(smaller)
            if largest >= max(smaller, default=1):
                found.append((largest, *reversed(smaller)))
    return found


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the smallest |a x - b|, by an active set of columns."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[1]):
        gradient = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gradient.max() <= tolerance:
            break
        active[gradient.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if trial[active].min(initial=1) > 0:
                x = trial
                break
            blocked = active & (trial <= 0)
            step = (x[blocked] / np.maximum(x[blocked] - trial[blocked], 1e-300)).min()
            x = x + step * (trial - x)
            active &= x > tolerance
            x[~active] = 0
    return x


class _Open:
    """Sequences with room left: groups of equally filled ones, by free places."""

    def __init__(self):
        self.groups, self.free = defaultdict(list), []

    def add(self, free: int, parts: tuple, n: int) -> None:
        if n:
            if free not in self.groups:
                insort(self.free, free)
            self.groups[free].append((parts, n))

    def take(self, length: int, n: int) -> tuple[int, tuple, int] | None:
        """Up to ``n`` of the fullest sequences that still have ``length`` places free."""
        at = bisect_left(self.free, length)
        if at == len(self.free):
            return None
        free = self.free[at]
        parts, there = self.groups[free].pop()
        if there > n:
            self.groups[free].append((parts, there - n))
        elif not self.groups[free]:
            del self.groups[free], self.free[at]
        return free, parts, min(n, there)


def plan_packing(counts: dict[int, int], capacity: int, most: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Groups of equally filled sequences: ((length, copies) ..., number of sequences).

    Repeat counts of patterns of up to ``most`` documents are fitted to the histogram by
    non-negative least squares and rounded down. A pattern fixes all of its
    documents but the smallest; those places and all lengths that no pattern
    took are filled best fit first, longest first, at exact lengths.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns = length_patterns(GRID, most)
    classes = -(-np.arange(capacity + 1) * GRID // capacity)
    histogram = np.bincount(classes, weights=left, minlength=GRID + 1)[1:]
    a = np.zeros((GRID, len(patterns)))
    for column, pattern in enumerate(patterns):
        for part in pattern:
            a[part - 1, column] += 1
    repeats = np.floor(non_negative_least_squares(a, histogram) + 1e-6).astype(np.int64)
    members = [np.flatnonzero(classes == c)[::-1] for c in range(GRID + 1)]
    places = _Open()

    def draw(part: int, n: int) -> list[tuple[int, int]]:
        drawn = []
        for length in members[part]:
            if length and (taken := min(n, int(left[length]))):
                left[length] -= taken
                n -= taken
                drawn.append((int(length), taken))
        return drawn

    for column in np.argsort(-repeats, kind="stable"):
        groups = [((), capacity, int(repeats[column]))] if repeats[column] else []
        for part in patterns[column][:-1] or patterns[column]:
            fixed = []
            for parts, free, n in groups:
                drawn = draw(part, n)
                fixed += [(parts + ((length, 1),), free - length, taken) for length, taken in drawn]
                if parts:
                    fixed.append((parts, free, n - sum(taken for _, taken in drawn)))
            groups = fixed
        for parts, free, n in groups:
            places.add(free, parts, n)
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n and (found := places.take(length, n)):
            free, parts, taken = found
            places.add(free - length, parts + ((length, 1),), taken)
            n -= taken
        copies = capacity // length
        places.add(capacity - copies * length, ((length, copies),), n // copies)
        if n % copies:
            places.add(capacity - n % copies * length, ((length, n % copies),), 1)
    return [group for groups in places.groups.values() for group in groups]


class Placement:
    """Finds the sequence and offset of the n-th document of a length, in the plan with the fewest sequences."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.base, total = np.zeros(capacity + 1, np.int64), 0
        for length in sorted(counts):
            self.base[length] = total
            total += counts[length]
        used, rows, sequence = self.base.copy(), [], 0
        plans = [plan_packing(counts, capacity, most) for most in MOST_DOCUMENTS]
        for parts, n in min(plans, key=lambda plan: sum(n for _, n in plan)):
            offset = 0
            for length, copies in parts:
                rows.append((used[length], sequence, copies, offset, length))
                used[length] += copies * n
                offset += copies * length
            sequence += n
        self.n_sequences = sequence
        self.runs = np.array(sorted(rows), np.int64).reshape(-1, 5).T

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        position = self.base[length] + rank
        start, sequence, copies, offset, size = self.runs[:, np.searchsorted(self.runs[0], position, side="right") - 1]
        place = position - start
        return sequence + place // copies, offset + place % copies * size
