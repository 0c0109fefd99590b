"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), planned on a histogram of lengths.

Items are identified only by their rank in descending length order, and sequences with the same layout are
run-length encoded. A plan's size and cost therefore depend on the capacity, not on the number of items.
"""

import bisect
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cohortlens.llm.batches import lengths_to_offsets

_TOLERANCE = 1e-7


class Placement(NamedTuple):
    """Assignment of equal-length items, from ``first_rank`` up to the next placement's ``first_rank``.

    Items are distributed round-robin over ``sequences`` consecutive sequences; the first round starts at ``offset``.
    """

    first_rank: int
    first_sequence: int
    sequences: int
    offset: int


class PackingPlan(NamedTuple):
    """The number of sequences, and the placements for all ranks in ascending order."""

    sequences: int
    placements: list[Placement]


def plan_packing(
    histogram: dict[int, int], capacity: int, large_share: float, groups: int
) -> PackingPlan:
    """Pack ``histogram[length]`` items of each length, approximately minimising the number of sequences.

    Items longer than ``large_share`` of the capacity are large. They are split into ``groups`` groups of
    equal cardinality and rounded up to their group's maximum length. The configuration LP is solved for
    those few sizes, and the actual items replace the rounded ones. Small items, and the few large ones
    left over from rounding down the fractional solution, are then packed by best fit.
    """
    lengths = np.array(sorted(histogram, reverse=True), np.int64)
    first_ranks = lengths_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    return _Packer(lengths, first_ranks, capacity).pack(large_share, groups)


class _Packer:
    def __init__(self, lengths: np.ndarray, first_ranks: np.ndarray, capacity: int):
        self._lengths = lengths
        self._first_ranks = first_ranks
        self._capacity = capacity
        self._sequences = 0
        self._placements: list[Placement] = []
        # Runs of sequences with equal free space, as sorted (free_space, first_sequence, num_sequences) tuples.
        self._open: list[tuple[int, int, int]] = []

    def pack(self, large_share: float, groups: int) -> PackingPlan:
        num_large = int(
            self._first_ranks[
                np.count_nonzero(self._lengths > large_share * self._capacity)
            ]
        )
        # Merge groups that round up to the same size.
        starts = np.unique(np.arange(groups) * num_large // groups)[:num_large]
        starts = starts[np.diff(self._length_at(starts), prepend=0) != 0]
        ends, next_ranks = (
            np.append(starts[1:], num_large)[: len(starts)],
            starts.copy(),
        )

        for configuration, lp_count in solve_cutting_stock_lp(
            self._length_at(starts), ends - starts, self._capacity
        ):
            used_groups = np.flatnonzero(configuration)
            if count := min(
                int(lp_count + _TOLERANCE),
                int(
                    (
                        (ends - next_ranks)[used_groups] // configuration[used_groups]
                    ).min()
                ),
            ):
                slot_ranks = [
                    next_ranks[group] + count * i
                    for group in used_groups
                    for i in range(configuration[group])
                ]
                self._substitute(np.array(slot_ranks), count)
                next_ranks += count * configuration

        for start, end in [*zip(next_ranks, ends), (num_large, self._first_ranks[-1])]:
            for run_start, run_end in pairwise(
                [start, *self._changes(start, end), end]
            ):
                self._best_fit(int(run_start), int(run_end - run_start))
        return PackingPlan(self._sequences, sorted(self._placements))

    def _length_at(self, ranks: np.ndarray | int) -> np.ndarray:
        return self._lengths[np.searchsorted(self._first_ranks, ranks, "right") - 1]

    def _changes(self, start: int, end: int) -> np.ndarray:
        """Return the ranks strictly between ``start`` and ``end`` at which the item length changes."""
        return self._first_ranks[
            slice(*np.searchsorted(self._first_ranks, [start + 1, end]))
        ]

    def _substitute(self, slot_ranks: np.ndarray, count: int) -> None:
        """Open ``count`` sequences and fill each slot with consecutive items, starting at that slot's rank."""
        boundaries = {
            0,
            count,
            *(
                int(rank - slot)
                for slot in slot_ranks
                for rank in self._changes(slot, slot + count)
            ),
        }
        for run_start, run_end in pairwise(sorted(boundaries)):
            offsets = lengths_to_offsets(
                self._length_at(slot_ranks + run_start)
            ).tolist()
            run = self._sequences + run_start, run_end - run_start
            self._placements += [
                Placement(int(slot) + run_start, *run, offset)
                for slot, offset in zip(slot_ranks, offsets)
            ]
            self._keep_open(self._capacity - offsets[-1], *run)
        self._sequences += count

    def _best_fit(self, rank: int, count: int) -> None:
        """Place ``count`` equal-length items, each into the sequence where it leaves the least free space."""
        while count:
            length = int(self._length_at(rank))
            best_idx = bisect.bisect_left(self._open, (length,))
            if best_idx < len(self._open):
                free_space, first_sequence, num_sequences = self._open.pop(best_idx)
            else:
                free_space = self._capacity
                first_sequence = self._sequences
                num_sequences = -(-count // (self._capacity // length))
                self._sequences += num_sequences
            items_per_sequence = min(free_space // length, count)
            num_filled = min(num_sequences, count // items_per_sequence)
            self._placements.append(
                Placement(rank, first_sequence, num_filled, self._capacity - free_space)
            )
            self._keep_open(
                free_space - items_per_sequence * length, first_sequence, num_filled
            )
            self._keep_open(
                free_space, first_sequence + num_filled, num_sequences - num_filled
            )
            rank = rank + items_per_sequence * num_filled
            count = count - items_per_sequence * num_filled

    def _keep_open(
        self, free_space: int, first_sequence: int, num_sequences: int
    ) -> None:
        if free_space and num_sequences:
            bisect.insort(self._open, (free_space, first_sequence, num_sequences))


def solve_cutting_stock_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield configurations (item counts per size) and their fractional usage, minimising the number of sequences.

    Solves the linear program of Gilmore and Gomory (1961) by the revised simplex method, with column
    generation from a knapsack pricing problem. The basis inverse is updated in place and never recomputed:
    threaded LAPACK can deadlock in a process that has forked, which happens when Spark starts.
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Equal demands cause degenerate pivots, which could lead to cycling. A tiny random perturbation breaks the ties.
    solution = basis_inverse @ (
        demands + 1e-4 * np.random.default_rng(0).uniform(1, 2, len(sizes))
    )
    while True:
        candidates = _solve_pricing_knapsack(sizes, basis_inverse.sum(axis=0), capacity)
        if (candidates @ basis_inverse.sum(axis=0)).max() <= 1 + 10 * _TOLERANCE:
            break
        while (values := candidates @ basis_inverse.sum(axis=0)).max() > 1 + _TOLERANCE:
            entering = candidates[values.argmax()]
            direction = basis_inverse @ entering
            ratios = np.divide(
                solution,
                direction,
                out=np.full(len(sizes), np.inf),
                where=direction > _TOLERANCE,
            )
            leaving = ratios.argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            solution = np.maximum(solution - ratios[leaving] * direction, 0)
            basis[:, leaving], basis_inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                ratios[leaving],
            )
    yield from zip(basis.T, solution)


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return, for each size, the highest-value configuration that contains it."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    # Capacities that differ by less than the smallest size are independent, so each block can be vectorised.
    for block_start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(
            block_start, min(block_start + sizes.min(), capacity + 1)
        )
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            (remaining >= 0) & (prices > 0),
            best_value[np.maximum(remaining, 0)] + prices,
            0,
        )
        best_value[capacities] = candidate_values.max(axis=1)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes), dtype=np.int64)
    remaining = capacity - sizes
    while len(active := np.flatnonzero(best_item[remaining] >= 0)):
        next_items = best_item[remaining[active]]
        configurations[active, next_items] += 1
        remaining[active] -= sizes[next_items]
    return configurations
