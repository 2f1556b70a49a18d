"""Build a bin-packing plan from a histogram of piece lengths.

The histogram has one entry per length up to the capacity, so planning time and memory do not depend on
the number of pieces. A plan is a list of patterns, each holding the lengths packed into one sequence and
the number of sequences packed that way.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Pattern = tuple[tuple[int, ...], int]


class _PieceInventory:
    """Counts of unassigned pieces, with an index of the sums reachable using one, two or three of their lengths."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.int64)
        # _ways[k][total] is the number of ordered k-tuples of available lengths that sum to total.
        self._ways = [np.eye(1, len(counts), dtype=np.int64)[0]]
        for _ in range(3):
            self._ways.append(np.convolve(self._ways[-1], counts > 0)[: len(counts)])

    def _strike(self, length: int) -> None:
        """Remove an exhausted length from the index using the binomial theorem."""
        for k, binomials in enumerate([(1,), (2, 1), (3, 3, 1)], start=1):
            for multiplicity, binomial in enumerate(binomials, start=1):
                affected = self._ways[k][multiplicity * length :]
                affected -= binomial * self._ways[k - multiplicity][: len(affected)]

    def take(self, lengths: tuple[int, ...]) -> Pattern:
        """Fill as many sequences as possible with `lengths`, removing the pieces from the inventory."""
        multiplicities = Counter(lengths)
        n_sequences = int(
            min(
                self.counts[length] // multiplicity
                for length, multiplicity in multiplicities.items()
            )
        )
        for length, multiplicity in multiplicities.items():
            self.counts[length] -= multiplicity * n_sequences
            if not self.counts[length]:
                self._strike(length)
        return lengths, n_sequences

    def complete(
        self, selected: tuple[int, ...], gap: int, n_additional: int
    ) -> tuple[int, ...] | None:
        """Extend `selected` with `n_additional` available lengths that sum to `gap`, or return None if impossible.

        Lengths are in descending order. The most even splits are tried first, saving short pieces for last because
        they fit anywhere.
        """
        if (
            not self._ways[n_additional][gap]
            or selected.count(selected[-1]) > self.counts[selected[-1]]
        ):
            return None
        if not n_additional:
            return selected
        candidates = np.arange(-(-gap // n_additional), min(gap, selected[-1]) + 1)
        for length in candidates[
            (self.counts[candidates] > 0)
            & (self._ways[n_additional - 1][gap - candidates] > 0)
        ].tolist():
            if combination := self.complete(
                (*selected, length), gap - length, n_additional - 1
            ):
                return combination
        return None


def _pack_exact_fits(
    counts: np.ndarray, max_partners: int
) -> tuple[list[Pattern], np.ndarray]:
    """Fill sequences exactly, longest piece first, using as few additional pieces as possible (up to `max_partners`).

    Returns the patterns and a histogram of the remaining pieces.
    """
    capacity = len(counts) - 1
    inventory = _PieceInventory(counts)
    patterns = []
    for length in range(capacity, 0, -1):
        for n_additional in range(max_partners + 1):
            while lengths := inventory.complete(
                (length,), capacity - length, n_additional
            ):
                patterns.append(inventory.take(lengths))
    return patterns, inventory.counts


def pack_best_fit(counts: np.ndarray) -> list[Pattern]:
    """Pack pieces using best-fit decreasing, processing all sequences with the same pattern in one step."""
    capacity = len(counts) - 1
    bins: list[tuple[int, tuple[int, ...], int]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            best_index = bisect_left(bins, (length,))
            fits_open_bin = best_index < len(bins)
            free_space, lengths, n_sequences = (
                bins.pop(best_index) if fits_open_bin else (capacity, (), n_remaining)
            )
            n_per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // n_per_sequence)
            insort(
                bins,
                (
                    free_space - n_per_sequence * length,
                    lengths + (length,) * n_per_sequence,
                    n_filled,
                ),
            )
            if fits_open_bin and n_filled < n_sequences:
                insort(bins, (free_space, lengths, n_sequences - n_filled))
            n_remaining -= n_per_sequence * n_filled
    return [(lengths, n_sequences) for _, lengths, n_sequences in bins]


def count_sequences(patterns: list[Pattern]) -> int:
    return sum(n_sequences for _, n_sequences in patterns)


def _find_leftover_pieces(counts: np.ndarray) -> np.ndarray:
    """Return a histogram of the pieces that best fit packs into sequences with no piece over half the capacity."""
    leftover_counts = np.zeros_like(counts)
    for lengths, n_sequences in pack_best_fit(counts):
        if 2 * lengths[0] < len(counts):
            np.add.at(leftover_counts, list(lengths), n_sequences)
    return leftover_counts


def plan_packing(counts: np.ndarray) -> list[Pattern]:
    """Return patterns that pack `counts[length]` pieces of each length into sequences of `len(counts) - 1` tokens.

    Two pieces that exactly fill a sequence are paired in some optimal packing, so they are packed first. Gaps are
    then filled exactly with pairs and triples, and best fit packs the rest. Those combinations can consume
    short pieces needed alongside long ones, so they are tried with all pieces, with only the leftover pieces
    and with none. The plan with the fewest sequences is returned.
    """
    pair_patterns, unpaired_counts = _pack_exact_fits(counts, max_partners=1)
    plans = []
    for candidate_counts in (
        unpaired_counts,
        _find_leftover_pieces(unpaired_counts),
        np.zeros_like(unpaired_counts),
    ):
        exact_patterns, unused_counts = _pack_exact_fits(
            candidate_counts, max_partners=3
        )
        plans.append(
            pair_patterns
            + exact_patterns
            + pack_best_fit(unpaired_counts - candidate_counts + unused_counts)
        )
    return min(plans, key=count_sequences)
