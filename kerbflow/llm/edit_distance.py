"""Vectorized edit distance threshold checks for batches of string pairs."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from itertools import compress, count

import numpy as np

from kerbflow.llm.batches import boundaries

MAX_EDITS = 31

_COLUMN_BATCH_SIZE = 32
_ROWS_AT_ONCE = 4096
# Not a valid code point, so cells before the start of a string never match.
_PADDING = 0xFFFFFFFF


class BandedVerifier:
    """Banded bit-parallel Levenshtein distance (Hyyrö 2003), using one machine word per pair.

    Bit `b` of a pair's word represents the cell `b - max_edits` rows below the main diagonal. The distance
    is tracked along the diagonal that ends in the last cell of the DP matrix. It never decreases along that
    diagonal, so a pair is pruned as soon as its distance exceeds `max_edits`.
    """

    def __init__(self, strings: Sequence[str], max_edits: int):
        self._max_edits = max_edits
        self._word = np.min_scalar_type(1 << 2 * max_edits + 1)
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        starts = boundaries(self.lengths)[:-1]
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        padded = np.insert(code_points, np.repeat(starts, max_edits), _PADDING)
        padded = np.append(
            padded, np.full(_COLUMN_BATCH_SIZE + 2 * max_edits, _PADDING, padded.dtype)
        )
        self._starts = starts + max_edits * np.arange(1, len(strings) + 1)
        self._windows = np.lib.stride_tricks.sliding_window_view(
            padded, _COLUMN_BATCH_SIZE + 2 * max_edits
        )

    def within(self, shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs within `max_edits`, given the indices of their shorter and longer strings."""
        max_edits = self._max_edits
        word_type = self._word.type
        band_mask = word_type((1 << 2 * max_edits + 1) - 1)
        length_diff = self.lengths[longer] - self.lengths[shorter]
        distance = length_diff.copy()
        active = np.flatnonzero(distance <= max_edits)
        vert_pos = np.full(len(active), band_mask >> max_edits << max_edits, word_type)
        vert_neg = np.zeros(len(active), word_type)
        offset = 0
        while len(active):
            remaining = self.lengths[shorter[active]] - offset
            matches = self._matches(shorter[active], longer[active], offset)[
                : remaining.max()
            ]
            for column, match in enumerate(matches):
                diag_zero = (
                    (((match & vert_pos) + vert_pos) ^ vert_pos) | match | vert_neg
                ) & band_mask
                horiz_pos = vert_neg | ~(diag_zero | vert_pos)
                horiz_neg = diag_zero & vert_pos
                vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
                vert_neg = diag_zero >> 1 & horiz_pos
                matches[column] = diag_zero
            # Each row of `matches` now marks the cells in its DP column that equal their upper-left neighbour.
            increased = (
                matches >> (max_edits + length_diff[active]).astype(word_type)
            ) & 1 == 0
            distance[active] += (
                increased & (np.arange(len(matches))[:, None] < remaining)
            ).sum(axis=0)
            still_active = (distance[active] <= max_edits) & (
                remaining > _COLUMN_BATCH_SIZE
            )
            active = active[still_active]
            vert_pos = vert_pos[still_active]
            vert_neg = vert_neg[still_active]
            offset += _COLUMN_BATCH_SIZE
        return distance <= max_edits

    def _matches(
        self, shorter: np.ndarray, longer: np.ndarray, offset: int
    ) -> np.ndarray:
        """Return the band's character match bitmasks for the next batch of DP columns, shaped (columns, pairs)."""
        column_chars = self._windows[
            self._starts[shorter] + offset, :_COLUMN_BATCH_SIZE
        ]
        row_chars = self._windows[self._starts[longer] + offset - self._max_edits]
        matches = np.zeros(column_chars.shape, self._word)
        for bit in range(2 * self._max_edits + 1):
            matches |= (
                row_chars[:, bit : bit + _COLUMN_BATCH_SIZE] == column_chars
            ).astype(self._word) << bit
        return np.ascontiguousarray(matches.T)


def sequence_distance(first: Sequence[str], second: Sequence[str]) -> int:
    """Compute the unbounded Levenshtein distance, bit-parallel over one block of DP rows at a time (Myers 1999)."""
    for _ in range(2):
        prefix_len = next(
            compress(count(), map(operator.ne, first, second)),
            min(len(first), len(second)),
        )
        first = first[prefix_len:][::-1]
        second = second[prefix_len:][::-1]
    if len(first) == len(second):
        mismatches = list(map(operator.ne, first, second))
        # Each edit removes at most one item, so substitution is optimal when the mismatched items are disjoint.
        if set(compress(first, mismatches)).isdisjoint(compress(second, mismatches)):
            return sum(mismatches)
    # Horizontal deltas: each cell in the last completed row minus its left neighbour.
    deltas = [1] * len(second)
    for start in range(0, len(first), _ROWS_AT_ONCE):
        block = first[start : start + _ROWS_AT_ONCE]
        match_masks = {}
        for row, item in enumerate(block):
            match_masks[item] = match_masks.get(item, 0) | 1 << row
        last_row = len(block) - 1
        block_mask = (1 << len(block)) - 1
        vert_pos, vert_neg = block_mask, 0
        for column, item in enumerate(second):
            delta = deltas[column]
            match = match_masks.get(item, 0) | (delta < 0)
            diag_zero = (
                (((match & vert_pos) + vert_pos) ^ vert_pos) | match | vert_neg
            ) & block_mask
            horiz_pos = vert_neg | (diag_zero | vert_pos) ^ block_mask
            horiz_neg = diag_zero & vert_pos
            deltas[column] = (horiz_pos >> last_row) - (horiz_neg >> last_row)
            horiz_pos = horiz_pos << 1 | (delta > 0)
            horiz_neg = horiz_neg << 1 | (delta < 0)
            vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & block_mask
            vert_neg = diag_zero & horiz_pos
    return len(first) + sum(deltas)
