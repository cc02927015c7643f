"""Sequence alignment over hashed words or shingles."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from postsignal.llm.tasks import lengths_to_offsets, concat_ranges

INITIAL_BAND_RADIUS = 12
BAND_CELLS_PER_BATCH = 1 << 22

MATCH, MISMATCH, GAP = 2, -1, -1


def _band_match_masks(
    longer: np.ndarray, shorter: np.ndarray, radius: int, width: int
) -> Iterator[int]:
    """For each element of ``shorter``, yield a bitmask of the cells in its band where ``longer`` matches it."""
    windows = sliding_window_view(np.pad(longer, radius), width)
    in_bounds = sliding_window_view(np.pad(np.ones(len(longer), bool), radius), width)
    batch_size = max(BAND_CELLS_PER_BATCH // width, 1)
    for start in range(0, len(shorter), batch_size):
        batch = slice(start, start + batch_size)
        bits = np.packbits(
            (windows[batch] == shorter[batch, None]) & in_bounds[batch],
            axis=1,
            bitorder="little",
        )
        yield from (
            int.from_bytes(row, "little")
            for row in bits.ravel().view(f"V{bits.shape[1]}").tolist()
        )


def banded_distance(longer: np.ndarray, shorter: np.ndarray, radius: int) -> int:
    """Compute the banded edit distance.

    The result is exact if an optimal alignment stays within ``radius`` of the diagonals between the start and end
    cells, and is an upper bound otherwise. Each band column is stored as two bit vectors of its positive and negative
    vertical deltas (Myers 1999, Hyyrö 2003).
    """
    distance = len(longer) - len(shorter)
    width = distance + 2 * radius + 1
    band_mask = (1 << width) - 1
    last_diagonal = 1 << (distance + radius)
    v_pos, v_neg = band_mask >> radius << radius, 0
    for matches in _band_match_masks(longer, shorter, radius, width):
        diag_zero = (
            (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
        ) & band_mask
        if not diag_zero & last_diagonal:
            distance += 1
        h_pos = v_neg | (band_mask ^ (diag_zero | v_pos))
        diag_zero_shifted = diag_zero >> 1
        v_pos = (diag_zero & v_pos) | (band_mask ^ (diag_zero_shifted | h_pos))
        v_neg = diag_zero_shifted & h_pos
    return distance


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_edits: int
) -> bool:
    """Check whether the edit distance is at most ``max_edits``, widening the band until the result is conclusive."""
    shorter, longer = sorted((first, second), key=len)
    remaining_edits = max_edits - (len(longer) - len(shorter))
    if remaining_edits < 0 or not len(shorter):
        return remaining_edits >= 0
    radius = INITIAL_BAND_RADIUS
    while (
        banded_distance(longer, shorter, min(radius, remaining_edits // 2)) > max_edits
    ):
        if radius >= remaining_edits // 2:
            return False
        radius *= 8
    return True


class Spans(NamedTuple):
    """Slices of a flat array, defined by start offsets and lengths."""

    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def smith_waterman(
    patterns: Spans, passages: Spans
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Locally align each pattern with its passage. Return the best scores and their first and last passage indices.

    All passages are concatenated into one dynamic programming row, updated once per pattern element. Each cell stores
    ``score * row_width + start``, where ``start`` is the column in which its alignment began. Ties are broken by
    latest start, then earliest end. Spans must be non-empty.
    """
    order = np.argsort(-patterns.lengths, kind="stable")
    lengths = passages.lengths[order]
    pattern_lengths = patterns.lengths[order]
    offsets = lengths_to_offsets(lengths)
    positions = concat_ranges(passages.starts[order], lengths)
    text = passages.values[positions]
    pattern_start = np.repeat(patterns.starts[order], lengths)
    row_width = len(text)
    columns = np.arange(len(text))
    # In the cumulative maximum, this bias applies gap penalties and stops scores from leaking between passages.
    bias = (
        np.repeat(lengths_to_offsets(MATCH * pattern_lengths)[:-1], lengths)
        - GAP * columns
    ) * row_width
    row = np.zeros(row_width, np.int64)
    best = np.zeros(row_width, np.int64)
    for step in range(pattern_lengths[0]):
        n_active = np.count_nonzero(pattern_lengths > step)
        active = slice(offsets[n_active])
        diagonal = np.roll(row[active], 1)
        diagonal[offsets[:n_active]] = 0
        is_match = text[active] == patterns.values[pattern_start[active] + step]
        extended = np.maximum(diagonal, columns[active]) + np.where(
            is_match, MATCH * row_width, MISMATCH * row_width
        )
        row = np.maximum(np.maximum(extended, row[active] + GAP * row_width), 0)
        row = np.maximum.accumulate(row + bias[active]) - bias[active]
        np.maximum(best[active], row, out=best[active])
    maxima = np.maximum.reduceat(best, offsets[:-1])
    ends = np.minimum.reduceat(
        np.where(best == np.repeat(maxima, lengths), columns, row_width), offsets[:-1]
    )
    inv_order = np.argsort(order)
    return (
        (maxima // row_width)[inv_order],
        positions[maxima % row_width][inv_order],
        positions[ends][inv_order],
    )
