"""Varint encoding (seven bits per byte) of non-negative integers, which makes small values cheap to shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from postsignal.llm.tasks import runs_to_binary, binary_to_runs, lengths_to_offsets


def to_varints(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Varint-encode each run of ``values`` as one binary value. Without ``offsets``, all values form a single run."""
    byte_lengths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    remaining = values
    while len(remaining):
        data[positions] = remaining.astype(np.uint8) | 128
        pending = np.flatnonzero(remaining > 127)
        positions = positions[pending] + 1
        remaining = remaining[pending] >> 7
    data[byte_offsets[1:] - 1] &= 127
    return runs_to_binary(data, byte_offsets[[0, -1] if offsets is None else offsets])


def from_varints(encoded: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints into flattened values and run offsets. Inverse of ``to_varints``."""
    data, offsets = binary_to_runs(encoded, np.uint8)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] > 127)
    positions = ends[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        still_pending = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return values, np.searchsorted(ends, offsets)


def _run_continuation_mask(offsets: np.ndarray) -> np.ndarray:
    is_continuation = np.ones(offsets[-1] + 1, bool)
    is_continuation[offsets] = False
    return is_continuation[:-1]


def delta_encode(
    columns: Sequence[np.ndarray], offsets: np.ndarray
) -> list[np.ndarray]:
    """Delta-encode runs of sorted rows against the previous row, up to and including the first column that differs."""
    is_relative = _run_continuation_mask(offsets)
    deltas = []
    for values in columns:
        deltas.append(values - is_relative * np.roll(values, 1))
        is_relative &= deltas[-1] == 0
    return deltas


def delta_decode(deltas: Sequence[np.ndarray], offsets: np.ndarray) -> list[np.ndarray]:
    """Reconstruct the original columns from their deltas. Inverse of ``delta_encode``."""
    is_relative = _run_continuation_mask(offsets)
    columns = []
    for values in deltas:
        prefix_sums = np.cumsum(values)
        columns.append(
            prefix_sums - np.maximum.accumulate(~is_relative * (prefix_sums - values))
        )
        is_relative &= values == 0
    return columns
