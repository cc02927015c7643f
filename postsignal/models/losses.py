"""Loss functions for gradient-boosted trees. A loss defines each row's pseudo-residual (negative gradient).

Pseudo-residuals are quantised to multiples of ``unit``. Histograms accumulate each row's ``summand``, and
``total_pull`` converts the accumulated value for a set of rows into the sum of their pseudo-residuals.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Residuals are bucketed by sign, exponent and this many mantissa bits, so relative precision is independent of scale.
RESIDUAL_PLACES = 10
DROPPED_BITS = np.finfo(np.float64).nmant - RESIDUAL_PLACES
LEAF_SHIFT = 64 - DROPPED_BITS
ZERO_CODE = 1 << (LEAF_SHIFT - 1)


@dataclass(frozen=True)
class SquaredError:
    """Fits the mean. A leaf's value is the mean pseudo-residual of its rows."""

    def summand(self, residual: np.ndarray, unit: float) -> np.ndarray:
        return np.rint(residual / unit) * unit

    def total_pull(
        self, n_rows: np.ndarray, sums: np.ndarray, unit: float
    ) -> np.ndarray:
        return sums


@dataclass(frozen=True)
class Pinball:
    """Fits the quantile at ``level``. A leaf's value is that quantile of its residuals."""

    level: float

    def summand(self, residual: np.ndarray, unit: float) -> np.ndarray:
        """Flag rows with a negative pseudo-residual. It takes only two values, so counting these rows is enough."""
        return residual <= 0

    def total_pull(
        self, n_rows: np.ndarray, sums: np.ndarray, unit: float
    ) -> np.ndarray:
        positive_value, negative_value = (
            np.rint(np.array([self.level, self.level - 1]) / unit) * unit
        )
        return (n_rows - sums) * positive_value + sums * negative_value


Loss = SquaredError | Pinball


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest unsigned dtype that fits, if all values are non-negative integers below 2**32."""
    if not (
        values.min(initial=0) >= 0 and (max_value := values.max(initial=0)) < 1 << 32
    ):
        return values
    downcast = values.astype(np.min_scalar_type(int(max_value)))
    return (
        downcast
        if values.dtype.kind != "f" or np.array_equal(downcast, values)
        else values
    )


class ResidualHistogram(NamedTuple):
    """Counts of quantised residuals per leaf. Histograms merge in any order and give quantiles to within 0.1%."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, leaves: np.ndarray, residual: np.ndarray) -> ResidualHistogram:
        magnitude = np.abs(residual).view(np.int64) >> DROPPED_BITS
        keys = (
            (leaves.astype(np.int64) << LEAF_SHIFT)
            + ZERO_CODE
            + np.where(residual < 0, -magnitude, magnitude)
        )
        return cls(*np.unique(keys, return_counts=True))

    def __add__(self, other: ResidualHistogram) -> ResidualHistogram:
        keys, counts = map(np.concatenate, zip(self, other))
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return ResidualHistogram(
            keys[order[starts]], np.add.reduceat(counts[order], starts)
        )

    def added_to(self, total: ResidualHistogram | None) -> ResidualHistogram:
        return self if total is None else total + self

    def __reduce__(self) -> tuple:
        return _unpack_residual_histogram, (
            narrowed(np.diff(self.keys, prepend=0)),
            narrowed(self.counts),
        )

    def quantiles(self, level: float, n_nodes: int) -> np.ndarray:
        """Return each leaf's smallest residual whose empirical CDF is at least ``level``, and 0 for other nodes."""
        leaf_sizes = np.bincount(self.keys >> LEAF_SHIFT, self.counts, n_nodes)
        target_ranks = np.cumsum(leaf_sizes) - leaf_sizes + np.ceil(level * leaf_sizes)
        codes = (
            self.keys[np.searchsorted(np.cumsum(self.counts), target_ranks)]
            % (1 << LEAF_SHIFT)
            - ZERO_CODE
        )
        return (
            (leaf_sizes > 0)
            * np.sign(codes)
            * (np.abs(codes) << DROPPED_BITS).view(np.float64)
        )


def _unpack_residual_histogram(
    key_deltas: np.ndarray, counts: np.ndarray
) -> ResidualHistogram:
    return ResidualHistogram(
        np.cumsum(key_deltas, dtype=np.int64), counts.astype(np.int64)
    )
