"""Tree node histograms: aggregate binned rows, pack the sums for a shuffle, and find the best splits."""

from __future__ import annotations

import sys
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np

from postsignal.models.binning import Columns
from postsignal.models.losses import narrowed
from postsignal.models.trees import BestSplit
from postsignal.settings import TreeSettings

# A gain below this fraction of the terms it is computed from is treated as rounding error.
NOISE_TOLERANCE = 1e-12

# A bin's rank (its index within a column) is stored in one byte.
N_BIN_RANKS = 256
LOW_BYTE_INDEX = 0 if sys.byteorder == "little" else -1

# Number of dense columns whose bin ranks can be fetched in one read when stored contiguously per row.
BUNDLE_SIZE = 8

# An integer cell packs the row count into its low bits and a fixed-point sum into the rest,
# excluding the sign bit and one bit of headroom.
COUNT_BITS, SUM_BITS = 16, 46

# Sorting costs about as much per sparse value as allocating and scanning this many cells.
CELLS_PER_SORTED_VALUE = 8

# The bin of each entry in a set of sparse rows, and a function that expands per-row values to per-entry values.
Entries = tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]


class RowIndex(NamedTuple):
    """CSR-style index: the ``bins`` of sparse entries in row-major order, with row offsets in ``starts``."""

    starts: np.ndarray
    bins: np.ndarray

    def entries(self, row_indices: np.ndarray) -> Entries:
        starts = self.starts.take(row_indices)
        lengths = self.starts.take(row_indices + 1) - starts
        expand = partial(np.repeat, repeats=lengths)
        if len(row_indices) == len(self.starts) - 1:
            return self.bins, expand
        return (
            _gather(
                self.bins,
                expand(starts - lengths.cumsum() + lengths) + np.arange(lengths.sum()),
            ),
            expand,
        )


class BinnedBlock(NamedTuple):
    """A block of rows: bin ranks in ``columns``, each column's bin offset in ``first``, and per-bin ``counts``.

    The optional ``by_row`` index looks up the entries of selected sparse rows without a full scan.
    Dense blocks use ``bundles`` instead: one array per ``BUNDLE_SIZE`` columns, with each row's bin ranks packed
    into a single integer.
    """

    columns: Columns
    first: np.ndarray
    counts: np.ndarray
    by_row: RowIndex | None = None
    bundles: np.ndarray | None = None

    @classmethod
    def of(
        cls, columns: Columns, bin_offsets: np.ndarray, index_rows: bool = False
    ) -> BinnedBlock:
        bins = (
            np.repeat(
                bin_offsets[:-1].astype(np.min_scalar_type(bin_offsets[-1])),
                np.diff(columns.starts),
            )
            + columns.values
        )
        block = cls(
            columns, bin_offsets, narrowed(np.bincount(bins, minlength=bin_offsets[-1]))
        )
        if not index_rows:
            return block
        if columns.rows is None:
            padded = np.pad(
                columns.values,
                (0, -len(columns.values) % (BUNDLE_SIZE * columns.n_rows)),
            )
            interleaved = (
                padded.reshape(-1, BUNDLE_SIZE, columns.n_rows).swapaxes(1, 2).copy()
            )
            return block._replace(bundles=interleaved.view(f"u{BUNDLE_SIZE}")[..., 0])
        starts = np.append(
            0, np.bincount(columns.rows, minlength=columns.n_rows).cumsum()
        )
        return block._replace(
            by_row=RowIndex(
                starts, _gather(bins, np.argsort(columns.rows, kind="stable"))
            )
        )

    def dense_ranks(
        self, columns: list[int], row_indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the bin ranks of the selected rows for each dense column. ``columns`` must be in ascending order."""
        if self.bundles is None:
            yield from (
                _gather(self.columns.column(column), row_indices) for column in columns
            )
            return
        for bundle, bundle_columns in groupby(
            columns, lambda column: column // BUNDLE_SIZE
        ):
            ranks = _gather(self.bundles[bundle], row_indices).view(np.uint8)
            yield from (
                ranks[column % BUNDLE_SIZE :: BUNDLE_SIZE] for column in bundle_columns
            )


class Histogram(NamedTuple):
    """Row counts (``sums[0]``) and pseudo-residual sums (``sums[1]``) per node and bin, for a group of columns.

    The last cell of each node holds its total. Rows with no entry in a column belong to that column's ``default``
    bin. ``is_drawn`` marks the sampled columns, which the tree may split on.
    """

    first_column: int
    first: np.ndarray
    default: np.ndarray
    is_drawn: np.ndarray
    sums: np.ndarray

    def best_splits(self, settings: TreeSettings) -> list[BestSplit]:
        """Return each node's best split, with a gain of 0 if none qualifies. Ties go to the first column and bin."""
        left = self.sums.copy()
        node_totals = self.sums[..., -1:]
        explicit_totals = np.add.reduceat(left, self.first, axis=-1)[..., :-1]
        left[..., self.first[:-1] + self.default] += node_totals - explicit_totals
        # Each column's cells sum to the node total, so subtracting it resets the cumulative sum between columns.
        left[..., self.first[1:]] -= node_totals
        right = node_totals - np.cumsum(left, axis=-1, out=left)

        def leaf_score(stats: np.ndarray) -> np.ndarray:
            return np.square(stats[1]) / np.maximum(stats[0] + settings.leaf_penalty, 1)

        scores = (leaf_score(left) + leaf_score(right)) * (
            np.minimum(left[0], right[0]) >= settings.min_leaf_rows
        )
        scores[:, :-1] *= np.repeat(self.is_drawn, np.diff(self.first))
        best = np.arange(len(scores)), scores.argmax(axis=1)
        gains = scores[best] - leaf_score(node_totals)[:, 0]
        gains[gains <= settings.min_gain + NOISE_TOLERANCE * scores[best]] = 0
        column = np.searchsorted(self.first, best[1], "right") - 1
        fields = (
            gains,
            self.first_column + column,
            best[1] - self.first[column],
            *left[:, *best],
            *right[:, *best],
        )
        return list(map(BestSplit, *(field.tolist() for field in fields)))


class PackedHistogram(NamedTuple):
    """A histogram packed for shuffling: bins per column in ``sizes``, and per-cell ``counts`` and ``sums``.

    Sparse features leave most cells empty, so only their non-empty cells are stored, with the indices in ``places``.
    """

    first_column: int
    sizes: np.ndarray
    default: np.ndarray
    is_drawn: np.ndarray
    n_nodes: int
    counts: np.ndarray
    sums: np.ndarray
    places: np.ndarray | None = None

    def __add__(self, other: PackedHistogram) -> PackedHistogram:
        counts, sums = other.added_to(self.added_to(None)).sums.reshape(2, -1)
        if self.places is None:
            return self._replace(counts=narrowed(counts), sums=narrowed(sums))
        indices = np.flatnonzero(counts)
        return self._replace(
            counts=narrowed(counts[indices]),
            sums=narrowed(sums[indices]),
            places=narrowed(indices),
        )

    def added_to(self, total: Histogram | None) -> Histogram:
        """Add these cells to ``total`` in place, or to a new empty histogram if ``total`` is None."""
        if total is None:
            bin_offsets = np.append(0, np.cumsum(self.sizes, dtype=np.intp))
            empty = np.zeros((2, self.n_nodes, bin_offsets[-1] + 1))
            total = Histogram(
                self.first_column, bin_offsets, self.default, self.is_drawn, empty
            )
        indices = slice(None) if self.places is None else self.places.astype(np.intp)
        for target, values in zip(total.sums.reshape(2, -1), (self.counts, self.sums)):
            target[indices] += values
        return total


class HistogramAccumulator(ABC):
    """Accumulates the histograms of a set of nodes over a range of ``columns``, one block of rows at a time."""

    def __init__(
        self, block: BinnedBlock, columns: range, n_nodes: int, column_mask: np.ndarray
    ):
        self.columns = columns
        self.n_nodes = n_nodes
        self.is_drawn = column_mask
        self.first = block.first - block.first[columns.start]
        self.sizes = narrowed(np.diff(block.first))
        self.default = (
            np.zeros(len(column_mask), np.uint8)
            if block.columns.default is None
            else block.columns.default
        )
        self.whole = np.zeros((2, n_nodes))

    @staticmethod
    def of(
        block: BinnedBlock,
        columns: range,
        n_nodes: int,
        column_mask: np.ndarray,
        unit: float | None = None,
    ) -> HistogramAccumulator:
        """Create a dense or sparse accumulator to match ``block``.

        If all summands are multiples of a power of two, pass it as ``unit`` to speed up dense accumulation.
        """
        layout = block, columns, n_nodes, column_mask
        return (
            DenseHistogramAccumulator(*layout, unit)
            if block.columns.rows is None
            else SparseHistogramAccumulator(*layout)
        )

    def add(
        self,
        block: BinnedBlock,
        row_indices: np.ndarray,
        node_indices: np.ndarray,
        summands: np.ndarray,
    ) -> None:
        """Add the rows at ``row_indices`` (ascending). ``node_indices`` maps each to a node of this accumulator."""
        self.whole += np.bincount(node_indices, None, self.n_nodes), np.bincount(
            node_indices, summands, self.n_nodes
        )
        if self.n_nodes == 1 and len(row_indices) == block.columns.n_rows:
            self._add_all(
                block,
                block.counts[
                    block.first[self.columns.start] : block.first[self.columns.stop]
                ],
                summands,
            )
        elif len(row_indices):
            self._add_some(block, row_indices, node_indices, summands)

    def packed(self, columns: range) -> PackedHistogram:
        group = slice(columns.start, columns.stop)
        layout = (
            columns.start,
            self.sizes[group],
            self.default[group],
            self.is_drawn[group],
            self.n_nodes,
        )
        return PackedHistogram(
            *layout,
            *map(
                narrowed, self._cells(self.first[group.start], self.first[group.stop])
            ),
        )

    @abstractmethod
    def _add_all(
        self, block: BinnedBlock, counts: np.ndarray, summands: np.ndarray
    ) -> None:
        """Add every row to the only node, using the precomputed bin ``counts``."""

    @abstractmethod
    def _add_some(
        self,
        block: BinnedBlock,
        row_indices: np.ndarray,
        node_indices: np.ndarray,
        summands: np.ndarray,
    ) -> None:
        """Add one or more rows to the bins of their nodes."""

    @abstractmethod
    def _cells(self, start: int, stop: int) -> tuple[np.ndarray, ...]:
        """Return the counts, sums and (if sparse) cell indices for a packed histogram of this bin range."""


class DenseHistogramAccumulator(HistogramAccumulator):
    """Accumulates one column at a time to keep the active cells in the CPU cache.

    Until they are packed, cells of non-root nodes are buffered in ``by_rank``: one array per column, indexed by node
    and bin rank. The fixed-point buffer ``in_units`` has the same layout and is flushed before its ``load`` reaches 1,
    where it could overflow.
    """

    def __init__(
        self,
        block: BinnedBlock,
        columns: range,
        n_nodes: int,
        column_mask: np.ndarray,
        unit: float | None,
    ):
        super().__init__(block, columns, n_nodes, column_mask)
        self.counts, self.sums = (
            np.zeros((n_nodes, self.first[columns.stop]), dtype)
            for dtype in (np.intp, np.float64)
        )
        self.by_rank: np.ndarray | None = None
        self.in_units: np.ndarray | None = None
        self.unit, self.load = unit, 0.0

    def _add_all(
        self, block: BinnedBlock, counts: np.ndarray, summands: np.ndarray
    ) -> None:
        """Add every row to the only node. For boolean summands, only the minority value needs counting."""
        self.counts += counts
        if summands.dtype != bool:
            for column, start, stop in self._drawn_columns():
                self.sums[0, start:stop] += np.bincount(
                    block.columns.column(column), summands, stop - start
                )
            return
        is_majority_true = 2 * np.count_nonzero(summands) > len(summands)
        minority_rows = np.flatnonzero(summands != is_majority_true)
        minority_counts = np.zeros(len(counts), np.intp)
        for column, start, stop in self._drawn_columns():
            minority_counts[start:stop] = np.bincount(
                _gather(block.columns.column(column), minority_rows), None, stop - start
            )
        self.sums += counts - minority_counts if is_majority_true else minority_counts

    def _add_some(
        self,
        block: BinnedBlock,
        row_indices: np.ndarray,
        node_indices: np.ndarray,
        summands: np.ndarray,
    ) -> None:
        """Update count and sum in one operation, using packed integers, complex numbers, or true/false cells."""
        if summands.dtype == bool:
            cells = self._cells_by_rank(2, np.intp)
            indices = node_indices + self.n_nodes * summands
            increments = None
        elif self.unit and (load := self._load_of(summands)) < 1:
            increments = ((summands / self.unit).astype(np.int64) << COUNT_BITS) + 1
            cells = self._cells_in_units(load)
            indices = node_indices
        else:
            cells = self._cells_by_rank(1, np.complex128)
            indices = node_indices
            increments = 1 + 1j * summands
        # Only the low byte of a row's cell index varies between columns.
        indices = indices * N_BIN_RANKS
        low_bytes = indices.view(np.uint8).reshape(-1, indices.itemsize)[
            :, LOW_BYTE_INDEX
        ]
        sampled_columns = [column for column in self.columns if self.is_drawn[column]]
        for column, ranks in zip(
            sampled_columns, block.dense_ranks(sampled_columns, row_indices)
        ):
            column_cells, low_bytes[:] = cells[column - self.columns.start], ranks
            if increments is None:
                column_cells += np.bincount(indices, None, len(column_cells))
            else:
                np.add.at(column_cells, indices, increments)

    def _load_of(self, summands: np.ndarray) -> float:
        return max(
            len(summands) / 2**COUNT_BITS,
            np.abs(summands).sum() / self.unit / 2**SUM_BITS,
        )

    def _cells_by_rank(self, cells_per_bin: int, dtype: type) -> np.ndarray:
        if self.by_rank is None:
            self.by_rank = np.zeros(
                (len(self.columns), cells_per_bin * self.n_nodes * N_BIN_RANKS), dtype
            )
        return self.by_rank

    def _cells_in_units(self, load: float) -> np.ndarray:
        if self.in_units is None:
            self.in_units = np.zeros(
                (len(self.columns), self.n_nodes * N_BIN_RANKS), np.int64
            )
        elif self.load + load >= 1:
            self._add_in_units()
        self.load += load
        return self.in_units

    def _by_bin(self, cells: np.ndarray) -> np.ndarray:
        column, rank = np.nonzero(
            np.arange(N_BIN_RANKS)
            < self.sizes[self.columns.start : self.columns.stop, None]
        )
        return _gather(
            cells,
            column * cells.shape[1]
            + rank
            + np.arange(0, cells.shape[1], N_BIN_RANKS)[:, None],
        )

    def _add_in_units(self) -> None:
        cells = self._by_bin(self.in_units)
        self.counts += cells & (2**COUNT_BITS - 1)
        self.sums += (cells >> COUNT_BITS) * self.unit
        self.in_units[:], self.load = 0, 0.0

    def _add_by_rank(self) -> None:
        cells, self.by_rank = self._by_bin(self.by_rank), None
        if np.iscomplexobj(cells):
            counts = cells.real.astype(np.intp)
            sums = cells.imag
        else:
            false_counts, sums = np.split(cells, 2)
            counts = false_counts + sums
        self.counts += counts
        self.sums += sums

    def _drawn_columns(self) -> list[tuple[int, int, int]]:
        bin_offsets = self.first.tolist()
        return [
            (column, bin_offsets[column], bin_offsets[column + 1])
            for column in self.columns
            if self.is_drawn[column]
        ]

    def _cells(self, start: int, stop: int) -> tuple[np.ndarray, ...]:
        if self.by_rank is not None:
            self._add_by_rank()
        if self.load:
            self._add_in_units()
        return tuple(
            np.concatenate(
                [cells[:, start:stop], node_totals[:, None].astype(cells.dtype)], axis=1
            ).ravel()
            for cells, node_totals in zip((self.counts, self.sums), self.whole)
        )


class SparseHistogramAccumulator(HistogramAccumulator):
    """Stores cells as complex numbers in bin-major order, so one addition updates both the count and the sum.

    Values are buffered in ``waiting`` with their cell indices until there are enough to justify allocating all cells.
    """

    def __init__(
        self, block: BinnedBlock, columns: range, n_nodes: int, column_mask: np.ndarray
    ):
        super().__init__(block, columns, n_nodes, column_mask)
        self.n_cells = self.first[columns.stop] * n_nodes
        self.cells: np.ndarray | None = None
        self.waiting = [(np.empty(0, np.intp), np.empty(0, np.complex128))]

    def _add_all(
        self, block: BinnedBlock, counts: np.ndarray, summands: np.ndarray
    ) -> None:
        bins, expand = self._entries(block, np.arange(len(summands)))
        self._add_waiting()
        self.cells.real += counts
        self.cells.imag += np.bincount(bins, expand(summands), self.n_cells)

    def _add_some(
        self,
        block: BinnedBlock,
        row_indices: np.ndarray,
        node_indices: np.ndarray,
        summands: np.ndarray,
    ) -> None:
        bins, expand = self._entries(block, row_indices)
        self.waiting.append(
            (
                bins * np.intp(self.n_nodes) + expand(node_indices),
                expand(1 + 1j * summands),
            )
        )
        if (
            self.cells is not None
            or CELLS_PER_SORTED_VALUE * sum(len(indices) for indices, _ in self.waiting)
            > self.n_cells
        ):
            self._add_waiting()

    def _add_waiting(self) -> None:
        if self.cells is None:
            self.cells = np.zeros(self.n_cells, np.complex128)
        while self.waiting:
            np.add.at(self.cells, *self.waiting.pop())

    def _entries(self, block: BinnedBlock, row_indices: np.ndarray) -> Entries:
        if block.by_row is not None and len(self.columns) == len(self.sizes):
            return block.by_row.entries(row_indices)
        return self._search(block.columns, row_indices)

    def _search(self, matrix: Columns, row_indices: np.ndarray) -> Entries:
        starts = matrix.starts[self.columns.start : self.columns.stop + 1]
        entry_rows = matrix.rows[starts[0] : starts[-1]]
        ranks = matrix.values[starts[0] : starts[-1]]
        starts = starts - starts[0]
        if len(row_indices) < matrix.n_rows:
            row_mask = np.zeros(matrix.n_rows, bool)
            row_mask[row_indices] = True
            entries = np.flatnonzero(row_mask.take(entry_rows))
            entry_rows = (np.cumsum(row_mask) - 1).take(entry_rows.take(entries))
            ranks = ranks.take(entries)
            starts = np.searchsorted(entries, starts)
        bins = (
            np.repeat(
                self.first[self.columns.start : self.columns.stop], np.diff(starts)
            )
            + ranks
        )
        return bins, partial(_gather, places=entry_rows)

    @cached_property
    def _occupied(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted indices of the non-empty cells, and their values. Access only after all rows are added."""
        if self.cells is not None:
            occupied = np.flatnonzero(self.cells.real > 0)
            return occupied, _gather(self.cells, occupied)
        indices, increments = map(np.concatenate, zip(*self.waiting))
        occupied, inverse = np.unique(indices, return_inverse=True)
        return occupied, np.bincount(inverse) + 1j * np.bincount(
            inverse, increments.imag
        )

    def _cells(self, start: int, stop: int) -> tuple[np.ndarray, ...]:
        (occupied, cells), width = self._occupied, stop - start + 1
        group = slice(
            *np.searchsorted(occupied, [start * self.n_nodes, stop * self.n_nodes])
        )
        bins, node_indices = np.divmod(occupied[group], self.n_nodes)
        explicit_cells = (
            cells.real[group],
            cells.imag[group],
            node_indices * width + bins - start,
        )
        return tuple(
            map(
                np.append,
                explicit_cells,
                (*self.whole, np.arange(self.n_nodes) * width + width - 1),
            )
        )


def _gather(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``values`` at the indices ``places``, which must be in bounds. NumPy is twice as fast in wrap mode."""
    return values.take(places, mode="wrap")
