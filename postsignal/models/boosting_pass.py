"""One boosting pass over all training rows: partial aggregation in each task, and merging of the results.

Rows are split into partitions and columns into groups. One task builds a row partition's histograms, and another
merges a column group's histograms and searches them; only the best splits return to the driver. Of two sibling nodes,
only the smaller is aggregated. The other's histogram is derived by subtraction from the parent's, which is still
available in the shuffle files of earlier passes.

Small histograms (their size depends on the bin count, not the row count) are collected to the driver instead. A pass
is then a single stage, and a parent's histogram is merged once and retained until its tree is finished.

Small datasets use a single row partition. Each task then aggregates and searches one column group without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from postsignal.models.histograms import (
    BinnedBlock,
    Histogram,
    PackedHistogram,
    HistogramAccumulator,
)
from postsignal.models.losses import Loss, ResidualHistogram
from postsignal.models.mapped import InlineValue, MemoryMappedValue
from postsignal.models.trees import BestSplit, Tree
from postsignal.operators.batches import tune_worker
from postsignal.settings import TreeSettings

# Maximum number of upstream tasks whose partial aggregates one task merges.
FAN_IN = 32

# Maximum number of earlier passes whose aggregates one pass reads.
MAX_EARLIER_PASSES = 16


class Block(NamedTuple):
    """A block of binned training rows and their residual matrix, which has one row per model."""

    rows: MemoryMappedValue[BinnedBlock] | InlineValue[BinnedBlock]
    residuals: np.ndarray

    def of_model(self, model: int) -> Block:
        return self._replace(residuals=self.residuals[[model]])


class PassRequest(NamedTuple):
    """A model's request for the best splits of a tree's ``nodes``, or for its leaf quantiles if ``nodes`` is empty.

    ``finished`` trees have not yet been applied to the blocks' residuals. Gradients are quantized to multiples of
    ``unit``, the smallest step that keeps their sums exact and therefore independent of row order.
    """

    loss: Loss
    unit: float
    finished: list[Tree]
    tree_number: int
    tree: Tree
    nodes: list[int]


PartialAggregate = PackedHistogram | ResidualHistogram
PassResult = list[BestSplit] | np.ndarray


class AggregateKey(NamedTuple):
    """Identifies an aggregate by model, tree, node paths and column group. Empty ``paths`` means the tree's leaves."""

    model: int
    tree_number: int
    paths: tuple[str, ...]
    group: int


MergedAggregates = dict[AggregateKey, Histogram | ResidualHistogram]


class PartitionGrid(NamedTuple):
    """The number of row partitions and column groups, and whether aggregates are collected to the driver."""

    n_parts: int
    n_groups: int
    collects: bool = False


class PreviousAggregates(NamedTuple):
    """Shuffled or collected ``sums`` from previous passes, and the (model, tree, path) of the ``nodes`` they cover."""

    sums: (
        RDD[tuple[int, tuple[AggregateKey, PartialAggregate]]] | MergedAggregates | None
    ) = None
    nodes: frozenset[tuple[int, int, str]] = frozenset()
    n_passes: int = 0


class TrainingPass:
    """A boosting pass run as one Spark job. Afterwards, ``earlier`` holds the aggregates the next pass can reuse."""

    def __init__(
        self,
        settings: TreeSettings,
        grid: PartitionGrid,
        work: dict[int, PassRequest],
        previous: PreviousAggregates,
    ):
        n_parts, n_groups, self.collects = grid
        # Models may start trees in different passes. Resetting with the last model keeps stale aggregates bounded.
        should_reset = work[max(work)].nodes == [0] or (
            previous.n_passes > MAX_EARLIER_PASSES and not self.collects
        )
        self.work = work
        self.earlier = PreviousAggregates() if should_reset else previous
        self.tasks = PassTasks(
            settings,
            n_parts,
            n_groups,
            work,
            {model: self._nodes_to_sum(model) for model in work},
        )

    def run(self, blocks: RDD[Block]) -> dict[int, list[PassResult]]:
        """Run the pass and return each model's results, ordered by column group."""
        sums = blocks.mapPartitionsWithIndex(self.tasks.sum_partition)
        previous_sums = self.earlier.sums
        if self.collects:
            self._remember((previous_sums or {}) | self.tasks.merge(sums.collect()))
            results = self.tasks.search(self.earlier.sums)
        else:
            if self.tasks.n_parts > 1:
                shuffled = self._by_group(sums)
                self._remember(
                    shuffled if previous_sums is None else previous_sums.union(shuffled)
                )
                sums = self.earlier.sums.values()
            results = sums.mapPartitions(self.tasks.conclude).collect()
        results = sorted(results, key=lambda item: item[:2])
        return {
            model: [
                result for result_model, _, result in results if result_model == model
            ]
            for model in self.work
        }

    def _nodes_to_sum(self, model: int) -> list[int]:
        request, nodes = self.work[model], set()
        paths = request.tree.paths()
        for node in request.nodes:
            if (
                node
                and (model, request.tree_number, paths[node][:-1]) in self.earlier.nodes
            ):
                left = node - 1 + node % 2
                node = min(left, left + 1, key=request.tree.n_rows.item)
            nodes.add(node)
        return sorted(nodes)

    def _by_group(
        self, sums: RDD[tuple[AggregateKey, PartialAggregate]]
    ) -> RDD[tuple[int, tuple[AggregateKey, PartialAggregate]]]:
        n_senders = self.tasks.n_parts
        sums = sums.mapPartitionsWithIndex(_key_by_sender)
        while n_senders > FAN_IN:
            n_senders = math.ceil(n_senders / FAN_IN)
            sums = sums.map(_key_by_next_level).reduceByKey(
                add, self.tasks.n_groups * n_senders
            )
        return sums.map(_key_by_group).partitionBy(self.tasks.n_groups)

    def _remember(
        self,
        sums: RDD[tuple[int, tuple[AggregateKey, PartialAggregate]]] | MergedAggregates,
    ) -> None:
        _, nodes, n_passes = self.earlier
        for model, request in self.work.items():
            paths = request.tree.paths()
            nodes |= {
                (model, request.tree_number, paths[node]) for node in request.nodes
            }
        self.earlier = PreviousAggregates(sums, nodes, n_passes + 1)


@dataclass(frozen=True)
class PassTasks:
    """The executor-side logic of a pass. ``summed`` maps each model to the nodes whose rows are aggregated."""

    settings: TreeSettings
    n_parts: int
    n_groups: int
    work: dict[int, PassRequest]
    summed: dict[int, list[int]]

    def catch_up(self, blocks: Iterable[Block]) -> Iterator[Block]:
        """Return the blocks with the finished trees' predictions subtracted from their residuals."""
        tune_worker()
        return (
            Block(rows, self._residuals(rows.open(), residuals))
            for rows, residuals in blocks
        )

    def sum_partition(
        self, partition_id: int, blocks: Iterable[Block]
    ) -> Iterator[tuple[AggregateKey, PartialAggregate]]:
        """Yield a row partition's partial aggregates. If there is only one, it is replicated per column group."""
        tune_worker()
        groups = (
            range(self.n_groups)
            if self.n_parts > 1
            else range(partition_id, partition_id + 1)
        )
        accumulators: dict[int, HistogramAccumulator] = {}
        residual_histograms: dict[int, ResidualHistogram] = {}
        for block in blocks:
            rows = block.rows.open()
            residuals = self._residuals(rows, block.residuals)
            bounds = np.searchsorted(
                rows.first,
                np.arange(self.n_groups + 1) * rows.first[-1] // self.n_groups,
            )
            for model, request in self.work.items():
                if request.nodes:
                    if model not in accumulators:
                        columns = range(bounds[groups.start], bounds[groups.stop])
                        feature_mask = self._drawn(len(rows.first) - 1, request)
                        accumulators[model] = HistogramAccumulator.of(
                            rows,
                            columns,
                            len(self.summed[model]),
                            feature_mask,
                            request.unit,
                        )
                    self._add_rows(accumulators[model], rows, residuals[model], model)
                elif model % self.n_groups in groups:
                    block_histogram = ResidualHistogram.of(
                        request.tree.leaves(rows.columns), residuals[model]
                    )
                    residual_histograms[model] = block_histogram.added_to(
                        residual_histograms.get(model)
                    )
        for model, histogram in residual_histograms.items():
            yield AggregateKey(
                model, self.work[model].tree_number, (), model % self.n_groups
            ), histogram
        for model, accumulator in accumulators.items():
            paths = self.work[model].tree.paths()
            key_prefix = (
                model,
                self.work[model].tree_number,
                tuple(paths[node] for node in self.summed[model]),
            )
            for group in groups:
                yield AggregateKey(*key_prefix, group), accumulator.packed(
                    range(bounds[group], bounds[group + 1])
                )

    def conclude(
        self, items: Iterable[tuple[AggregateKey, PartialAggregate]]
    ) -> Iterator[tuple[int, int, PassResult]]:
        """Merge all partial aggregates of one column group and return (model, group, result) tuples."""
        tune_worker()
        return self.search(self.merge(items))

    def merge(
        self, items: Iterable[tuple[AggregateKey, PartialAggregate]]
    ) -> MergedAggregates:
        merged: MergedAggregates = {}
        for key, aggregate in items:
            if self._is_needed(key):
                merged[key] = aggregate.added_to(merged.get(key))
        return merged

    def search(self, merged: MergedAggregates) -> Iterator[tuple[int, int, PassResult]]:
        by_model: dict[int, MergedAggregates] = {}
        for key in filter(self._is_needed, merged):
            by_model.setdefault(key.model, {})[key] = merged[key]
        for model, histograms in by_model.items():
            request = self.work[model]
            key = next(iter(histograms))
            if request.nodes:
                yield model, key.group, histograms[key]._replace(
                    sums=_gradient_histograms(request, histograms)
                ).best_splits(self.settings)
            else:
                yield model, key.group, histograms[key].quantiles(
                    request.loss.level, len(request.tree.values)
                )

    def _is_needed(self, key: AggregateKey) -> bool:
        request = self.work.get(key.model)
        return (
            request is not None
            and key.tree_number == request.tree_number
            and bool(key.paths) == bool(request.nodes)
        )

    def _residuals(self, rows: BinnedBlock, cached_residuals: np.ndarray) -> np.ndarray:
        residuals = (
            cached_residuals.copy()
            if any(request.finished for request in self.work.values())
            else cached_residuals
        )
        for model, request in self.work.items():
            for tree in request.finished:
                residuals[model] -= tree.outputs(rows.columns)
        return residuals

    def _add_rows(
        self,
        accumulator: HistogramAccumulator,
        rows: BinnedBlock,
        residuals: np.ndarray,
        model: int,
    ) -> None:
        request = self.work[model]
        row_indices, slots = request.tree.members(rows.columns, self.summed[model])
        accumulator.add(
            rows,
            row_indices,
            slots,
            request.loss.summand(residuals.take(row_indices), request.unit),
        )

    def _drawn(self, n_columns: int, work: PassRequest) -> np.ndarray:
        permutation = np.random.default_rng(
            [abs(self.settings.seed), work.tree_number]
        ).permutation(n_columns)
        return permutation < max(1, round(self.settings.feature_share * n_columns))


def _gradient_histograms(
    work: PassRequest, histograms: dict[AggregateKey, Histogram]
) -> np.ndarray:
    """Return per-bin row counts and gradient sums for the requested nodes. Sums are exact, so subtraction is too."""
    sums_by_path = {
        path: histogram.sums[:, slot]
        for key, histogram in histograms.items()
        for slot, path in enumerate(key.paths)
    }

    def get_node_sums(path: str) -> np.ndarray:
        if path not in sums_by_path:
            sums_by_path[path] = (
                get_node_sums(path[:-1])
                - sums_by_path[path[:-1] + ("R" if path[-1] == "L" else "L")]
            )
        return sums_by_path[path]

    paths = work.tree.paths()
    sums = np.stack([get_node_sums(paths[node]) for node in work.nodes], axis=1)
    sums[1] = work.loss.total_pull(*sums, work.unit)
    return sums


def _key_by_sender(
    sender_id: int, items: Iterable[tuple[AggregateKey, PartialAggregate]]
) -> Iterator[tuple[tuple[AggregateKey, int], PartialAggregate]]:
    return (((key, sender_id), aggregate) for key, aggregate in items)


def _key_by_next_level(
    item: tuple[tuple[AggregateKey, int], PartialAggregate],
) -> tuple[tuple[AggregateKey, int], PartialAggregate]:
    (key, sender_id), aggregate = item
    return (key, sender_id // FAN_IN), aggregate


def _key_by_group(
    item: tuple[tuple[AggregateKey, int], PartialAggregate],
) -> tuple[int, tuple[AggregateKey, PartialAggregate]]:
    (key, _), aggregate = item
    return key.group, (key, aggregate)
