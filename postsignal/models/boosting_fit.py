"""Train gradient-boosted trees from histograms aggregated with Spark.

This is the standard algorithm: every split is computed on all training rows, using the residuals of all earlier trees.
The model is independent of row order and task count. Each pass finds the best split for every open leaf of a tree,
so a tree needs one pass per level, and a quantile tree needs one more to compute its leaf values.
On small datasets, models share each pass. On larger ones they train concurrently, so none blocks another.

Spark ML's ``GBTRegressor`` has no quantile loss, leaf limit or leaf penalty, and it densifies sparse rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.models.binning import Bins, has_dense_features
from postsignal.models.blocks import (
    BLOCK_STORAGE_LEVEL,
    build_block_rdd,
    choose_partition_count,
    stored,
)
from postsignal.models.boosting_pass import (
    FAN_IN,
    Block,
    PreviousAggregates,
    PassResult,
    PartitionGrid,
    TrainingPass,
    PassRequest,
)
from postsignal.models.histograms import BinnedBlock
from postsignal.models.losses import Loss, Pinball
from postsignal.models.mapped import InlineValue, MemoryMappedValue, mapping_folder
from postsignal.models.trees import BestSplit, Tree, grow_tree
from postsignal.operators.ranking import kth_smallest
from postsignal.operators.sizing import MAX_TASK_ROWS
from postsignal.session import run_concurrently
from postsignal.settings import TreeSettings

BLOCK_BYTES = 32 << 20

# Up to MAX_UNSHUFFLED_ROWS, a shuffle on every pass is not worthwhile. Larger inputs use two partitions, or partitions
# of at least MIN_PART_ROWS: below that, task startup and shuffling partial aggregates cost more than the aggregation.
MAX_UNSHUFFLED_ROWS = 100_000
MIN_PART_ROWS = 80_000

# Minimum number of values and bins per task when distributing columns across cores.
MIN_TASK_WORK = 400_000
NODES_PER_PASS = 16

# Collect histograms to the driver if a pass is within these per-partition and total cell limits (up to 12 bytes each).
MAX_COLLECTED_PART_CELLS = 500_000
MAX_COLLECTED_CELLS = 5_000_000

# Refresh the persisted residuals after a tree if another tree taking as long would leave them more than this many
# passes old. Between refreshes, tasks apply the newer trees on the fly.
PASSES_PER_REFRESH = 10
REFRESHES_PER_CHECKPOINT = 10


@dataclass
class _FitState:
    """Training state for one model. Splits use column and bin indices until ``fit_trees`` returns the trees."""

    loss: Loss
    n_trees: int
    settings: TreeSettings
    start: float
    unit: float
    trees: list[Tree] = field(default_factory=list)
    n_stored: int = 0
    known: dict[str, BestSplit] = field(default_factory=dict)

    def work(self) -> PassRequest:
        unapplied_trees = self.trees[self.n_stored :]
        return PassRequest(
            self.loss,
            self.unit,
            unapplied_trees,
            len(self.trees),
            *grow_tree(self.known, self.settings),
        )

    def advance(self, work: PassRequest, results: list[PassResult]) -> None:
        if work.nodes:
            paths = work.tree.paths()
            for node, candidates in zip(work.nodes, zip(*results)):
                self.known[paths[node]] = max(candidates, key=lambda split: split.gain)
            tree, pending_nodes = grow_tree(self.known, self.settings)
            if pending_nodes or isinstance(self.loss, Pinball):
                return
        else:
            tree = work.tree._replace(values=self.settings.learning_rate * results[0])
        self.trees.append(tree)
        self.known = {}


def fit_trees(
    df: DataFrame, model_specs: Iterable[tuple[Loss, int]], settings: TreeSettings
) -> list[tuple[float, list[Tree]]]:
    """Fit one model per ``(loss, n_trees)`` pair and return each model's initial prediction and trees."""
    value_count = F.sum(
        F.size("features" if has_dense_features(df) else "features.values")
    )
    n_rows, n_values, mean, stddev = df.agg(
        F.count("*"), value_count, F.avg("label"), F.stddev_pop("label")
    ).first()
    if n_rows == 0:
        raise ValueError("There are no training rows.")

    def init_state(loss: Loss, n_trees: int) -> _FitState:
        initial_prediction, gradient_scale = (
            (_label_quantile(df, loss.level), 1.0)
            if isinstance(loss, Pinball)
            else (mean, stddev)
        )
        # No tree increases the squared error, so the absolute gradients sum to at most n times their initial RMS.
        return _FitState(
            loss,
            n_trees,
            settings,
            initial_prediction,
            4 * math.ulp(n_rows * (gradient_scale or 1.0)),
        )

    states = [init_state(*spec) for spec in model_specs]
    bins = Bins.fit(df, settings.max_bins, settings.min_leaf_rows)
    spark = df.sparkSession
    with mapping_folder(spark) as folder:
        # Without memory-mapped files, separately trained models would each cache and read a copy of the features.
        train_separately = (
            folder is not None and len(states) > 1 and n_rows > MAX_UNSHUFFLED_ROWS
        )
        grid = _plan_grid(
            spark,
            1 if train_separately else len(states),
            n_rows,
            n_values,
            len(bins.upper),
            settings.max_leaves,
        )
        blocks = _build_training_blocks(
            df,
            bins,
            [state.start for state in states],
            grid.n_parts,
            grid.n_groups,
            folder,
        )
        if train_separately:
            pairs = zip(states, _split_blocks_by_model(blocks, len(states)))
            run_concurrently(
                spark,
                *(
                    partial(_grow_trees, [state], model_blocks, settings, grid)
                    for state, model_blocks in pairs
                ),
            )
        else:
            _grow_trees(states, blocks, settings, grid)
    return [
        (state.start, [_map_splits_to_features(tree, bins) for tree in state.trees])
        for state in states
    ]


def _split_blocks_by_model(blocks: RDD[Block], n_models: int) -> list[RDD[Block]]:
    """Return one block RDD per model.

    The RDDs read from a checkpoint, because cache locality would schedule them all on the same executors.
    """
    stored(blocks).count()
    blocks.unpersist(blocking=True)
    return [
        blocks.map(partial(Block.of_model, model=model)) for model in range(n_models)
    ]


def _grow_trees(
    states: list[_FitState],
    blocks: RDD[Block],
    settings: TreeSettings,
    grid: PartitionGrid,
) -> None:
    cached_rdds = [stored(blocks)]
    previous_aggregates = PreviousAggregates()
    refresh_counter = count(1)
    last_refresh = 0
    last_tree_end = 0
    try:
        for pass_number in count(1):
            active_states = {
                model: state
                for model, state in enumerate(states)
                if len(state.trees) < state.n_trees
            }
            if not active_states:
                return
            training_pass = TrainingPass(
                settings,
                grid,
                {model: state.work() for model, state in active_states.items()},
                previous_aggregates,
            )
            results, previous_aggregates = (
                training_pass.run(cached_rdds[-1]),
                training_pass.earlier,
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            for model, state in active_states.items():
                state.advance(training_pass.work[model], results[model])
            if all(state.known for state in active_states.values()):
                continue
            next_tree_end, last_tree_end = 2 * pass_number - last_tree_end, pass_number
            if next_tree_end - last_refresh > PASSES_PER_REFRESH:
                tasks = replace(
                    training_pass.tasks,
                    work={
                        model: state.work() for model, state in active_states.items()
                    },
                )
                refreshed_rdd = cached_rdds[-1].mapPartitions(tasks.catch_up)
                should_checkpoint, last_refresh = (
                    next(refresh_counter) % REFRESHES_PER_CHECKPOINT == 0,
                    pass_number,
                )
                cached_rdds.append(
                    stored(refreshed_rdd)
                    if should_checkpoint
                    else refreshed_rdd.persist(BLOCK_STORAGE_LEVEL)
                )
                for state in active_states.values():
                    state.n_stored = len(state.trees)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _plan_grid(
    spark: SparkSession,
    n_models: int,
    n_rows: int,
    n_values: int,
    n_bins: int,
    n_leaves: int = TreeSettings.max_leaves,
) -> PartitionGrid:
    min_partition_rows = (
        min(MIN_PART_ROWS, n_rows / 2) if n_rows > MAX_UNSHUFFLED_ROWS else n_rows
    )
    n_partitions = choose_partition_count(
        spark, n_rows, min_partition_rows, MAX_TASK_ROWS.of(spark)
    )
    n_cells = n_models * (n_leaves // 2) * n_bins
    if 1 < n_partitions <= FAN_IN and n_cells <= min(
        MAX_COLLECTED_PART_CELLS, MAX_COLLECTED_CELLS / n_partitions
    ):
        return PartitionGrid(n_partitions, 1, collects=True)
    work = n_models * (
        n_partitions * NODES_PER_PASS * n_bins + (n_values if n_partitions == 1 else 0)
    )
    return PartitionGrid(
        n_partitions,
        max(min(spark.sparkContext.defaultParallelism, work // MIN_TASK_WORK), 1),
    )


def _label_quantile(df: DataFrame, quantile: float) -> float:
    return float(
        kth_smallest(df, [], F.col("label"), lambda n: F.ceil(quantile * n), "label")
        .first()
        .label
    )


def _map_splits_to_features(tree: Tree, bins: Bins) -> Tree:
    splits = [
        split._replace(
            feature=int(bins.features[split.feature]),
            threshold=float(bins.upper[bins.first[split.feature] + split.threshold]),
        )
        for split in tree.splits
    ]
    return tree._replace(splits=splits)


def _build_training_blocks(
    df: DataFrame,
    bins: Bins,
    starts: list[float],
    n_partitions: int,
    n_groups: int,
    folder: str | None,
) -> RDD[Block]:
    """Build binned blocks in ``n_partitions`` partitions. A single partition is replicated for each column group."""
    sc = df.sparkSession.sparkContext
    broadcast_bins = sc.broadcast(bins)
    # The row index helps tasks that aggregate all columns, but is too large to copy on every pass.
    index_rows = folder is not None and n_partitions > 1

    def to_block(batch: pa.RecordBatch) -> Block:
        residuals = batch["label"].to_numpy() - np.array(starts)[:, None]
        binned = BinnedBlock.of(
            broadcast_bins.value.apply(batch["features"]),
            broadcast_bins.value.first,
            index_rows,
        )
        return Block(
            MemoryMappedValue.write(binned, folder) if folder else InlineValue(binned),
            residuals,
        )

    partitioned_df = df.repartition(n_partitions, "id").select(
        F.col("label").cast("double"), "features"
    )
    blocks = build_block_rdd(partitioned_df, to_block, BLOCK_BYTES)
    return blocks if n_partitions > 1 else sc.union([blocks] * n_groups)
