"""Fit linear models on text when the coefficient vectors are small enough to broadcast."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import add
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from postsignal.models.blocks import BLOCK_STORAGE_LEVEL, build_block_rdd
from postsignal.models.linear import LinearModel
from postsignal.models.searches import NumpyVectorOps, RegressionProblem, create_solver
from postsignal.models.text_matrix import (
    TermPrefixes,
    TextBlock,
    sum_moments,
    sum_gram_products,
)
from postsignal.operators.batches import MAX_TEXT_BATCH_BYTES, tune_worker
from postsignal.operators.tfidf import TfidfBundle

Total = TypeVar("Total")

# Partial sums are merged with a tree reduction so that no process receives more than this many bytes of them.
MERGE_BYTES = 32 << 20


def fit_by_broadcast(
    posts: DataFrame, bundle: TfidfBundle, problems: Sequence[RegressionProblem]
) -> tuple[np.ndarray, list[LinearModel]]:
    """Return each term's maximum normalized count and a fitted model for each problem.

    Each iteration is one pass over the cached posts, shared by all problems. The posts are never shuffled.
    """
    kinds = bundle.kinds
    broadcast_tables = [tfidf.on_executors for tfidf in bundle]
    labels = [problem.label for problem in problems]
    prefixes = TermPrefixes.find(kinds, [table.value for table in broadcast_tables])
    broadcast_prefixes = posts.sparkSession.sparkContext.broadcast(prefixes)

    def to_block(batch: pa.RecordBatch) -> TextBlock:
        return TextBlock.of(
            batch,
            labels,
            kinds,
            [table.value for table in broadcast_tables],
            broadcast_prefixes.value,
        )

    source_df = posts.select(*set(labels), *(kind.source() for kind in kinds))
    blocks = build_block_rdd(source_df, to_block, MAX_TEXT_BATCH_BYTES).persist(
        BLOCK_STORAGE_LEVEL
    )
    try:
        n_sums = len(prefixes.of_term) * (len(labels) + 3)
        moments = _tree_sum(
            blocks,
            lambda partition: sum_moments(
                partition, broadcast_prefixes.value, len(labels)
            ),
            n_sums,
        )
        solvers = [
            create_solver(moments, i, problem.settings, NumpyVectorOps())
            for i, problem in enumerate(problems)
        ]
        while active_solvers := [solver for solver in solvers if not solver.is_done()]:
            products = _aggregate_products(
                blocks,
                np.array(
                    [prefixes.to_stored(solver.probe()) for solver in active_solvers]
                ),
            )
            for solver, product in zip(active_solvers, products):
                solver.step(prefixes.from_stored(product))
    finally:
        blocks.unpersist()
    return moments.max_abs, [LinearModel(*solver.solution()) for solver in solvers]


def _aggregate_products(blocks: RDD[TextBlock], vectors: np.ndarray) -> np.ndarray:
    broadcast_vectors = blocks.context.broadcast(vectors)
    try:
        return _tree_sum(
            blocks,
            lambda partition: sum_gram_products(partition, broadcast_vectors.value),
            vectors.size,
        )
    finally:
        broadcast_vectors.destroy()


def _tree_sum(
    blocks: RDD[TextBlock],
    aggregate: Callable[[Iterable[TextBlock]], Total],
    n_values: int,
) -> Total:
    def aggregate_partition(partition: Iterable[TextBlock]) -> Iterator[Total]:
        tune_worker()
        yield aggregate(partition)

    fan_in = max(MERGE_BYTES // (8 * max(n_values, 1)), 2)
    depth = math.ceil(math.log(blocks.getNumPartitions() + 1, fan_in))
    return (
        blocks.mapPartitions(aggregate_partition).treeReduce(add, depth)
        if depth
        else aggregate([])
    )
