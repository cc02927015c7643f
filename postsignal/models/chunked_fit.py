"""Fit a linear model on text when there are too many coefficients to pass through the driver on every iteration.

The solver's vectors are split into slices and the posts into partitions; both stay cached on their executors. Each
slice builds a routing table once, listing the entries each partition needs. On each iteration, it sends every
partition one packed array and receives one back. Chunks of posts share most of their terms, so a partition combines
several chunks and requests each term only once.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.mixins import NDArrayOperatorsMixin
from pyspark import RDD
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.models.blocks import BLOCK_STORAGE_LEVEL, choose_partition_count, stored
from postsignal.models.searches import Moments, RegressionProblem, Solver, create_solver
from postsignal.models.text_matrix import (
    TermPrefixes,
    TextBlock,
    sum_moments,
    sum_gram_products,
)
from postsignal.operators.batches import Batches, tune_worker
from postsignal.operators.chunks import CHUNK_COLUMN, map_chunks, estimate_chunk_count
from postsignal.operators.terms import TermTable
from postsignal.operators.tfidf import TfidfBundle
from postsignal.session import checkpoint_to_parquet

MOMENT_REDUCERS = {
    "max_abs": np.maximum,
    "sums": np.add,
    "squares": np.add,
    "label_products": np.add,
}

# Target number of values that one slice sends across all partitions per iteration.
SLICE_TRAFFIC = 1_000_000
STEPS_PER_CHECKPOINT = 8

# Use one partition per core, provided the partition size, measured in chunks, stays within these bounds.
MIN_PART_CHUNKS, MAX_PART_CHUNKS = 0.125, 16

# A slice's data, keyed by name.
Slice = dict[str, Any]


class ChunkTerms(NamedTuple):
    """The sorted ``features`` present in a set of posts, and the feature index of each one's prefix (-1 if none)."""

    features: np.ndarray
    stems: np.ndarray


class PartitionLayout(NamedTuple):
    """A partition's local-to-global ``features`` mapping, its term prefixes, and the order that sorts them by slice."""

    features: np.ndarray
    stems: TermPrefixes
    by_slice: np.ndarray


class LazySlicedVector(NDArrayOperatorsMixin):
    """A vector expression that is evaluated lazily on each slice."""

    def __init__(self, evaluate: Callable[[Slice], np.ndarray]):
        self.evaluate = evaluate

    @classmethod
    def named(cls, name: str) -> LazySlicedVector:
        return cls(lambda slice_data: slice_data[name])

    def __array_ufunc__(
        self, ufunc: np.ufunc, _: str, *operands: LazySlicedVector | float
    ) -> LazySlicedVector:
        return LazySlicedVector(
            lambda slice_data: ufunc(
                *(
                    x.evaluate(slice_data) if isinstance(x, LazySlicedVector) else x
                    for x in operands
                )
            )
        )


class DistributedVectorOps:
    """Vector operations on RDDs that have one partition per slice, with all elements keyed by slice ID.

    A union of two co-partitioned RDDs combines their matching partitions without a shuffle.
    Each partition of ``parts`` holds a layout followed by its blocks, which tasks read one at a time.
    """

    def __init__(
        self,
        parts: RDD[PartitionLayout | TextBlock],
        static_slices: RDD[tuple[int, Slice]],
    ):
        self.parts, self.fixed = parts, static_slices
        self.states: list[RDD[tuple[int, Slice]]] = []
        self.answers: RDD[tuple[int, Slice]] | None = None
        self.n_steps = 0

    @cached_property
    def n_blocks(self) -> list[int]:
        return self.parts.mapPartitions(
            lambda items: [sum(isinstance(item, TextBlock) for item in items)]
        ).collect()

    def map(
        self,
        func: Callable[[int, Slice], Iterable],
        *extra_rdds: RDD,
        in_place: bool = False,
    ) -> RDD:
        """Call ``func`` with each slice's ID and its data, merged with the matching data from ``extra_rdds``."""

        def process_slice(number: int, parts: Iterable[tuple[int, Slice]]) -> Iterable:
            tune_worker()
            return func(
                number,
                {name: value for _, part in parts for name, value in part.items()},
            )

        combined = self.fixed
        for rdd in (*self.states[-1:], *extra_rdds):
            combined = combined.union(rdd)
        return combined.mapPartitionsWithIndex(
            process_slice, preservesPartitioning=in_place
        )

    def totals(self, *vectors: LazySlicedVector) -> list[float]:
        sums = self.map(
            lambda _, slice_data: [
                [vector.evaluate(slice_data).sum() for vector in vectors]
            ]
        ).collect()
        while len(self.states) > 1:
            self.states.pop(0).unpersist()
        return np.sum(sums, axis=0).tolist()

    def multiply(self, solver: Solver) -> LazySlicedVector:
        """Return ``X.T @ X @ solver.probe()``. Also persist the solver's vectors so their expressions do not grow."""
        probe = solver.probe()
        state_vectors = {name: getattr(solver, name) for name in solver.changing}
        n_blocks = self.n_blocks
        if self.states and self.states[-1].isCheckpointed():
            self.answers.cleanShuffleDependencies()

        def scatter_probe(
            number: int, slice_data: Slice
        ) -> Iterator[tuple[int, tuple[int, np.ndarray]]]:
            values = probe.evaluate(slice_data)
            return (
                (part, (number, values.take(indices)))
                for part, indices in slice_data["routes"].items()
            )

        def align_with_blocks(
            part: int, messages: Iterable[tuple[int, tuple[int, np.ndarray]]]
        ) -> list:
            tune_worker()
            return [dict(message for _, message in messages), *[None] * n_blocks[part]]

        def gather_products(number: int, slice_data: Slice) -> list[tuple[int, Slice]]:
            product = np.zeros(len(slice_data["sums"]))
            for part, indices in slice_data["routes"].items():
                product[indices] += slice_data[f"from {part}"]
            return [
                (
                    number,
                    {"product": product}
                    | {
                        name: vector.evaluate(slice_data)
                        for name, vector in state_vectors.items()
                    },
                )
            ]

        # A zip runs on the executor that caches the partition. A union would only give host-level locality.
        probe_messages = (
            self.map(scatter_probe)
            .partitionBy(len(n_blocks))
            .mapPartitionsWithIndex(align_with_blocks)
        )
        products = self.parts.zip(
            _reserialize_unbatched(probe_messages)
        ).mapPartitionsWithIndex(_compute_partial_products)
        self.answers = products.partitionBy(self.fixed.getNumPartitions())
        state = self.map(gather_products, self.answers, in_place=True)
        self.n_steps += 1
        self.states.append(
            state.persist(BLOCK_STORAGE_LEVEL)
            if self.n_steps % STEPS_PER_CHECKPOINT
            else stored(state)
        )
        for name in state_vectors:
            setattr(solver, name, LazySlicedVector.named(name))
        return LazySlicedVector.named("product")

    def release(self) -> None:
        for rdd in (self.parts, self.fixed, *self.states):
            rdd.unpersist()


def fit_in_chunks(
    posts: DataFrame, bundle: TfidfBundle, problem: RegressionProblem
) -> tuple[DataFrame, float, int]:
    """Fit the model and return its coefficients, intercept and iteration count.

    The DataFrame has one row per ``term_index``, with its ``largest`` normalized count and its ``coefficient``.
    Term indices must be consecutive across the whole bundle.
    """
    spark = posts.sparkSession
    label = F.col(problem.label).cast("double")
    n_rows, label_sum, label_squares = posts.agg(
        F.count("*"), F.sum(label), F.sum(label * label)
    ).first()
    chunks = _partition_chunks(posts, bundle, problem.label)
    terms = chunks.mapPartitionsWithIndex(_merge_terms, preservesPartitioning=True)
    n_shuffled_values = terms.map(lambda item: len(item[1].features)).sum()
    n_features = sum(tfidf.size.rows for tfidf in bundle)
    n_slices = max(math.ceil(n_shuffled_values / SLICE_TRAFFIC), 2)

    parts = stored(
        _reserialize_unbatched(
            terms.union(chunks)
            .values()
            .mapPartitions(partial(_reindex_terms, n_slices))
        )
    )
    requests = parts.mapPartitionsWithIndex(
        partial(_build_slice_requests, n_slices)
    ).partitionBy(n_slices)
    static_slices = requests.mapPartitionsWithIndex(
        partial(_merge_moments, n_features, n_slices), preservesPartitioning=True
    )
    vector_ops = DistributedVectorOps(parts, stored(static_slices))
    try:
        max_abs, sums, squares, label_products = map(
            LazySlicedVector.named, MOMENT_REDUCERS
        )
        moments = Moments(
            n_rows,
            max_abs,
            sums,
            squares,
            [label_sum],
            [label_squares],
            [label_products],
        )
        solver = create_solver(moments, 0, problem.settings, vector_ops)
        while not solver.is_done():
            solver.step(vector_ops.multiply(solver))
        coefficients, intercept, n_steps = solver.solution()

        def slice_to_row(number: int, slice_data: Slice) -> list[list[list]]:
            columns = (
                np.arange(number, n_features, n_slices),
                slice_data["max_abs"],
                coefficients.evaluate(slice_data),
            )
            return [[column.tolist() for column in columns]]

        slices_df = spark.createDataFrame(
            vector_ops.map(slice_to_row),
            "index array<bigint>, max array<double>, value array<double>",
        )
        fitted_df = slices_df.select(F.inline(F.arrays_zip(*slices_df.columns))).toDF(
            "term_index", "largest", "coefficient"
        )
        return checkpoint_to_parquet(fitted_df, "coefficients"), intercept, n_steps
    finally:
        vector_ops.release()


def _reserialize_unbatched(rdd: RDD) -> RDD:
    """Pickle each element individually so that ``zip`` does not have to deserialize and rebatch the RDD."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))


def _partition_chunks(
    posts: DataFrame, bundle: TfidfBundle, label: str
) -> RDD[tuple[int, ChunkTerms | TextBlock]]:
    """Partition the chunks' terms and blocks, in no guaranteed order. The blocks use global feature indices."""
    kinds = bundle.kinds
    estimated_chunks = estimate_chunk_count(posts)
    n_parts = choose_partition_count(
        posts.sparkSession, estimated_chunks, MIN_PART_CHUNKS, MAX_PART_CHUNKS
    )

    def serialize_chunk(batches: Batches, tables: list[TermTable]) -> Batches:
        prefixes = TermPrefixes.find(kinds, tables)
        features = np.concatenate([terms.table["term_index"] for terms in tables])
        pending_terms = [
            ChunkTerms(
                features, np.where(prefixes.of_term < 0, -1, features[prefixes.of_term])
            )
        ]
        features = features.astype(np.min_scalar_type(features.max(initial=0)))
        for batch in batches:
            block = TextBlock.of(batch, [label], kinds, tables, prefixes)
            for content in (
                *pending_terms,
                block._replace(terms=features.take(block.terms)),
            ):
                yield pa.record_batch(
                    {
                        CHUNK_COLUMN: batch[CHUNK_COLUMN][:1],
                        "content": [pickle.dumps(content)],
                    }
                )
            pending_terms = []

    n_chunks = n_parts * (int(estimated_chunks / n_parts) + 1)
    serialized_df = map_chunks(
        posts,
        [label],
        bundle.tables(),
        serialize_chunk,
        f"{CHUNK_COLUMN} bigint, content binary",
        n_chunks,
    )
    return serialized_df.rdd.map(
        lambda row: (row[CHUNK_COLUMN] % n_parts, pickle.loads(row.content))
    ).partitionBy(n_parts)


def _merge_terms(
    part: int, items: Iterable[tuple[int, ChunkTerms | TextBlock]]
) -> list[tuple[int, ChunkTerms]]:
    merged = np.empty((2, 0), np.int64)
    for _, item in items:
        if isinstance(item, ChunkTerms):
            merged = np.hstack([merged, item])
            merged = merged[:, np.unique(merged[0], return_index=True)[1]]
    return [(part, ChunkTerms(*np.ascontiguousarray(merged)))]


def _reindex_terms(
    n_slices: int, items: Iterator[ChunkTerms | TextBlock]
) -> Iterator[PartitionLayout | TextBlock]:
    """Yield a partition's layout, then its blocks with local indices. ``items`` must start with the merged terms."""
    features, prefixes = next(items)
    local_prefixes = TermPrefixes(
        np.where(prefixes < 0, -1, np.searchsorted(features, prefixes))
    )
    yield PartitionLayout(
        features,
        local_prefixes,
        np.argsort(features % n_slices, kind="stable").astype(np.int32),
    )
    for item in items:
        if isinstance(item, TextBlock):
            yield item._replace(
                terms=np.searchsorted(features, item.terms).astype(np.int32)
            )


def _build_slice_requests(
    n_slices: int, part: int, items: Iterator[PartitionLayout | TextBlock]
) -> Iterator[tuple[int, tuple]]:
    """Yield the indices a partition needs from each slice, along with its partial moments for those features."""
    features, prefixes, by_slice = next(items)
    moments = sum_moments(items, prefixes, n_labels=1)
    slice_ids, starts = np.unique(features[by_slice] % n_slices, return_index=True)
    for slice_id, terms in zip(slice_ids.tolist(), np.split(by_slice, starts[1:])):
        slice_moments = {
            name: getattr(moments, name).ravel()[terms] for name in MOMENT_REDUCERS
        }
        yield slice_id, (
            part,
            (features[terms] // n_slices).astype(np.int32),
            slice_moments,
        )


def _merge_moments(
    n_features: int, n_slices: int, number: int, requests: Iterable
) -> list[tuple[int, Slice]]:
    merged = {
        name: np.zeros(len(range(number, n_features, n_slices)))
        for name in MOMENT_REDUCERS
    }
    routes = {}
    for part, indices, moments in sorted(
        (request for _, request in requests), key=lambda request: request[0]
    ):
        routes[part] = indices
        for name, reducer in MOMENT_REDUCERS.items():
            reducer.at(merged[name], indices, moments[name])
    return [(number, {"routes": routes, **merged})]


def _compute_partial_products(
    part: int, pairs: Iterator[tuple[Any, dict[int, np.ndarray] | None]]
) -> Iterator[tuple[int, Slice]]:
    """Compute a partition's partial Gram product and split it among the slices that sent the input values."""
    tune_worker()
    (_, prefixes, by_slice), slice_values = next(pairs)
    slice_ids = sorted(slice_values)
    vector = np.empty(len(by_slice))
    vector[by_slice] = np.concatenate(
        [np.empty(0), *(slice_values[slice_id] for slice_id in slice_ids)]
    )
    (product,) = sum_gram_products(
        (block for block, _ in pairs), prefixes.to_stored(vector)[None]
    )
    segments = np.split(
        prefixes.from_stored(product)[by_slice],
        np.cumsum([len(slice_values[slice_id]) for slice_id in slice_ids]),
    )
    return (
        (slice_id, {f"from {part}": segment})
        for slice_id, segment in zip(slice_ids, segments)
    )
