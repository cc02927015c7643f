"""Store training rows as NumPy blocks on the executors, for iterative algorithms that make dozens of passes.

Blocks are held in an RDD, as in Spark ML. A DataFrame would repeat query planning and Arrow conversion
on every pass, which takes longer than the computation itself.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from postsignal.operators.batches import Batches, split_batches, map_batches

Block = TypeVar("Block")

# Blocks are already pickled. This storage level prevents Spark from serialising and compressing them again.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


def build_block_rdd(
    df: DataFrame, to_block: Callable[[pa.RecordBatch], Block], batch_bytes: int
) -> RDD[Block]:
    """Build an RDD with one block per ``batch_bytes`` of rows. Spark recomputes blocks after executor loss."""

    def serialise_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(
            split_batches(batches, batch_bytes), batch_bytes
        ):
            yield pa.record_batch(
                {"block": [pickle.dumps(to_block(batch), pickle.HIGHEST_PROTOCOL)]}
            )

    return map_batches(df, serialise_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def stored(blocks: RDD[Block]) -> RDD[Block]:
    """Persist blocks for speed and checkpoint them to avoid recomputation on executor loss. Unpersist after use."""
    blocks.persist(BLOCK_STORAGE_LEVEL).checkpoint()
    return blocks


def choose_partition_count(
    spark: SparkSession, total_size: float, min_size: float, max_size: float
) -> int:
    """Choose a partition count, using one per core if each partition then holds from ``min_size`` to ``max_size``.

    Every partition sends its own partial aggregates on each pass, so more partitions than cores only add traffic.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_required = math.ceil(total_size / max_size)
    return (
        math.ceil(n_required / n_cores) * n_cores
        if n_required > n_cores
        else max(min(n_cores, int(total_size / min_size)), n_required, 1)
    )


def _coalesce_batches(batches: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if (
            buffer
            and sum(buffered.nbytes for buffered in buffer) + batch.nbytes > max_bytes
        ):
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)
