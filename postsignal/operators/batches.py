"""Helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

import gc
import socket
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import cache
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postsignal.session import ship_package

# N-gram extraction expands text roughly a hundredfold, so text is processed in batches of about this size.
MAX_TEXT_BATCH_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]


def tune_worker() -> None:
    """Reduce per-task Python overhead for jobs that run thousands of short tasks.

    Nagle's algorithm buffers the last bytes of a task's input and output until earlier bytes are acknowledged,
    and delayed ACKs add 40 ms to that wait. Linux lets a process disable the delay until its next send.
    """
    for connection in _prepare_process():
        with suppress(OSError):
            connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 1)
            connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK, 1)


@cache
def _prepare_process() -> WeakSet[socket.socket]:
    """Exclude existing objects from the full garbage collection after each task, and return the sockets among them."""
    candidates = gc.get_objects() if hasattr(socket, "TCP_QUICKACK") else []
    connections = WeakSet(obj for obj in candidates if type(obj) is socket.socket)
    gc.freeze()
    return connections


def release_memory() -> None:
    """Release unused memory from Arrow's pool, which a worker would otherwise hold through later stages."""
    pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that depends on this package."""

    def run(batches: Batches) -> Batches:
        tune_worker()
        yield from func(batches)
        release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that depends on this package. Group sizes must be bounded."""
    # Spark passes timestamps in the session time zone, but requires returned timestamps to be in UTC.
    output_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tune_worker()
        yield from (batch.cast(output_schema) for batch in func(batches))
        release_memory()

    ship_package(df.sparkSession)
    return df.groupBy(key).applyInArrow(run, schema)


def broadcast_element_at(
    spark: SparkSession, values: np.ndarray, index_col: str
) -> Column:
    """Look up ``values[index_col]`` in a broadcast vector too long for a plan literal. Callers must check its size."""
    broadcast_values = spark.sparkContext.broadcast(values)

    @F.arrow_udf("double")
    def element(indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_values.value).take(indices)

    return element(index_col)


def split_batches(
    batches: Batches, max_bytes: int = MAX_TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` each. An oversized row is yielded intact in its own batch."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            half = batch.num_rows // 2
            yield from split_batches(
                [batch.slice(0, half), batch.slice(half)], max_bytes
            )
        elif batch.num_rows:
            yield batch


def owners(lengths: pa.Array) -> np.ndarray:
    """Return the parent row index of each flattened element, given each row's list length."""
    return np.repeat(np.arange(len(lengths)), lengths.fill_null(0).to_numpy())


def to_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` gives each value's row and must be ascending."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
