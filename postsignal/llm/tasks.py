"""Helpers for converting texts and ragged arrays between Spark, Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postsignal.operators.batches import split_batches, release_memory, tune_worker
from postsignal.operators.sizing import spread
from postsignal.session import ship_package


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Parsing requires a session, so this cannot be called inside a task."""
    return to_arrow_schema(StructType.fromDDL(schema))


def select_text_columns(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid name collisions with an operator's columns."""
    return spread(
        docs.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *extra_cols
        ),
        "doc_id",
    )


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in batches of about 1 MB. Texts are never split."""

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        tune_worker()
        release_memory()
        return pa.concat_arrays(
            [
                func(batch["text"])
                for batch in split_batches([pa.record_batch({"text": texts})])
            ]
        )

    ship_package(spark)
    return apply(F.col("text").cast("string"))


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func`` to each pair of groups. Group sizes must be bounded."""

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        tune_worker()
        return func(left_group, right_group)

    ship_package(left.sparkSession)
    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to offsets: the start of each run, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def reduce_runs(
    values: np.ndarray, offsets: np.ndarray, operation: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each run of ``values`` to a double. Empty runs reduce to 0."""
    non_empty = np.diff(offsets) > 0
    result = np.zeros(len(non_empty))
    result[non_empty] = operation.reduceat(values, offsets[:-1][non_empty])
    return result


def runs_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array with the raw bytes of each run of ``values``."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def binary_to_runs(
    array: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and run offsets of a binary array. Inverse of ``runs_to_binary``."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offset_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
