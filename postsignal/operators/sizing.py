"""Size checks that guard broadcasts and prevent single-task bottlenecks."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from postsignal.session import checkpoint


class ConfigThreshold(NamedTuple):
    """A threshold that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


SMALL_TABLE_BYTES = ConfigThreshold("spark.postsignal.smallTableBytes", 128 << 20)
ROWS_PER_SALT = ConfigThreshold("spark.postsignal.rowsPerSalt", 1_000_000)
MAX_SOLVER_FEATURES = ConfigThreshold("spark.postsignal.maxSolverFeatures", 300_000)
CHUNK_BYTES = ConfigThreshold("spark.postsignal.chunkBytes", 32 << 20)
MAX_TASK_ROWS = ConfigThreshold("spark.postsignal.maxBoostingTaskRows", 2_000_000)

# Assumed ratio of in-memory size to compressed file size: typical and worst case.
FILE_EXPANSION, MOST_FILE_EXPANSION = 8, 256
MIN_TASK_BYTES = 96 << 10
MAX_TASK_BYTES = 128 << 20


class TableSize(NamedTuple):
    rows: int
    is_small: bool

    @classmethod
    def of(cls, spark: SparkSession, n_rows: int, n_bytes: int | None) -> TableSize:
        return cls(n_rows, (n_bytes or 0) < SMALL_TABLE_BYTES.of(spark))


def input_bytes(df: DataFrame) -> float:
    """Return the total input file size without running a Spark job, or infinity for non-file sources."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(i) for i in range(leaves.size())]
    if any(source.nodeName() != "LogicalRelation" for source in sources):
        return math.inf
    return sum(source.relation().sizeInBytes() for source in sources)


def is_small_input(df: DataFrame) -> bool:
    """Return whether the entire input is small. If so, any result with no more rows is also considered small."""
    return input_bytes(df) * FILE_EXPANSION < SMALL_TABLE_BYTES.of(df.sparkSession)


def _value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(8),
        )
    if isinstance(kind, StringType | BinaryType):
        return 8 + F.zeroifnull(F.octet_length(value))
    return (
        8 + 8 * F.zeroifnull(F.array_size(value))
        if isinstance(kind, ArrayType)
        else F.lit(8)
    )


def size_aggregates(df: DataFrame) -> list[Column]:
    """Return the ``n_rows`` and ``n_bytes`` aggregate expressions. Array elements count as 8 bytes each."""
    row_bytes = sum(
        _value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return [F.count("*").alias("n_rows"), F.sum(row_bytes).alias("n_bytes")]


def measure_table_size(df: DataFrame) -> TableSize:
    """Count the rows and bytes of a table that is cheap to scan."""
    return TableSize.of(df.sparkSession, *df.agg(*size_aggregates(df)).first())


def check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the DataFrame, possibly checkpointed, and whether it is small enough to broadcast.

    A file scan is measured unless its files are tiny, since they may be compressed 100x. Any other plan is
    checkpointed and then measured, unless its input is already small.
    """
    if _is_scan(df):
        is_tiny = input_bytes(df) * MOST_FILE_EXPANSION < SMALL_TABLE_BYTES.of(
            df.sparkSession
        )
        return df, is_tiny or measure_table_size(df).is_small
    if is_small_input(df):
        return df, True
    checkpointed_df = checkpoint(df)
    return checkpointed_df, measure_table_size(checkpointed_df).is_small


def _is_scan(df: DataFrame) -> bool:
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node.nodeName() == "LogicalRelation"


def spread(df: DataFrame, key: str = "id") -> DataFrame:
    """Repartition an input with few files to parallelize expensive per-row work. ``key`` is assumed unique.

    An input with enough files or bytes to occupy half of the cluster is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = input_bytes(df)
    if 2 * n_bytes >= parallelism * MAX_TASK_BYTES:
        return df
    n_partitions = min(parallelism, math.ceil(n_bytes / MIN_TASK_BYTES))
    return (
        df.repartition(n_partitions, key)
        if n_partitions >= 2 * max(len(df.inputFiles()), 1)
        else df
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep one arbitrary row per id. Large inputs are partially deduplicated before the shuffle."""
    return (spread(df) if is_small_input(df) else df).dropDuplicates(["id"])
