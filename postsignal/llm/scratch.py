"""Materialize intermediate DataFrames to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from postsignal.session import scratch_folder, session_defaults

# Upstream shuffle files are no longer needed once a table is written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A single row can be megabytes in size, so keep row groups small and check their size frequently.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
}


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with session_defaults(spark, SHUFFLE_CLEANUP_CONF):
        df.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once, write it to Parquet and return a DataFrame that reads it back."""
    return _write_and_reload(df, scratch_folder(df.sparkSession, purpose))


@contextmanager
def kept_meanwhile(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the directory on exit. Use for large tables read in one ``with`` block."""
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    materialized = _write_and_reload(df, path)
    try:
        yield materialized
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
