"""Replaceable job outputs at a stable path that any reader can open.

New output is staged next to the target path and renamed into place when complete. The previous output is archived in
``<path>.history`` and never deleted, so a mistyped path cannot cause data loss. Retention is left to the storage
owner. Each output supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from postsignal.sources import files
from postsignal.sources.versions import COMPLETE_MARKER


@dataclass(frozen=True)
class Output:
    spark: SparkSession
    path: str

    @contextmanager
    def replace(self) -> Iterator[str]:
        """Yield a staging directory that replaces the output if the block succeeds."""
        staging_dir = self._stage()
        yield staging_dir
        files.write_bytes(self.spark, f"{staging_dir}/{COMPLETE_MARKER}", b"")
        self._swap_in(staging_dir, self.path)

    @contextmanager
    def replace_partitions(self) -> Iterator[str]:
        """Like ``replace``, but replace only the partition directories written in the block."""
        staging_dir = self._stage()
        marker_path = f"{self.path}/{COMPLETE_MARKER}"
        yield staging_dir
        if not files.exists(self.spark, marker_path):
            files.write_bytes(self.spark, marker_path, b"")
        for partition in files.list_names(self.spark, staging_dir):
            self._swap_in(f"{staging_dir}/{partition}", f"{self.path}/{partition}")

    def store(self, df: DataFrame) -> DataFrame:
        """Replace the output with ``df`` as Parquet, and return a DataFrame backed by the written files."""
        with self.replace() as staging_dir:
            df.write.parquet(staging_dir)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def _stage(self) -> str:
        if files.list_names(self.spark, self.path) and not files.exists(
            self.spark, f"{self.path}/{COMPLETE_MARKER}"
        ):
            raise FileExistsError(
                f"{self.path} holds something other than an earlier output."
            )
        return self._in_history("staged")

    def _in_history(self, state: str) -> str:
        return f"{self.path.rstrip('/')}.history/{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:6]}_{state}"

    def _swap_in(self, staging_dir: str, target_dir: str) -> None:
        if files.exists(self.spark, target_dir):
            files.move(self.spark, target_dir, self._in_history("replaced"))
        files.move(self.spark, staging_dir, target_dir)
