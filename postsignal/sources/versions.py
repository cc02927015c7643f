"""Versioned outputs, where each write adds a numbered directory.

Nothing is overwritten or deleted: an interrupted job leaves the previous version readable, and a
mistyped output path cannot cause data loss. Retention of old versions is left to the storage owner.
Each output supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from postsignal.sources import files, tables

COMPLETE_MARKER = "_COMPLETE"


class Version(NamedTuple):
    number: int
    label: str
    path: str


class VersionStore:
    """Versions stored as ``<root>/v<number>[-<label>]``. A version is committed once its completion marker exists."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _listed(self) -> list[Version]:
        versions = []
        for name in files.list_names(self.spark, self.root):
            number, _, label = name[1:].partition("-")
            if name.startswith("v") and number.isdecimal():
                versions.append(Version(int(number), label, f"{self.root}/{name}"))
        return sorted(versions, reverse=True)

    def newest_first(self, label: str | None = None) -> Iterator[Version]:
        """Yield committed versions, newest first, optionally filtered by ``label``."""
        for version in self._listed():
            if label in (None, version.label) and files.exists(
                self.spark, f"{version.path}/{COMPLETE_MARKER}"
            ):
                yield version

    def newest(self) -> Version | None:
        return next(self.newest_first(), None)

    def current_path(self) -> str:
        """Return the directory of the latest committed version."""
        latest = self.newest()
        if latest is None:
            raise FileNotFoundError(f"No complete output in {self.root}")
        return latest.path

    @contextmanager
    def add(self, label: str = "") -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        next_number = max((version.number for version in self._listed()), default=0) + 1
        version_dir = f"{self.root}/v{next_number:06d}" + (f"-{label}" if label else "")
        yield version_dir
        files.write_bytes(self.spark, f"{version_dir}/{COMPLETE_MARKER}", b"")

    def store(self, df: DataFrame, label: str = "") -> DataFrame:
        """Write ``df`` to Parquet as a new version, and return a DataFrame backed by the written files."""
        with self.add(label) as version_dir:
            return tables.store(df, version_dir)
