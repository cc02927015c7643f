"""A Parquet table with one row per key that supports upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsignal.operators.sizing import input_bytes, is_small_input
from postsignal.sources.tables import empty_table
from postsignal.sources.versions import Version, VersionStore

SNAPSHOT = "snapshot"
CHANGES = "changes"
MERGED_CHANGES = "merged"

# Rewrite the snapshot only once the accumulated changes reach this fraction of its size.
COMPACTION_THRESHOLD = 0.1


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "newest.*")


@dataclass
class KeyedTable:
    """A merge-on-read table: a snapshot plus later change batches. Keys must be non-null, and the last write wins.

    Upserts are idempotent and write only the changed rows. Batches are merged together once there are
    ``max_batches`` of them, and compacted into the snapshot once they are large enough.
    """

    versions: VersionStore
    schema: StructType | str
    keys: list[str]
    max_batches: int = 32

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        latest = self.versions.newest()
        return latest.number if latest else 0

    def read(self) -> DataFrame:
        """Read the current table. The snapshot is scanned once and is not shuffled if the changes are small."""
        snapshot_df, batches = self._parts()
        if not batches:
            return snapshot_df
        changed_keys_df = self._scan(*batches).select(self.keys)
        unchanged_df = snapshot_df.join(
            (
                F.broadcast(changed_keys_df)
                if is_small_input(changed_keys_df)
                else changed_keys_df
            ),
            self.keys,
            "left_anti",
        )
        return self._winners(batches).unionByName(unchanged_df)

    def written_after(self, version: int) -> DataFrame:
        """Return all rows upserted after ``version``, which must be at least 1."""
        return self._scan(
            *takewhile(
                lambda batch: batch.number > version,
                self.versions.newest_first(CHANGES),
            )
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the rows in ``df``, which must have unique keys."""
        self.versions.store(df, CHANGES if self.version() else SNAPSHOT)
        snapshot_df, batches = self._parts()
        changes_df = self._scan(*batches)
        at_batch_limit = len(batches) >= self.max_batches
        if not batches or (is_small_input(changes_df) and not at_batch_limit):
            return
        if input_bytes(changes_df) >= COMPACTION_THRESHOLD * input_bytes(snapshot_df):
            self.versions.store(self.read(), SNAPSHOT)
        elif at_batch_limit:
            self.versions.store(self._winners(batches), MERGED_CHANGES)

    def _winners(self, batches_newest_first: list[Version]) -> DataFrame:
        batch_dfs = [self._scan(batch) for batch in batches_newest_first]
        if len(batch_dfs) == 1:
            return batch_dfs[0]
        changes_df = reduce(
            DataFrame.union,
            (
                df.withColumn("_recency", F.lit(-age))
                for age, df in enumerate(batch_dfs)
            ),
        )
        return get_latest_per_key(changes_df, self.keys, ["_recency"]).select(
            batch_dfs[0].columns
        )

    def _parts(self) -> tuple[DataFrame, list[Version]]:
        """Return the latest snapshot and the change batches to apply to it, newest first."""
        batches = []
        for version in self.versions.newest_first():
            if version.label == SNAPSHOT:
                return self._scan(version), batches
            batches.append(version)
            if version.label == MERGED_CHANGES:
                return self._scan(next(self.versions.newest_first(SNAPSHOT))), batches
        return self._scan(), []

    def _scan(self, *versions: Version) -> DataFrame:
        if not versions:
            return empty_table(self.versions.spark, self.schema)
        return self.versions.spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )
