"""Shard files for models too large to broadcast. Tasks write them to shared storage and memory-map them."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.operators.batches import Batches, map_groups

Arrays = Mapping[str, np.ndarray]


def _resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", directory))
    )


def write_shard(directory: str, shard: int, arrays: Arrays) -> str:
    """Write an Arrow file and return its name. Names are unique per task attempt, so retries do not affect readers."""
    file_system, path = _resolve_filesystem(directory)
    name = f"shard-{shard:06d}-{uuid.uuid4().hex[:8]}.arrow"
    row = pa.record_batch(
        {
            key: pa.LargeListArray.from_arrays([0, len(array)], array)
            for key, array in arrays.items()
        }
    )
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{name}") as sink, pa.ipc.new_file(
        sink, row.schema
    ) as writer:
        writer.write(row)
    return name


def build_shards(
    blocks: DataFrame,
    n_shards: int,
    build_func: Callable[[int, pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``build_func`` with the id and blocks of each ``shard``, including empty shards."""

    def build_shard(batches: Batches) -> Batches:
        table = pa.Table.from_batches(batches)
        yield build_func(table["shard"][0].as_py(), table.drop_null())

    shard_ids = blocks.sparkSession.range(n_shards, numPartitions=1).toDF("shard")
    return map_groups(
        blocks.unionByName(shard_ids, allowMissingColumns=True),
        "shard",
        build_shard,
        schema,
    )


@dataclass(frozen=True)
class ShardFiles:
    """The files written by the task attempts that Spark accepted, indexed by shard."""

    folder: str
    names: list[str]

    def open(self, shard: int) -> Arrays:
        """Load a shard's arrays. Locally mounted files are memory-mapped; other files are read into memory."""
        file_system, directory = _resolve_filesystem(self.folder)
        path = f"{directory}/{self.names[shard]}"
        open_file = (
            pa.memory_map
            if isinstance(file_system, fs.LocalFileSystem)
            else file_system.open_input_file
        )
        with open_file(path) as source:
            row = pa.ipc.open_file(source).get_batch(0)
        return {name: row[name].values.to_numpy() for name in row.column_names}

    def ask(
        self,
        queries: DataFrame,
        n_tasks: int,
        lookup_func: Callable[[Arrays, Batches], Batches],
        schema: str,
    ) -> DataFrame:
        """Route each block of ``queries`` to its ``shard``. Keys are salted so that extra tasks can share a shard."""
        broadcast_files = queries.sparkSession.sparkContext.broadcast(self)
        tasks_per_shard = max(n_tasks // len(self.names), 1)

        def query_shard(batches: Batches) -> Batches:
            first = next(batches)
            return lookup_func(
                broadcast_files.value.open(first["shard"][0].as_py()),
                chain([first], batches),
            )

        salted_key = F.col("shard") * tasks_per_shard + F.pmod(
            F.xxhash64("chunk"), F.lit(tasks_per_shard)
        )
        return map_groups(
            queries.withColumn("desk", salted_key), "desk", query_shard, schema
        )
