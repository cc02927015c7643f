"""Group operations for skewed data, where a single key may account for most rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsignal.llm.scratch import materialize
from postsignal.llm.tasks import run_start_mask
from postsignal.operators.batches import Batches, map_batches
from postsignal.operators.lookup import Lookup
from postsignal.operators.sizing import check_size

TILE_KEYS = ("bucket", "low_block", "high_block")

Total = tuple[Callable[[Column | str], Column], Column | str]
Tile = tuple[slice, slice]


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggregates: Total
) -> DataFrame:
    """Add aggregates grouped by the non-null ``key`` to each row, such as ``first=(F.min, "id")``.

    Groups are salted on ``salt_by`` to spread them across tasks, then one partial aggregate per salt is merged. Each
    function must therefore be able to merge its own partial results, as ``min``, ``max`` and ``sum`` can.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    partials = salted.groupBy(key, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    window = Window.partitionBy(key)
    merged = partials.select(
        key,
        "salt",
        *(
            agg_fn(name).over(window).alias(name)
            for name, (agg_fn, _) in aggregates.items()
        ),
    )
    return salted.join(merged, [key, "salt"]).drop("salt")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the smallest row per ``key``, comparing the other columns in order, and add the group size as ``n_rows``."""
    min_row = F.min(F.struct(*df.drop(key).columns)).alias("least")
    return (
        df.groupBy(key)
        .agg(min_row, F.count("*").alias("n_rows"))
        .select(key, "least.*", "n_rows")
    )


def filter_by_ids(
    docs: DataFrame, ids: DataFrame, how: str, key: Column | None = None
) -> DataFrame:
    """Filter ``docs`` with a "semi" or "anti" join of ``key`` (default ``doc_id``) against ``ids.doc_id``.

    The ids are broadcast if they pass the size check, which avoids shuffling the document text.
    """
    distinct_ids, can_broadcast = check_size(
        materialize(ids.select("doc_id").distinct(), "ids")
    )
    join_condition = (docs["doc_id"] if key is None else key) == distinct_ids["doc_id"]
    return docs.join(
        F.broadcast(distinct_ids) if can_broadcast else distinct_ids,
        join_condition,
        how,
    )


def partition_into_tiles(
    members: DataFrame,
    id_col: str,
    weight: Column,
    is_resolved: Column,
    block_weight: int,
) -> DataFrame:
    """Replicate the members of each ``bucket`` into tiles of bounded weight, so each pair is compared in exactly one.

    Oversized buckets are split into blocks of about ``block_weight``; a tile pairs two blocks, or a block with itself.
    Pairs where both members satisfy ``is_resolved`` need no comparison, so a mostly resolved bucket has nearly linear
    cost.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, weight).otherwise(0)) / block_weight
        ).cast("int")

    sizes = members.groupBy("bucket").agg(
        F.sum(weight).alias("total"),
        count_blocks(~is_resolved).alias("open_blocks"),
        count_blocks(is_resolved).alias("settled_blocks"),
    )
    oversized_buckets = Lookup(
        materialize(
            sizes.filter(F.col("total") > block_weight).drop("total"), "heavy-buckets"
        ),
        "bucket",
    )
    n_unresolved = F.col("open_blocks")
    n_resolved = F.col("settled_blocks")
    id_hash = F.xxhash64(id_col)
    block = F.when(is_resolved, n_unresolved + F.pmod(id_hash, n_resolved)).otherwise(
        F.pmod(id_hash, n_unresolved)
    )
    n_replicas = F.coalesce(
        F.when(is_resolved, n_unresolved).otherwise(n_unresolved + n_resolved), F.lit(1)
    )
    return (
        oversized_buckets.attach(members)
        .filter(n_replicas > 0)
        .withColumn("block", F.coalesce(block, F.lit(0)).cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .drop("open_blocks", "settled_blocks", "partner")
    )


def map_tiles(
    tiled: DataFrame,
    func: Callable[[pa.RecordBatch, Iterable[Tile]], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, passing each tile's two block slices (equal for diagonal tiles)."""

    def process_partition(batches: Batches) -> Batches:
        for batch in _rebatch_by_tile(batches):
            yield from func(batch, _iter_tile_slices(batch))

    return map_batches(
        tiled.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "block"),
        process_partition,
        schema,
    )


def _tile_starts(batch: pa.RecordBatch) -> list[int]:
    return np.flatnonzero(
        run_start_mask(*(batch[name].to_numpy() for name in TILE_KEYS))
    ).tolist()


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        if last_start := _tile_starts(combined)[-1]:
            yield combined.slice(0, last_start)
        pending = [combined.slice(last_start)]
    yield from pending


def _iter_tile_slices(batch: pa.RecordBatch) -> Iterator[Tile]:
    block, low, high = (
        batch[name].to_pylist() for name in ("block", "low_block", "high_block")
    )
    starts = _tile_starts(batch)
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        if low[start] == high[start]:
            if end - start > 1:
                yield slice(start, end), slice(start, end)
        elif block[start] != block[end - 1]:
            boundary = block.index(high[start], start)
            yield slice(start, boundary), slice(boundary, end)
