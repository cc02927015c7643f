"""Connected components by partition-aware star contraction (Kim, Han and Park, "UniCon", 2022).

Nodes are hash-partitioned into shards. In each pass, a task replaces the edges incident to its shard with a forest of
depth two: each node points to the smallest connected node in its own shard, which points to the smallest overall. This
spreads a very large component across all shards and avoids skew on a single node.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.llm.scratch import materialize
from postsignal.llm.words import mix64
from postsignal.operators.batches import Batches, map_groups
from postsignal.operators.lookup import Lookup
from postsignal.sources.tables import empty_table

EDGES_PER_SHARD = 1_000_000

FOREST_SCHEMA = (
    "shard bigint, left bigint, right bigint, is_new boolean, component bigint"
)


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each of the nodes ``0 .. n_nodes - 1`` via the given edges."""
    root = np.arange(n_nodes)
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
    return root


def _contract_edges(n_shards: int, batches: Batches) -> Batches:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([edges["left"], edges["right"]]), return_inverse=True
    )
    left, right = endpoints.reshape(2, -1)
    index = np.arange(len(nodes))
    shard = (mix64(nodes) % np.uint64(n_shards)).astype(np.int64)
    root = find_component_roots(len(nodes), left, right)
    _, local_roots, group = np.unique(
        root * n_shards + shard, return_index=True, return_inverse=True
    )
    parent = np.where(local_roots[group] == index, root, local_roots[group])
    is_new = np.ones(len(nodes), bool)
    is_new[left[parent[left] == right]] = False

    def build_batch(target: np.ndarray, component: pa.Array) -> pa.RecordBatch:
        columns = {
            "shard": target,
            "left": nodes,
            "right": nodes[parent],
            "is_new": is_new,
            "component": component,
        }
        return pa.record_batch(columns)

    yield build_batch(
        shard, pa.array(nodes[root], mask=shard != edges["shard"][0].as_py())
    ).filter(parent != index)
    yield build_batch(shard[parent], pa.nulls(len(nodes), pa.int64())).filter(
        shard[parent] != shard
    )


def connected_components(
    edges: DataFrame, links_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Return each ``node`` and its ``component`` (smallest reachable id), given edges between ``left`` and ``right``.

    The smallest node of each component is omitted. ``edges`` is read twice, so it should be materialized.
    """
    spark = edges.sparkSession
    if not (n_edges := edges.count()):
        return empty_table(spark, "node bigint, component bigint")
    n_shards = max(math.ceil(n_edges / links_per_shard), 2)

    def contract(df: DataFrame) -> DataFrame:
        shards = df.select("shard", "left", "right")
        return materialize(
            map_groups(
                shards, "shard", partial(_contract_edges, n_shards), FOREST_SCHEMA
            ),
            "components",
        )

    # Partition by edge rather than by node in the first pass, to spread high-degree nodes across all tasks.
    forest = contract(
        edges.withColumn("shard", F.pmod(F.xxhash64("left", "right"), F.lit(n_shards)))
    )
    while True:
        forest = contract(forest)
        if forest.filter("is_new").isEmpty():
            return forest.filter(F.col("component").isNotNull()).select(
                F.col("left").alias("node"), "component"
            )


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component id of ``node_col``. The join key may be heavily skewed."""
    joined = Lookup(components.withColumnRenamed("node", node_col), node_col).attach(df)
    return joined.withColumn(output_col, F.coalesce("component", node_col)).drop(
        "component"
    )
