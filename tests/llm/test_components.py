import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from postsignal.llm.components import connected_components
from postsignal.llm.groups import TILE_KEYS, partition_into_tiles, with_group_aggregates
from postsignal.llm.scratch import materialize, kept_meanwhile
from postsignal.sources import files
from tests.llm.made_up import find_connected_components


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-500, 500), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 3000)),
        (2**62, 1500),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(4000, 6000), rng.randrange(4000, 6000)) for _ in range(1000)
    ] * 2
    edges_df = materialize(
        spark.createDataFrame(edges, "left bigint, right bigint"), "links"
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(edges_df, links_per_shard=400).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_every_row_of_skewed_group_gets_full_group_aggregates(spark):
    df = spark.range(1000).select(
        "id", F.greatest(F.col("id"), F.lit(900)).alias("key")
    )
    actual = with_group_aggregates(
        df, "key", "id", first=(F.min, "id"), size=(F.sum, F.lit(1))
    ).collect()
    assert sorted((row.id, row.first, row.size) for row in actual) == [
        (row_id, 0, 901) if row_id <= 900 else (row_id, row_id, 1)
        for row_id in range(1000)
    ]


@pytest.mark.parametrize("n_settled", [0, 180, 200])
def test_bounded_tiles_cover_each_pair_once_unless_both_rows_are_settled(
    spark, n_settled
):
    members_df = spark.range(200).withColumn("bucket", F.lit(7))
    tiled_df = partition_into_tiles(
        members_df, "id", F.lit(1), F.col("id") < n_settled, 20
    )
    pair_counts = Counter()
    for tile in (
        tiled_df.groupBy(*TILE_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("id", "block"))).alias("rows"))
        .collect()
    ):
        assert len(tile.rows) < 70
        on_diagonal = tile.low_block == tile.high_block
        pair_counts.update(
            (a.id, b.id)
            for a, b in combinations(tile.rows, 2)
            if on_diagonal or a.block != b.block
        )
    assert pair_counts == {
        pair: 1 for pair in combinations(range(200), 2) if pair[1] >= n_settled
    }


def test_temporary_table_is_deleted_without_affecting_other_tables(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    with kept_meanwhile(materialized_df, "numbers") as temp_df:
        assert temp_df.count() == 3
        path = temp_df.inputFiles()[0]
    assert not files.exists(spark, path)
    assert materialized_df.count() == 3
