"""Tests that operators stay exact and parallel under data skew, where one key holds a third of the rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsignal.operators import ranking, splits, tfidf
from postsignal.operators.lookup import Lookup
from postsignal.operators.sizing import ROWS_PER_SALT, SMALL_TABLE_BYTES, is_small_input
from postsignal.operators.terms import CharTerms
from postsignal.queries.inputs import read_raw_posts
from postsignal.session import session_defaults, checkpoint_to_parquet
from postsignal.settings import SplitSettings
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return data where key 0 has a third of the rows, half tied on one value. The highest keys have one row each."""
    key_expr = (
        "case when id % 3 = 0 then 0 when id > 2990 then id else id % 17 + 1 end as key"
    )
    value_expr = "case when id % 6 = 0 then 7 when id % 11 != 0 then pmod(hash(id), 500) end as value"
    return checkpoint_to_parquet(
        spark.range(3_000, numPartitions=8).selectExpr("id", key_expr, value_expr),
        "skewed",
    )


def test_quantiles_are_exact(skewed, either_size):
    groups = skewed.toPandas().dropna().groupby("key").value
    expected_rows = [
        (key, len(values), decile, float(np.quantile(values, decile / 10)))
        for key, values in groups
        for decile in range(1, 10)
    ]
    assert_same_rows(
        ranking.exact_quantiles(skewed, ["key"], F.col("value"), parts=10),
        expected_rows,
    )


def test_ranks_are_exact_when_ties_are_expanded_in_chunks(
    skewed, either_size, monkeypatch
):
    monkeypatch.setattr(ranking, "TIES_PER_PIECE", 64)
    groups = skewed.toPandas().dropna().groupby("key").value
    expected_rows = [
        (key, int(value), len(values), rank)
        for key, values in groups
        for rank, value in enumerate(sorted(values), 1)
    ]
    assert_same_rows(
        ranking.rank_values(skewed, ["key"], F.col("value")), expected_rows
    )


def test_large_group_is_ranked_across_multiple_partitions(skewed, as_if_huge):
    ranked_rows = (
        ranking.with_row_number(skewed, [], ["id"], "position")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert all(row.position == row.id + 1 for row in ranked_rows)
    assert len({row.task for row in ranked_rows}) > 1


def test_large_lookup_salts_hot_key_across_partitions(spark, skewed, as_if_huge):
    spark.conf.set(ROWS_PER_SALT.setting, "200")
    lookup_df = skewed.where("key != 5").groupBy("key").count()
    lookup = Lookup(lookup_df, "key")
    joined_rows = (
        lookup.attach(skewed).withColumn("task", F.spark_partition_id()).collect()
    )
    assert not lookup.is_small
    assert_same_rows(
        [row[:-1] for row in joined_rows], skewed.join(lookup_df, "key", "left")
    )
    assert len({row.task for row in joined_rows if row.key == 0}) > 1


def test_large_vocabulary_cap_selects_same_terms_as_limit(
    spark, odd_dir, either_size, monkeypatch
):
    term_totals_df = CharTerms().totals(read_raw_posts(spark, odd_dir))
    expected_df = tfidf.select_terms(term_totals_df, max_terms=100)
    monkeypatch.setattr(tfidf, "MAX_TOP_TERMS", 1)
    assert_same_rows(tfidf.select_terms(term_totals_df, max_terms=100), expected_df)


@pytest.mark.parametrize("test_size", [0.01, 1 / 3, 0.95])
def test_split_holds_out_exact_fraction_of_each_stratum(spark, data_dir, test_size):
    split_df = splits.stratified_split(
        read_raw_posts(spark, data_dir), SplitSettings(test_size, seed=5)
    )
    for _, n_rows, n_test in (
        split_df.groupBy("stratum").agg(F.count("*"), F.count_if("is_test")).collect()
    ):
        assert n_test == np.ceil(round(n_rows * test_size, 9))


def test_split_is_unchanged_when_median_and_cutoffs_are_outside_expected_range(
    spark, data_dir, either_size, monkeypatch
):
    posts_df = read_raw_posts(spark, data_dir).select("id", "ups")
    expected_df = splits.stratified_split(posts_df)
    monkeypatch.setattr(splits, "CUT_MARGIN", 1e-6)
    monkeypatch.setattr(splits, "HIGH_SCORE", 2)
    assert_same_rows(splits.stratified_split(posts_df.repartition(7)), expected_df)


@pytest.mark.parametrize("scores, n_test", [([3] * 11, 3), ([None, -1], 0), ([0], 1)])
def test_split_handles_fewer_than_two_strata(spark, scores, n_test):
    posts_df = spark.createDataFrame(
        [(str(i), ups) for i, ups in enumerate(scores)], "id string, ups long"
    )
    rows = splits.stratified_split(posts_df).collect()
    assert sum(row.is_test for row in rows) == n_test and not any(
        row.stratum for row in rows
    )


def test_lookup_checks_uncompressed_size_before_broadcast(spark):
    wide_df = checkpoint_to_parquet(
        spark.range(20_000, numPartitions=1).selectExpr(
            "id", "struct(repeat('x', 200)) as wide"
        ),
        "wide",
    )
    with session_defaults(spark, {SMALL_TABLE_BYTES.setting: str(2 << 20)}):
        assert is_small_input(wide_df)
        assert (
            not Lookup(wide_df, "id").is_small
            and Lookup(wide_df.select("id"), "id").is_small
        )
