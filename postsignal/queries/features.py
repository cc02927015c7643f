"""Queries for text cleaning, train/test splits, and time, style, frequency and target features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.functions import text, times
from postsignal.operators import splits, target_stats
from postsignal.operators.lines import clean_posts
from postsignal.operators.meta_features import (
    META_FEATURES,
    with_meta_features,
    with_saved_meta_features,
)
from postsignal.operators.sizing import spread
from postsignal.plans.upkeep import save_key_totals
from postsignal.plans.workspace import Workspace
from postsignal.queries.inputs import read_cleaned_posts, new_posts, read_raw_posts


def _select_features(posts: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return posts.withColumns(dict(columns)).select("id", *columns)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip code blocks and URLs and normalize whitespace, returning both lowercase and original-case text."""
    body_cased = text.clean_text(F.col("body"), lowercase=False).alias("body_cased")
    posts = spread(read_raw_posts(spark, data_dir)).select("id", body_cased)
    return posts.select(
        "id", text.lower_case(F.col("body_cased")).alias("body"), "body_cased"
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each post's UTC hour, weekday and month, defaulting to 0 for null or invalid timestamps."""
    return _select_features(
        read_raw_posts(spark, data_dir), times.time_features(F.col("created_utc"))
    )


def text_style_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length, link, punctuation, emoji, capitalization and digit features.

    Uses the raw text because cleaning removes some of these signals.
    """
    return _select_features(
        spread(read_raw_posts(spark, data_dir)), text.style_features(F.col("body"))
    )


def readability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Flesch reading ease and the word, sentence and syllable counts of each cleaned post."""
    return _select_features(
        read_cleaned_posts(spark, data_dir), text.reading_ease(F.col("body"))
    )


def post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post counts for each post's subreddit and author."""
    posts_with_counts = target_stats.with_post_counts(read_raw_posts(spark, data_dir))
    return posts_with_counts.select("id", "subreddit_post_count", "author_post_count")


def _saved_statistics(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    statistics = target_stats.score_statistics(read_raw_posts(spark, data_dir), key)
    return Workspace.scratch(spark).output(f"{key}_statistics").store(statistics)


def subreddit_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the count, mean and exact median of scores per subreddit."""
    return _saved_statistics(spark, data_dir, "subreddit")


def author_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the count, mean and exact median of scores per author."""
    return _saved_statistics(spark, data_dir, "author")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 80/20 split of labelled posts shared by all trainers, stratified by high or low score."""
    split_posts = splits.stratified_split(read_raw_posts(spark, data_dir))
    return split_posts.select(
        "id", "ups", F.log1p("ups").alias("label_log"), "stratum", "is_test"
    )


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split posts roughly 80/20 by id hash, so assignments stay stable as the table grows."""
    return splits.hash_split(read_raw_posts(spark, data_dir)).select(
        "id", "draw", "is_test"
    )


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each labelled post's subreddit and author as mean training scores, flagging keys seen in training."""
    encoded = target_stats.with_key_features(
        splits.stratified_split(read_raw_posts(spark, data_dir))
    )
    return encoded.select(
        "id",
        "is_test",
        "subreddit_target_mean",
        "author_target_mean",
        "subreddit_seen",
        "author_seen",
    )


def target_encode_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target means that exclude each post's own score, with the sample size of each mean."""
    encoded = target_stats.with_leave_one_out_means(
        splits.stratified_split(read_raw_posts(spark, data_dir))
    )
    return encoded.select(
        "id",
        "is_test",
        "subreddit_target_mean",
        "subreddit_n",
        "author_target_mean",
        "author_n",
    )


def meta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 16 meta features for the training and test posts."""
    split_posts = clean_posts(splits.stratified_split(read_raw_posts(spark, data_dir)))
    return with_meta_features(split_posts).select("id", "is_test", *META_FEATURES)


def meta_features_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 16 meta features for new posts using saved statistics from the labelled posts."""
    totals = save_key_totals(Workspace.scratch(spark), read_raw_posts(spark, data_dir))
    return with_saved_meta_features(
        clean_posts(new_posts(spark, data_dir)), totals
    ).select("id", *META_FEATURES)
