"""Streaming jobs that each run until all available data in their input table has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postsignal.operators.target_stats import KeyMeans
from postsignal.plans.scoring import Scorer
from postsignal.plans.upkeep import save_key_totals
from postsignal.plans.workspace import Workspace
from postsignal.queries.inputs import read_raw_posts
from postsignal.session import scratch_folder
from postsignal.sources.tables import empty_table, table_path
from postsignal.streaming.aggregates import (
    track_daily_posts,
    track_score_statistics,
    track_weekly_errors,
)
from postsignal.streaming.feed import Feed
from postsignal.streaming.posts import (
    SCORED_POSTS,
    encode_arrivals,
    prepare_arrivals,
    score_arrivals,
)


def _create_file_stream(spark: SparkSession, data_dir: str, table_name: str) -> Feed:
    return Feed(
        spark, table_path(data_dir, table_name), scratch_folder(spark, "stream")
    )


def stream_prepare_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest crawled version of each post from a stream of dump lines."""
    return prepare_arrivals(_create_file_stream(spark, data_dir, "post_lines"))


def stream_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction per incoming post from the latest saved baseline model, or no rows if none exists."""
    scorer = Scorer.from_archive(spark, data_dir)
    return (
        score_arrivals(_create_file_stream(spark, data_dir, "new_posts"), scorer)
        if scorer
        else empty_table(spark, SCORED_POSTS)
    )


def stream_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming post with the saved counts and mean scores of its subreddit and author."""
    target_means = KeyMeans(
        save_key_totals(Workspace.scratch(spark), read_raw_posts(spark, data_dir))
    )
    return encode_arrivals(
        _create_file_stream(spark, data_dir, "new_posts"), target_means
    )


def stream_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain post counts and mean scores per subreddit and per author from a stream of labelled posts."""
    return track_score_statistics(_create_file_stream(spark, data_dir, "posts"))


def stream_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily post counts per subreddit from a stream with late and duplicate events."""
    return track_daily_posts(_create_file_stream(spark, data_dir, "new_posts"))


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's weekly bias, error metrics and interval coverage as labels arrive."""
    return track_weekly_errors(_create_file_stream(spark, data_dir, "run_predictions"))
