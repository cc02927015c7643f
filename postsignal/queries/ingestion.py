"""Queries that ingest raw dumps into the posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.operators.lines import parse_lines
from postsignal.operators.target_stats import mean_score
from postsignal.plans.prepare import prepare, validate_lines
from postsignal.plans.upkeep import (
    merge_crawls,
    posts_table,
    refresh_score_totals,
    seed_posts,
    with_origin,
)
from postsignal.plans.workspace import Workspace
from postsignal.queries.inputs import read_cleaned_posts
from postsignal.sources.schemas import POST_COLUMNS
from postsignal.sources.tables import read_table, table_path


def prepare_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed, cleaned post for each dump line that is a single JSON object with a string id."""
    prepared = prepare(Workspace.scratch(spark), table_path(data_dir, "post_lines"))
    return prepared.accepted().select("line_id", *POST_COLUMNS)


def validate_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines, invalid fields and distinct ids per dump file as a data quality check before training."""
    return validate_lines(
        read_table(spark, data_dir, "post_lines"),
        Workspace.scratch(spark).output("quarantine"),
    )


def upsert_prepared_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dumps into the posts table and return the latest version of each post with its origin."""
    table = posts_table(Workspace.scratch(spark).output("posts"))
    seed_posts(table, read_cleaned_posts(spark, data_dir))
    merge_crawls(table, parse_lines(read_table(spark, data_dir, "post_lines")))
    return with_origin(table.read()).select(*POST_COLUMNS, "origin")


def refresh_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subreddit's saved score count and mean before and after upserting the dumps."""
    workspace = Workspace.scratch(spark)
    table = posts_table(workspace.output("posts"))

    def refresh_stats(suffix: str) -> DataFrame:
        totals = refresh_score_totals(
            table, workspace.output("subreddit_totals"), "subreddit"
        )
        stat_columns = F.col("n_scored").alias(f"n_{suffix}"), mean_score().alias(
            f"mean_{suffix}"
        )
        return totals.dropna(subset="subreddit").select("subreddit", *stat_columns)

    seed_posts(table, read_cleaned_posts(spark, data_dir))
    stats_before = refresh_stats("before")
    merge_crawls(table, parse_lines(read_table(spark, data_dir, "post_lines")))
    return stats_before.join(refresh_stats("after"), "subreddit", "full").fillna(
        0, ["n_before", "n_after"]
    )
