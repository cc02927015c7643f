"""Compute the 16 time, style, frequency and target-encoding features for cleaned posts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.functions.text import reading_ease, style_features
from postsignal.functions.times import time_features
from postsignal.operators.target_stats import with_key_features, with_saved_key_features

# Meta feature columns, in model input order.
META_FEATURES = (
    "created_hour",
    "created_weekday",
    "created_month",
    "text_length_chars",
    "text_length_tokens",
    "contains_link",
    "contains_question",
    "contains_exclaim",
    "emoji_flag",
    "caps_ratio",
    "digit_ratio",
    "readability",
    "subreddit_post_count",
    "author_post_count",
    "subreddit_target_mean",
    "author_target_mean",
)


def with_meta_features(split_df: DataFrame) -> DataFrame:
    """Add the meta features to the train and test sets without leaking test scores."""
    return with_key_features(with_row_features(split_df))


def with_saved_meta_features(
    posts: DataFrame, totals_by_key: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the meta features to unlabelled posts using each key's saved ``score_totals``."""
    return with_saved_key_features(with_row_features(posts), totals_by_key)


def with_row_features(posts: DataFrame) -> DataFrame:
    """Add the row-level features. Apply before any join so the text does not need to be shuffled."""
    body = F.col("body")
    features = {**time_features(F.col("created_utc")), **style_features(body)}
    return posts.withColumns(
        {**features, "readability": reading_ease(body)["readability"]}
    )
