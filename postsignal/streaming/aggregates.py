"""Streaming aggregations for post counts, mean scores and error metrics.

No watermark is used, so late rows are always counted and a bad timestamp cannot cause other rows to be dropped.
Rows are partially aggregated within each task before the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.functions.times import (
    SECONDS_PER_HOUR,
    day_label,
    is_valid_time,
    week_label,
)
from postsignal.operators.intervals import coverage
from postsignal.operators.metrics import error_aggregates, filter_evaluable_predictions
from postsignal.operators.target_stats import unpivot_keys, mean_score, score_totals
from postsignal.streaming.feed import Feed


def track_score_statistics(stream: Feed) -> DataFrame:
    """Track post counts and mean scores per subreddit and per author from labelled posts."""
    keys = ["key_type", "key_value"]
    totals_df = score_totals(unpivot_keys(stream.rows("posts"), "ups"), *keys)
    return stream.upsert(
        totals_df.select(*keys, "n_posts", "n_scored", mean_score().alias("mean_ups")),
        keys,
    )


def track_daily_posts(
    stream: Feed, late_after_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count distinct posts and late arrivals per subreddit and UTC creation date."""
    created_utc = F.col("created_utc")
    is_late = F.col("received_at") > F.timestamp_seconds(
        created_utc + late_after_seconds
    )
    daily_df = (
        stream.first_deliveries("subreddit", "created_utc", "received_at")
        .filter(F.col("subreddit").isNotNull() & is_valid_time(created_utc))
        .groupBy("subreddit", day_label(created_utc).alias("day"))
        .agg(F.count("*").alias("n_posts"), F.count_if(is_late).alias("n_late"))
    )
    return stream.upsert(daily_df, ["subreddit", "day"])


def track_weekly_errors(
    stream: Feed, interval: tuple[float, float] = (0.1, 0.9)
) -> DataFrame:
    """Track bias, error metrics and interval coverage per run and UTC week from labelled predictions."""
    created_utc = F.col("created_utc")
    keys = ["run_id", "week_start"]
    weekly_df = (
        filter_evaluable_predictions(stream.rows("run_predictions"))
        .filter(is_valid_time(created_utc))
        .groupBy("run_id", week_label(created_utc).alias("week_start"))
        .agg(*error_aggregates(), F.avg("residual").alias("bias"), coverage(*interval))
    )
    return stream.upsert(
        weekly_df.select(*keys, "n", "bias", "mae", "rmse", "coverage"), keys
    )
