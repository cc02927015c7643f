"""Subreddit-mean baselines for benchmarking trained models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsignal.functions.numbers import safe_mean
from postsignal.functions.times import month_label
from postsignal.operators.lookup import Lookup
from postsignal.operators.metrics import error_aggregates
from postsignal.operators.splits import labelled
from postsignal.operators.target_stats import mean_score, overall_mean, score_totals


def group_mean_errors(split: DataFrame) -> DataFrame:
    """Compute test errors per subreddit when predicting its training mean, or the global one if it has none."""
    train_totals = Lookup(
        score_totals(split.filter(~F.col("is_test")), "subreddit"), "subreddit"
    )
    return (
        train_totals.attach(split.filter("is_test").dropna(subset="subreddit"))
        .withColumn(
            "prediction",
            F.coalesce(mean_score(), F.lit(overall_mean(train_totals.table))),
        )
        .withColumn("residual", F.col("ups") - F.col("prediction"))
        .groupBy(
            "subreddit", F.coalesce("n_scored", F.lit(0)).alias("n_train"), "prediction"
        )
        .agg(*error_aggregates())
        .select(
            "subreddit",
            "n_train",
            F.col("n").alias("n_test"),
            "prediction",
            "rmse",
            "mae",
        )
    )


def monthly_backtest(posts: DataFrame) -> DataFrame:
    """Compute monthly errors in an expanding-window backtest that uses strictly earlier months only.

    The prediction is the subreddit's historical mean, falling back to the global historical mean. Cumulative sums
    run over monthly totals and valid timestamps span about 7,000 months, so window size is bounded for any input.
    """
    df = labelled(posts).select(
        "subreddit", "ups", month_label(F.col("created_utc")).alias("month")
    )
    df = df.dropna(subset="month")
    totals = score_totals(df, "subreddit", "month")

    def sum_prior(name: str, *keys: str) -> Column:
        return F.sum(name).over(
            Window.partitionBy(*keys)
            .orderBy("month")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    subreddit_mean = safe_mean(
        sum_prior("sum_ups", "subreddit"), sum_prior("n_scored", "subreddit")
    )
    subreddit_history = Lookup(
        totals.withColumn("own_mean", subreddit_mean), "subreddit", "month"
    )
    global_history = (
        subreddit_history.table.groupBy("month")
        .agg(F.sum("sum_ups").alias("sum_ups"), F.sum("n_scored").alias("n_scored"))
        .select(
            "month",
            sum_prior("n_scored").alias("n_history"),
            sum_prior("sum_ups").alias("sum_history"),
        )
        .filter(F.col("n_history") > 0)
    )
    prediction = F.coalesce(
        "own_mean", safe_mean(F.col("sum_history"), F.col("n_history"))
    )
    return (
        subreddit_history.attach(df)
        .join(F.broadcast(global_history), "month")
        .withColumn("residual", F.col("ups") - prediction)
        .groupBy("month", "n_history")
        .agg(
            *error_aggregates(),
            F.count_if(F.col("own_mean").isNull()).alias("n_fallback"),
        )
        .select("month", "n", "n_history", "n_fallback", "rmse", "mae")
    )
