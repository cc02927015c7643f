"""Prediction error metrics, overall and by subreddit and month.

A prediction row has ``run_id``, ``id``, the actual ``ups`` and a ``prediction``. Rows are not
deduplicated, and those without a score or a finite prediction are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsignal.functions.numbers import is_finite
from postsignal.functions.times import month_label
from postsignal.operators.ranking import exact_median, with_row_number

METRICS = ("rmse", "mae", "median_ae", "r2")


def with_residuals(predictions: DataFrame) -> DataFrame:
    """Add ``residual`` (positive for underpredictions), ``abs_error`` and ``text_length`` to every row."""
    residual = F.when(
        is_finite(F.col("prediction")), F.col("ups") - F.col("prediction")
    )
    return predictions.withColumns(
        {
            "residual": residual,
            "abs_error": F.abs(residual),
            "text_length": F.length("body"),
        }
    )


def filter_evaluable_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows with a non-null score and a finite prediction, and add ``residual``."""
    valid_df = predictions.filter(
        F.col("ups").isNotNull() & is_finite(F.col("prediction"))
    )
    return valid_df.withColumn("residual", F.col("ups") - F.col("prediction"))


def error_aggregates() -> list[Column]:
    """Return the ``n``, ``rmse`` and ``mae`` aggregate expressions over ``residual``."""
    residual = F.col("residual")
    mae = F.avg(F.abs(residual))
    # RMSE equals MAE when all absolute errors are equal. Clamp it so rounding cannot push it below MAE.
    rmse = F.greatest(F.sqrt(F.avg(residual * residual)), mae)
    return [F.count("*").alias("n"), rmse.alias("rmse"), mae.alias("mae")]


def regression_metrics(
    predictions: DataFrame, keys: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Compute ``n``, ``rmse``, ``mae``, exact ``median_ae`` and ``r2`` per group.

    If a group's scores are constant, ``r2`` is 1 for perfect predictions and 0 otherwise.
    """
    valid_df = filter_evaluable_predictions(predictions)
    residual = F.col("residual")
    raw_r2 = F.when(
        F.min("ups") < F.max("ups"),
        1 - F.try_divide(F.avg(residual * residual), F.var_pop("ups")),
    )
    r2 = F.coalesce(raw_r2, F.every(residual == 0).cast("double"))
    group_metrics = valid_df.groupBy(*keys).agg(*error_aggregates(), r2.alias("r2"))
    medians = exact_median(valid_df, keys, F.abs(residual), "median_ae")
    return group_metrics.join(medians, list(keys)).select(*keys, "n", *METRICS)


def run_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Return one run's ``regression_metrics`` as a dict. With no evaluable rows, ``n`` is 0 and the rest are None."""
    row = regression_metrics(predictions).drop("run_id").first()
    return row.asDict() if row else {"n": 0, **dict.fromkeys(METRICS)}


def errors_by_subreddit(predictions: DataFrame, *extra: Column) -> DataFrame:
    """Compute error metrics and any ``extra`` aggregates per run and non-null subreddit."""
    df = filter_evaluable_predictions(predictions).dropna(subset="subreddit")
    return df.groupBy("run_id", "subreddit").agg(*error_aggregates(), *extra)


def errors_by_month(predictions: DataFrame, *extra: Column) -> DataFrame:
    """Compute error metrics and any ``extra`` aggregates per run and post creation month (UTC)."""
    df = (
        filter_evaluable_predictions(predictions)
        .withColumn("month", month_label(F.col("created_utc")))
        .dropna(subset="month")
    )
    return df.groupBy("run_id", "month").agg(*error_aggregates(), *extra)


def rank_subreddits_by_error(predictions: DataFrame) -> DataFrame:
    """Return ``errors_by_subreddit`` with each subreddit's rank within its run by RMSE and by MAE, lowest first."""
    errors = errors_by_subreddit(predictions)
    for metric in ("rmse", "mae"):
        rank_col = f"{metric}_position"
        errors = with_row_number(errors, ["run_id"], [metric, "subreddit"], rank_col)
        errors = errors.withColumn(rank_col, F.col(rank_col).cast("int"))
    return errors
