"""Metrics, error breakdowns, diagnostics and intervals for the stored predictions of all runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postsignal.operators import diagnostics, intervals, metrics, yardsticks
from postsignal.operators.splits import stratified_split
from postsignal.queries.inputs import predictions, read_raw_posts


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE, exact median absolute error and R-squared for each run."""
    return metrics.regression_metrics(predictions(spark, data_dir))


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored prediction with its residual, absolute error and text length."""
    residuals = metrics.with_residuals(predictions(spark, data_dir))
    return residuals.select(
        "run_id", "id", "ups", "prediction", "residual", "abs_error", "text_length"
    )


def error_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subreddits by prediction error within each run."""
    return metrics.rank_subreddits_by_error(predictions(spark, data_dir))


def error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error metrics by post creation month."""
    return metrics.errors_by_month(predictions(spark, data_dir))


def error_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's median absolute error in equal bins of text length."""
    return diagnostics.errors_by_length(predictions(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each run's residuals with 40 equal-width bins."""
    return diagnostics.residual_histogram(predictions(spark, data_dir))


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a smoothed density estimate of each run's residuals at 200 points."""
    return diagnostics.residual_density(predictions(spark, data_dir))


def residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute QQ plot points comparing each run's residual percentiles with those of the normal distribution."""
    return diagnostics.qq_points(predictions(spark, data_dir))


def residual_qq_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a line to each run's QQ plot. The further ``r`` is below 1, the greater the departure from normality."""
    return diagnostics.qq_fit(predictions(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 300 points per run for scatter plots."""
    return diagnostics.scatter_sample(predictions(spark, data_dir))


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of actual scores that fall within each run's prediction interval."""
    df = predictions(spark, data_dir)
    return intervals.interval_coverage(
        df, intervals.interval_levels(intervals.quantile_levels(df))
    )


def quantile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pinball loss and the fraction of scores at or below the prediction, per run and quantile."""
    return intervals.quantile_calibration(predictions(spark, data_dir))


def repair_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make quantile predictions monotonic and non-negative for display."""
    return intervals.repair_quantiles(predictions(spark, data_dir))


def conformal_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each run's intervals on half of its posts, targeting 80% coverage on the other half."""
    return intervals.conformal_intervals(predictions(spark, data_dir))


def group_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors from predicting each subreddit's training mean, as a baseline for trained models."""
    return yardsticks.group_mean_errors(
        stratified_split(read_raw_posts(spark, data_dir))
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest errors, predicting each month from the subreddit means of earlier months only."""
    return yardsticks.monthly_backtest(read_raw_posts(spark, data_dir))
