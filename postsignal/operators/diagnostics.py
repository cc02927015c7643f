"""Summary tables for each run's diagnostic plots, computed from all of its predictions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsignal.functions.numbers import (
    ceil_divide,
    is_finite,
    normal_density,
    normal_quantile,
)
from postsignal.operators.lookup import Lookup
from postsignal.operators.metrics import filter_evaluable_predictions
from postsignal.operators.ranking import exact_quantiles, rank_values, top_per_group

MIN_LENGTH_BINS = 3
MAX_LENGTH_BINS = 10

# Width, in bandwidths, of the grid cells whose residuals are replaced by their mean. The density error is
# under 0.3% within three bandwidths of a cell, and negligible further out.
DENSITY_CELL = 0.05


def _residual_range() -> list[Column]:
    return [F.min("residual").alias("low"), F.max("residual").alias("high")]


def errors_by_length(predictions: DataFrame) -> DataFrame:
    """Compute the median absolute error in 3 to 10 equal-width, right-inclusive bins of text length."""
    df = filter_evaluable_predictions(predictions).select(
        "run_id", "residual", F.length("body").cast("long").alias("length")
    )
    bins = F.least(
        F.greatest(F.count_distinct("length"), F.lit(MIN_LENGTH_BINS)),
        F.lit(MAX_LENGTH_BINS),
    )
    ranges = df.groupBy("run_id").agg(
        F.min("length").alias("low"),
        (F.max("length") - F.min("length")).alias("span"),
        bins.alias("bins"),
    )
    offset = F.col("length") - F.col("low")
    span = F.col("span")
    binned = (
        Lookup(ranges, "run_id")
        .attach(df)
        .withColumn(
            "bin",
            F.when(offset > 0, ceil_divide(F.col("bins") * offset, span)).otherwise(1),
        )
        .withColumn(
            "midpoint", F.col("low") + (F.col("bin") - 0.5) * span / F.col("bins")
        )
    )
    medians = exact_quantiles(
        binned, ["run_id", "bin", "midpoint"], F.abs("residual"), parts=2
    )
    return medians.select(
        "run_id",
        F.col("bin").cast("int"),
        "midpoint",
        "n",
        F.col("quantile").alias("median_ae"),
    )


def residual_histogram(predictions: DataFrame, bins: int = 40) -> DataFrame:
    """Count residuals in ``bins`` equal-width bins between their minimum and maximum, including empty bins."""
    df = filter_evaluable_predictions(predictions).select("run_id", "residual")
    ranges = Lookup(df.groupBy("run_id").agg(*_residual_range()), "run_id")
    width = (F.col("high") - F.col("low")) / bins
    bin_index = F.coalesce(
        F.floor(F.try_divide(F.col("residual") - F.col("low"), width)), F.lit(0)
    )
    counts = (
        ranges.attach(df)
        .groupBy("run_id", F.least(bin_index, F.lit(bins - 1)).alias("bin"))
        .count()
    )
    bin_low = F.col("low") + F.col("bin") * width
    return (
        ranges.table.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .join(counts, ["run_id", "bin"], "left")
        .select(
            "run_id",
            "bin",
            bin_low.alias("bin_low"),
            (bin_low + width).alias("bin_high"),
            F.coalesce("count", F.lit(0)).alias("n"),
        )
    )


def residual_density(predictions: DataFrame, n_points: int = 200) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate with Scott's bandwidth at ``n_points`` evenly spaced points.

    Residuals are pre-aggregated into narrow grid cells, so the kernel is evaluated per cell rather than per row.
    """
    df = filter_evaluable_predictions(predictions).select("run_id", "residual")
    bandwidth = F.stddev_samp("residual") * F.pow(F.count("*"), -0.2)
    run_stats = df.groupBy("run_id").agg(
        *_residual_range(), bandwidth.alias("bandwidth")
    )
    low = F.col("low")
    high = F.col("high")
    point = F.col("point")
    cell = F.floor(
        F.try_divide(F.col("residual") - low, F.col("bandwidth") * DENSITY_CELL)
    )
    cells = (
        Lookup(run_stats.filter((low < high) & (F.col("bandwidth") > 0)), "run_id")
        .attach(df, "inner")
        .groupBy("run_id", "low", "high", "bandwidth", cell.alias("cell"))
        .agg(F.count("*").alias("n"), F.avg("residual").alias("centre"))
    )
    kernel = normal_density(F.col("x"), F.col("centre"), F.col("bandwidth"))
    return (
        cells.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .withColumn(
            "x",
            F.when(point == n_points - 1, high).otherwise(
                low + point * ((high - low) / (n_points - 1))
            ),
        )
        .groupBy("run_id", "point", "x", "bandwidth")
        .agg((F.sum(F.col("n") * kernel) / F.sum("n")).alias("density"))
    )


def qq_points(predictions: DataFrame) -> DataFrame:
    """Return the exact 1st to 99th residual percentiles with the matching standard normal quantiles."""
    return exact_quantiles(
        filter_evaluable_predictions(predictions),
        ["run_id"],
        F.col("residual"),
        parts=100,
    ).select(
        "run_id",
        F.col("cut").cast("int").alias("percent"),
        normal_quantile(F.col("cut") / 100).alias("normal_quantile"),
        F.col("quantile").alias("residual_quantile"),
    )


def qq_fit(predictions: DataFrame) -> DataFrame:
    """Regress all sorted residuals on their normal scores, returning the least-squares line and correlation ``r``.

    The scores are Filliben's (1975) estimates of the medians of normal order statistics.
    """
    position, n = F.col("position"), F.col("n")
    probability = (
        F.when(position == n, F.pow(0.5, 1 / n))
        .when(position == 1, 1 - F.pow(0.5, 1 / n))
        .otherwise((position - 0.3175) / (n + 0.365))
    )
    has_variance = F.min("value") < F.max("value")
    correlation = F.try_divide(
        F.covar_pop("value", "score"), F.stddev_pop("value") * F.stddev_pop("score")
    )
    return (
        rank_values(
            filter_evaluable_predictions(predictions), ["run_id"], F.col("residual")
        )
        .filter(n >= 2)
        .withColumn("probability", probability)
        .withColumn("score", normal_quantile(F.col("probability")))
        .groupBy("run_id", "n")
        .agg(
            F.when(has_variance, F.regr_slope("value", "score"))
            .otherwise(0.0)
            .alias("slope"),
            F.avg("value").alias("intercept"),
            F.when(has_variance, F.least(correlation, F.lit(1.0))).alias("r"),
        )
    )


def scatter_sample(predictions: DataFrame, size: int = 300) -> DataFrame:
    """Return a deterministic sample of each run's posts, with ``axis_max`` computed over the full run."""
    df = filter_evaluable_predictions(predictions).select(
        "run_id", "id", "subreddit", "ups", "prediction", "residual"
    )
    axis_limits = df.groupBy("run_id").agg(
        F.max(F.greatest("ups", "prediction")).alias("axis_max")
    )
    sample = top_per_group(df.distinct(), ["run_id"], [F.md5("id"), "id"], size)
    return sample.drop("position").join(axis_limits, "run_id")


def top_features(
    coefficients: DataFrame | None, importances: DataFrame | None, k: int = 20
) -> DataFrame:
    """Return each run's top ``k`` signed coefficients and top ``k`` importances. One input may be None."""
    dfs = [
        df.select(
            "run_id",
            F.lit(kind).alias("kind"),
            "feature",
            F.col(kind).cast("double").alias("value"),
        )
        for kind, df in (("coefficient", coefficients), ("importance", importances))
        if df is not None
    ]
    finite_df = reduce(DataFrame.union, dfs).filter(is_finite(F.col("value")))
    return top_per_group(finite_df, ["run_id", "kind"], [F.desc("value"), "feature"], k)
