"""Evaluate, repair and calibrate quantile predictions."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsignal.functions.numbers import ceil_fraction, is_finite
from postsignal.operators.lookup import Lookup
from postsignal.operators.ranking import kth_smallest

QUANTILE_PREFIX = "prediction_alpha_"


def quantile_column(level: float) -> str:
    """Return a level's column name, e.g. ``prediction_alpha_0p10`` for 0.1. Decimals beyond two are preserved."""
    decimals = f"{level:.12f}".partition(".")[2].rstrip("0").ljust(2, "0")
    return f"{QUANTILE_PREFIX}0p{decimals}"


def quantile_levels(predictions: DataFrame) -> list[float]:
    """Return the quantile levels parsed from the column names, in ascending order."""
    suffixes = (
        name.removeprefix(QUANTILE_PREFIX)
        for name in predictions.columns
        if name.startswith(QUANTILE_PREFIX)
    )
    return sorted(float(suffix.replace("p", ".")) for suffix in suffixes)


def interval_levels(levels: Sequence[float]) -> list[tuple[float, float]]:
    """Pair levels into (lower, upper) intervals, outermost first. With an odd count, the middle level is omitted."""
    sorted_levels = sorted(levels)
    return [
        (sorted_levels[i], sorted_levels[-1 - i])
        for i in range(len(sorted_levels) // 2)
    ]


def _interval_bounds(lower: float, upper: float) -> tuple[Column, Column]:
    return F.col(quantile_column(lower)), F.col(quantile_column(upper))


def _has_interval(lower: float, upper: float) -> Column:
    low, high = _interval_bounds(lower, upper)
    return F.col("ups").isNotNull() & is_finite(low) & is_finite(high)


def coverage(lower: float, upper: float) -> Column:
    """Aggregate the fraction of scores within the interval (inclusive), over rows with a score and finite bounds."""
    is_covered = F.col("ups").between(*_interval_bounds(lower, upper))
    return F.avg(F.when(_has_interval(lower, upper), is_covered.cast("int"))).alias(
        "coverage"
    )


def interval_coverage(
    predictions: DataFrame, intervals: Sequence[tuple[float, float]]
) -> DataFrame:
    """Compute coverage, quantile crossings and mean width per run and interval, without repairing the bounds."""

    def summarise(lower: float, upper: float) -> DataFrame:
        low, high = _interval_bounds(lower, upper)
        return (
            predictions.filter(_has_interval(lower, upper))
            .groupBy("run_id")
            .agg(
                F.lit(lower).alias("lower_level"),
                F.lit(upper).alias("upper_level"),
                F.count("*").alias("n"),
                coverage(lower, upper),
                F.count_if(low > high).alias("n_crossed"),
                F.avg(high - low).alias("mean_width"),
            )
        )

    return reduce(DataFrame.union, (summarise(*interval) for interval in intervals))


def quantile_calibration(predictions: DataFrame) -> DataFrame:
    """Compute the fraction of scores at or below the quantile, and the pinball loss, per run and level."""
    level_structs = [
        F.struct(
            F.lit(level).alias("level"), F.col(quantile_column(level)).alias("quantile")
        )
        for level in quantile_levels(predictions)
    ]
    residual = F.col("ups") - F.col("quantile")
    level = F.col("level")
    return (
        predictions.dropna(subset="ups")
        .select("run_id", "ups", F.inline(F.array(*level_structs)))
        .filter(is_finite(F.col("quantile")))
        .groupBy("run_id", "level")
        .agg(
            F.count("*").alias("n"),
            F.avg((residual <= 0).cast("int")).alias("share_below"),
            F.avg(F.greatest(level * residual, (level - 1) * residual)).alias(
                "pinball_loss"
            ),
        )
    )


def repair_quantiles(predictions: DataFrame) -> DataFrame:
    """Sort each post's quantiles, clip negatives to 0 and flag the changes. Drop rows with non-finite quantiles."""
    quantile_cols = [quantile_column(level) for level in quantile_levels(predictions)]
    raw_quantiles = F.array(*quantile_cols)
    sorted_quantiles = F.sort_array(raw_quantiles)
    df = predictions.select("run_id", "id", *quantile_cols)
    for name in quantile_cols:
        df = df.filter(is_finite(F.col(name)))
    return df.distinct().select(
        "run_id",
        "id",
        *(
            F.greatest(sorted_quantiles[i], F.lit(0.0)).alias(name)
            for i, name in enumerate(quantile_cols)
        ),
        (raw_quantiles != sorted_quantiles).alias("was_crossed"),
        (F.array_min(raw_quantiles) < 0).alias("was_clipped"),
    )


def conformal_intervals(
    predictions: DataFrame, lower: float = 0.1, upper: float = 0.9
) -> DataFrame:
    """Widen or narrow each run's intervals by the ``margin`` that achieves their nominal coverage.

    This is conformalised quantile regression (Romano, Patterson and Candes, 2019). Half of the posts,
    selected by ID hash, form the calibration set; the held-out half is returned. A run with too few
    calibration posts produces no rows.
    """
    low, high = _interval_bounds(lower, upper)
    target = Fraction(str(upper)) - Fraction(str(lower))
    df = (
        predictions.filter(_has_interval(lower, upper))
        .select("run_id", "id", "ups", low, high)
        .distinct()
    )
    score = F.greatest(low - F.col("ups"), F.col("ups") - high)
    margin = F.col("margin")
    is_calibration = F.md5("id") < "8"
    margins = kth_smallest(
        df.filter(is_calibration),
        ["run_id"],
        score,
        lambda n: ceil_fraction(n + 1, target),
        "margin",
    )
    held_out = Lookup(margins.select("run_id", "margin"), "run_id").attach(
        df.filter(~is_calibration), "inner"
    )
    return held_out.select(
        "run_id",
        "id",
        margin,
        (low - margin).alias("lower_bound"),
        (high + margin).alias("upper_bound"),
        (score <= margin).alias("covered"),
    )
