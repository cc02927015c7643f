"""Feature drift between a model's training data and new data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each distribution is approximated by this many quantiles, with a relative rank error of at most 1/SKETCH_ACCURACY.
# The combined error of the two CDFs is then at most 0.0012.
N_QUANTILES = 1000
SKETCH_ACCURACY = 10_000


def compute_feature_drift(
    train_df: DataFrame, new_df: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Compute both datasets' row counts and exact means, and their ``distance``, per element of ``features``.

    ``distance`` is the Kolmogorov-Smirnov statistic, the largest difference between the two CDFs. It is estimated
    from quantile sketches, so each dataset is read once and no raw values are shuffled. An empty dataset gives nulls.
    """
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / N_QUANTILES}d' for i in range(N_QUANTILES))})"
    )
    quantiles = F.percentile_approx("value", probabilities, SKETCH_ACCURACY)
    summary = train_df.sparkSession.range(1).select(
        F.posexplode(F.lit(list(names))).alias("feature_index", "feature")
    )
    for dataset, df in (("train", train_df), ("new", new_df)):
        grouped = df.select(
            F.posexplode("features").alias("feature_index", "value")
        ).groupBy("feature_index")
        aggs = (
            F.count("*").alias(f"n_{dataset}"),
            F.avg("value").alias(f"mean_{dataset}"),
            quantiles.alias(dataset),
        )
        summary = summary.join(grouped.agg(*aggs), "feature_index", "left").fillna(
            0, f"n_{dataset}"
        )

    summary_cols = [
        "feature",
        "feature_index",
        "n_train",
        "n_new",
        "mean_train",
        "mean_new",
    ]
    points = summary.select(
        *summary_cols,
        F.posexplode_outer(F.concat("train", "new")).alias("place", "value"),
    )
    step = F.signum(F.col("place") + 0.5 - N_QUANTILES)
    cdf_diff = (
        F.abs(F.sum(step).over(Window.partitionBy("feature_index").orderBy("value")))
        / N_QUANTILES
    )
    return (
        points.withColumn("gap", cdf_diff)
        .groupBy(summary_cols)
        .agg(F.max("gap").alias("distance"))
    )
