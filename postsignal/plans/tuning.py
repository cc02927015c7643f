"""Hyperparameter tuning for the ridge penalty strength and the number of trees."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsignal.functions.numbers import from_target, to_target
from postsignal.models.boosting import BoostedTrees
from postsignal.models.losses import SquaredError
from postsignal.models.searches import RegressionProblem
from postsignal.models.text import fit_text_models, predict_text_models
from postsignal.operators.ranking import exact_median
from postsignal.plans.model_input import FeatureTable, TrainTestSplit
from postsignal.plans.training import MEAN
from postsignal.session import checkpoint_to_parquet
from postsignal.settings import Settings, TreeSettings

TARGETS = {True: "log_label", False: "raw_label"}


def sweep_ridge(
    split: TrainTestSplit,
    stop_words: Sequence[str],
    alphas: Sequence[float],
    settings: Settings,
) -> DataFrame:
    """Compute ridge test errors for each alpha on both the log and raw targets, reusing one feature matrix.

    ``target_rmse`` is on the scale of the training target, so ``is_best`` is determined per target.
    ``median_ae`` is always on the original score scale.
    """
    labels = {name: to_target(F.col("ups"), log1p) for log1p, name in TARGETS.items()}
    param_grid = list(product(alphas, TARGETS))
    ridge = replace(settings.baseline, kind="ridge")
    problems = [
        RegressionProblem(TARGETS[log1p], replace(ridge, alpha=alpha))
        for alpha, log1p in param_grid
    ]
    models = fit_text_models(
        split.training.withColumns(labels), stop_words, settings.vocabulary, problems
    )

    def build_error_struct(output: Column, alpha: float, log1p: bool) -> Column:
        return F.struct(
            F.lit(float(alpha)).alias("alpha"),
            F.lit(log1p).alias("log1p_target"),
            (to_target(F.col("ups"), log1p) - output).alias("target_error"),
            F.abs(F.col("ups") - from_target(output, log1p)).alias("abs_error"),
        )

    post_errors = F.array(
        *(
            build_error_struct(F.col("outputs")[i], *params)
            for i, params in enumerate(param_grid)
        )
    )
    errors = checkpoint_to_parquet(
        predict_text_models(models, split.test, ["ups"]).select(F.inline(post_errors)),
        "sweep",
    )
    keys = ["alpha", "log1p_target"]
    rank_window = Window.partitionBy("log1p_target").orderBy(
        "target_rmse", F.desc("alpha")
    )
    return (
        errors.groupBy(keys)
        .agg(
            F.lit(split.training.count()).cast("long").alias("n_train"),
            F.count("*").alias("n_test"),
            F.sqrt(F.avg(F.col("target_error") ** 2)).alias("target_rmse"),
        )
        .join(exact_median(errors, keys, F.col("abs_error"), "median_ae"), keys)
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def learning_curve(table: FeatureTable, tree_settings: TreeSettings) -> DataFrame:
    """Compute the training and test RMSE at each boosting iteration, from zero trees to the full model."""
    model = BoostedTrees.fit(
        table.training, {MEAN: (SquaredError(), tree_settings.n_trees)}, tree_settings
    )
    train_errors = model.staged_errors(MEAN, table.training).toDF(
        "n_trees", "n_train", "train_rmse"
    )
    test_errors = model.staged_errors(MEAN, table.test).toDF(
        "n_trees", "n_test", "test_rmse"
    )
    return train_errors.join(test_errors, "n_trees").select(
        "n_trees", "n_train", "n_test", "train_rmse", "test_rmse"
    )
