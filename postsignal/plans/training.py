"""Training jobs. Each splits the cleaned posts, fits a model, and stores a run with its test predictions."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.functions.numbers import from_target
from postsignal.models.boosting import BoostedTrees
from postsignal.models.linear import LinearModel
from postsignal.models.losses import Pinball, SquaredError
from postsignal.models.text import TextModel
from postsignal.operators.intervals import (
    interval_levels,
    quantile_column,
    quantile_levels,
)
from postsignal.operators.metrics import run_metrics
from postsignal.plans.model_input import (
    FeatureSpec,
    FeatureTable,
    TrainTestSplit,
    feature_table,
)
from postsignal.plans.workspace import Run, RunRecord, Workspace, timestamp
from postsignal.session import run_concurrently
from postsignal.settings import Settings, TreeSettings
from postsignal.sources import files
from postsignal.sources.schemas import POST_COLUMNS
from postsignal.sources.tables import read_stored_table, write_table

logger = logging.getLogger(__name__)

# Key of the squared-error (mean) model in BoostedTrees.
MEAN = "mean"

Model = TextModel | LinearModel | BoostedTrees | FeatureSpec


@dataclass
class FitResult:
    """Fitted models keyed by output folder, their test predictions, and any coefficient or importance tables."""

    models: dict[str, Model]
    predictions: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)


def train_baseline(
    workspace: Workspace,
    posts: DataFrame,
    stop_words: Sequence[str],
    settings: Settings = Settings(),
) -> Run:
    """Train a ridge, lasso or elastic net model on word and character TF-IDF features."""
    record = RunRecord.begin(workspace.spark, "baseline", settings)
    return _store_run(
        workspace,
        record,
        fit_text(TrainTestSplit.of(posts, settings), stop_words, settings),
    )


def train_embedding_model(
    workspace: Workspace,
    posts: DataFrame,
    embeddings: DataFrame | None,
    stop_words: Sequence[str],
    settings: Settings = Settings(),
) -> Run:
    """Train an elastic net or boosted trees on embeddings and meta features.

    Falls back to the text baseline if no embeddings are available.
    """
    record = RunRecord.begin(workspace.spark, "embed", settings)
    split = TrainTestSplit.of(posts, settings)
    if embeddings is not None:
        table = feature_table(posts, split, embeddings, settings.embedding_size)
        if table.has_embeddings:
            return _store_run(
                workspace, record, fit_embedding_regressor(table, settings)
            )
    logger.warning("Without embeddings, training falls back on the text baseline.")
    record = RunRecord.begin(workspace.spark, "baseline_fallback", settings)
    return _store_run(workspace, record, fit_text(split, stop_words, settings))


def train_gbdt(
    workspace: Workspace,
    posts: DataFrame,
    embeddings: DataFrame | None,
    settings: Settings = Settings(),
) -> Run:
    """Train boosted trees for the mean and each quantile on meta features and any available embeddings."""
    record = RunRecord.begin(workspace.spark, "gbdt", settings)
    table = feature_table(
        posts, TrainTestSplit.of(posts, settings), embeddings, settings.embedding_size
    )
    return _store_run(
        workspace,
        record,
        fit_trees(table, settings.trees, settings, settings.quantiles),
    )


def train_ensemble(
    workspace: Workspace,
    posts: DataFrame,
    embeddings: DataFrame | None,
    stop_words: Sequence[str],
    settings: Settings = Settings(),
) -> Run:
    """Train the text, embedding and tree models on the same split and average their predicted scores.

    Without embeddings, the embedding model falls back to the text baseline, as in ``train_embedding_model``.
    """
    spark = workspace.spark
    record = RunRecord.begin(workspace.spark, "ensemble", settings)
    split = TrainTestSplit.of(posts, settings)

    def fit_feature_models() -> dict[str, FitResult]:
        table = feature_table(posts, split, embeddings, settings.embedding_size)
        embedding_fits = (
            {"embed": fit_embedding_regressor(table, settings)}
            if table.has_embeddings
            else {}
        )
        return {**embedding_fits, "gbdt": fit_trees(table, settings.trees, settings)}

    text_fit, feature_fits = run_concurrently(
        spark, partial(fit_text, split, stop_words, settings), fit_feature_models
    )
    return _store_run(
        workspace,
        record,
        _build_ensemble({"baseline": text_fit, "embed": text_fit, **feature_fits}),
    )


def fit_text(
    split: TrainTestSplit, stop_words: Sequence[str], settings: Settings
) -> FitResult:
    model = TextModel.fit(
        split.training, stop_words, settings.vocabulary, settings.baseline
    )
    predictions = _build_predictions(
        model.predict(split.test, POST_COLUMNS), F.col("output"), settings
    )
    return FitResult(
        {"model": model}, predictions, {"coefficients": model.coefficients()}
    )


def fit_embedding_regressor(table: FeatureTable, settings: Settings) -> FitResult:
    if settings.embedding_regressor == "trees":
        return fit_trees(table, settings.embedding_trees, settings)
    model = LinearModel.fit(table.training, len(table.names), settings.embedding_linear)
    predictions = _build_predictions(
        table.test, model.output(F.col("features")), settings
    )
    return FitResult({"model": model, "features": FeatureSpec.of(table)}, predictions)


def fit_trees(
    table: FeatureTable,
    trees: TreeSettings,
    settings: Settings,
    levels: Sequence[float] = (),
) -> FitResult:
    """Fit boosted trees for the mean and for each quantile in ``levels``."""
    spark = table.rows.sparkSession
    quantiles = {
        quantile_column(level): (Pinball(level), settings.quantile_trees)
        for level in sorted(levels)
    }
    model = BoostedTrees.fit(
        table.training,
        {MEAN: (SquaredError(), trees.n_trees), **quantiles},
        trees,
        table.names,
    )
    scored = table.test.withColumn("outputs", model.outputs(spark, F.col("features")))
    quantile_cols = (
        from_target(F.col("outputs")[name], settings.log1p_target).alias(name)
        for name in quantiles
    )
    predictions = _build_predictions(
        scored, F.col("outputs")[MEAN], settings, *quantile_cols
    )
    importances = _feature_importances(spark, model, table.names)
    return FitResult(
        {"model": model, "features": FeatureSpec.of(table)},
        predictions,
        {"importances": importances},
    )


def _build_predictions(
    test_df: DataFrame, output: Column, settings: Settings, *extra_cols: Column
) -> DataFrame:
    prediction = from_target(F.col("prediction_log"), settings.log1p_target).alias(
        "prediction"
    )
    return test_df.withColumn("prediction_log", output).select(
        *POST_COLUMNS, prediction, "prediction_log", *extra_cols
    )


def _feature_importances(
    spark: SparkSession, model: BoostedTrees, names: list[str]
) -> DataFrame:
    """Rank features by their split count in the mean model, in descending order."""
    split_counts = model.split_counts(MEAN, len(names))
    table = pa.table(
        {
            "feature": names,
            "feature_index": range(len(names)),
            "importance": split_counts,
        }
    )
    ranked = table.sort_by([("importance", "descending")]).append_column(
        "position", pa.arange(1, len(names) + 1)
    )
    return spark.createDataFrame(
        ranked, "feature string, feature_index int, importance long, position int"
    ).coalesce(1)


def _build_ensemble(members: Mapping[str, FitResult]) -> FitResult:
    columns = [f"prediction_{member}" for member in members]
    first, *others = (
        fit.predictions.withColumnRenamed("prediction", c)
        for c, fit in zip(columns, members.values())
    )
    joined = reduce(
        lambda left, right: left.join(right, "id"),
        (
            predictions.select("id", column)
            for predictions, column in zip(others, columns[1:])
        ),
        first.select(*POST_COLUMNS, columns[0]),
    )
    models = {f"model/{member}": fit.models["model"] for member, fit in members.items()}
    models["features"] = members["gbdt"].models["features"]
    return FitResult(
        models, joined.withColumn("prediction", sum(map(F.col, columns)) / len(columns))
    )


def _store_run(workspace: Workspace, record: RunRecord, fit: FitResult) -> Run:
    """Write the run's artifacts, then save its record, so it only becomes the latest run once complete."""
    spark = workspace.spark
    folder = workspace.run_folder(record.run_id)

    def write(name: str, df: DataFrame, file_format: str = "csv") -> None:
        with_run_id = df.select(F.lit(record.run_id).alias("run_id"), "*")
        record.tables[name] = write_table(with_run_id, f"{folder}/{name}", file_format)

    def predict_and_evaluate() -> None:
        write("predictions", fit.predictions, "parquet")
        record.metrics = run_metrics(
            read_stored_table(spark, record.tables["predictions"])
        )
        files.write_json(spark, f"{folder}/metrics.json", record.metrics)

    save_tasks = (
        partial(model.save, spark, f"{folder}/{name}")
        for name, model in fit.models.items()
    )
    run_concurrently(
        spark,
        predict_and_evaluate,
        *save_tasks,
        *(partial(write, *table) for table in fit.tables.items()),
    )
    linear_models = {
        name: model
        for name, model in fit.models.items()
        if isinstance(model, TextModel | LinearModel)
    }
    record.solver_steps = {name: model.n_steps for name, model in linear_models.items()}
    record.intervals = interval_levels(quantile_levels(fit.predictions))
    record.finished_at = timestamp()
    workspace.save_record(record)
    return workspace.open_run(record)
