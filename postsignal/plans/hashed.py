"""Feature hashing jobs that need no vocabulary: write hashed features, then fit boosted trees on raw scores."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.models.boosting import BoostedTrees
from postsignal.models.losses import SquaredError
from postsignal.operators.hashing import as_sparse_rows, hashed_features
from postsignal.operators.lines import to_typed_posts
from postsignal.operators.metrics import error_aggregates
from postsignal.operators.splits import hash_split
from postsignal.plans.publishing import export_sample
from postsignal.plans.training import MEAN
from postsignal.settings import Settings
from postsignal.sources import files
from postsignal.sources.dumps import read_source
from postsignal.sources.outputs import Output
from postsignal.sources.tables import store

# The leading underscore makes Parquet readers skip this file.
MANIFEST = "_manifest.json"


class HashedRun(NamedTuple):
    folder: str
    metrics: dict[str, float | None]
    predictions: DataFrame


def preprocess_hashed(
    spark: SparkSession, source: str, output: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute hashed features for the Parquet or JSON Lines posts at ``source`` and overwrite ``output``."""
    posts = to_typed_posts(
        read_source(spark, source, settings.crawl_time), settings.columns
    )
    features = hashed_features(posts, settings.hash_slots)
    with Output(spark, output).replace() as folder:
        features.write.parquet(folder)
        files.write_json(
            spark, f"{folder}/{MANIFEST}", {"hash_slots": settings.hash_slots}
        )
    return spark.read.schema(features.schema).parquet(output)


def train_hashed(
    spark: SparkSession,
    features_path: str,
    output: str,
    sample_path: str | None = None,
    settings: Settings = Settings(),
) -> HashedRun:
    """Train on the ``preprocess_hashed`` output at ``features_path`` and overwrite the model at ``output``.

    Test predictions and metrics are saved with the model. If ``sample_path`` is set, a CSV sample is exported there.
    """
    if not files.exists(spark, f"{features_path}/{MANIFEST}"):
        raise FileNotFoundError(f"No hashed features at {features_path}")
    manifest = files.read_json(spark, f"{features_path}/{MANIFEST}")
    labelled_df = spark.read.parquet(features_path).filter("label is not null")
    split_df = hash_split(
        as_sparse_rows(labelled_df, manifest["hash_slots"]), settings.split
    )
    tree_params = settings.hashed_trees
    model = BoostedTrees.fit(
        split_df.filter("not is_test"),
        {MEAN: (SquaredError(), tree_params.n_trees)},
        tree_params,
    )
    prediction = model.outputs(spark, F.col("features"))[MEAN].alias("prediction")
    with Output(spark, output).replace() as folder:
        model.save(spark, f"{folder}/model")
        predictions = store(
            split_df.filter("is_test").select("id", "label", prediction),
            f"{folder}/predictions",
        )
        errors = (
            predictions.selectExpr("label - prediction as residual")
            .agg(*error_aggregates())
            .first()
        )
        metrics = {"rmse": errors.rmse, "mae": errors.mae, "test_count": errors.n}
        files.write_json(spark, f"{folder}/metrics.json", metrics)
    predictions = spark.read.schema(predictions.schema).parquet(f"{output}/predictions")
    if sample_path:
        export_sample(predictions, Output(spark, sample_path))
    return HashedRun(output, metrics, predictions)
