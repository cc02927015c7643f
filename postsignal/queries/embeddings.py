"""Queries for post embeddings and the feature vectors built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.models.encoder import OnnxEncoder
from postsignal.operators.embeddings import (
    validate_embeddings,
    mean_pool_embeddings,
    stacked_feature_names,
    mean_pool_unit_embeddings,
)
from postsignal.plans import model_input
from postsignal.plans.workspace import Workspace
from postsignal.queries.inputs import (
    DEFAULT_SETTINGS,
    read_cleaned_posts,
    read_raw_posts,
    read_stored_embeddings,
)
from postsignal.sources import files
from postsignal.sources.tables import read_table


def encode_post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store an L2-normalised embedding for each cleaned post.

    Uses the ONNX encoder in ``<data_dir>/encoder`` if present, otherwise mean-pools vectors from ``token_vectors``.
    """
    workspace = Workspace.scratch(spark)
    posts = read_cleaned_posts(spark, data_dir)
    if files.exists(spark, f"{data_dir}/encoder"):
        return model_input.encode(
            workspace,
            posts,
            OnnxEncoder.load(spark, f"{data_dir}/encoder"),
            normalise=True,
        )
    pooled = mean_pool_unit_embeddings(
        posts,
        read_table(spark, data_dir, "token_vectors"),
        DEFAULT_SETTINGS.embedding_size,
    )
    return workspace.output("embeddings").store(pooled)


def mean_pooled_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store each post's mean-pooled embedding, which is null if it has no in-vocabulary tokens."""
    token_vectors = read_table(spark, data_dir, "token_vectors")
    pooled = mean_pool_embeddings(
        read_cleaned_posts(spark, data_dir),
        token_vectors,
        DEFAULT_SETTINGS.embedding_size,
    )
    return Workspace.scratch(spark).output("embeddings").store(pooled)


def embedding_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each post's stored embedding, with its L2 norm and unit vector if valid."""
    return validate_embeddings(
        read_raw_posts(spark, data_dir),
        read_stored_embeddings(spark, data_dir),
        DEFAULT_SETTINGS.embedding_size,
    )


def stack_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each labelled post's embedding and meta features into an array with ``names`` in its metadata."""
    split = model_input.TrainTestSplit.of(
        read_cleaned_posts(spark, data_dir), DEFAULT_SETTINGS
    )
    dim = DEFAULT_SETTINGS.embedding_size
    return model_input.stack_features(
        split, read_stored_embeddings(spark, data_dir), dim
    ).select(
        "id",
        "is_test",
        "has_embedding",
        F.col("label").alias("label_log"),
        F.col("features").alias(
            "features", metadata={"names": stacked_feature_names(dim)}
        ),
    )
