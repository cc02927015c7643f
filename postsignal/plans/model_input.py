"""Shared training inputs: the labelled train/test split, embeddings and the stacked feature table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.functions.numbers import to_target
from postsignal.models.encoder import (
    EncoderUnavailableError,
    SentenceEncoder,
    encode_posts,
)
from postsignal.operators.embeddings import (
    most_common_size,
    stacked_feature_names,
    filter_valid_embeddings,
    with_stacked_features,
)
from postsignal.operators.meta_features import (
    META_FEATURES,
    with_row_features,
    with_saved_meta_features,
)
from postsignal.operators.sizing import spread
from postsignal.operators.splits import stratified_split
from postsignal.operators.target_stats import KEYS, score_totals, with_key_features
from postsignal.plans.workspace import Workspace
from postsignal.session import checkpoint_to_parquet
from postsignal.settings import Settings
from postsignal.sources import files
from postsignal.sources.schemas import POST_COLUMNS, TABLES
from postsignal.sources.tables import empty_table

logger = logging.getLogger(__name__)


@dataclass
class TrainTestSplit:
    """Labelled posts with an ``is_test`` flag and the training target in ``label``."""

    rows: DataFrame

    @classmethod
    def of(cls, posts: DataFrame, settings: Settings) -> TrainTestSplit:
        label = to_target(F.col("ups"), settings.log1p_target)
        return cls(stratified_split(posts, settings.split).withColumn("label", label))

    @property
    def training(self) -> DataFrame:
        return self.rows.filter("not is_test")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("is_test")


@dataclass
class FeatureTable(TrainTestSplit):
    """A materialized split with a ``features`` array column and the corresponding feature ``names``."""

    names: list[str]
    has_embeddings: bool


class FeaturesUnavailableError(RuntimeError):
    """Raised when a model's training features cannot be computed for new posts."""


@dataclass
class FeatureSpec:
    """State needed to reproduce training features at inference time: per-key ``score_totals`` and the layout."""

    totals: dict[str, DataFrame]
    embedding_size: int
    needs_embeddings: bool

    @classmethod
    def of(cls, table: FeatureTable) -> FeatureSpec:
        totals = {key: score_totals(table.training, key) for key in KEYS}
        return cls(totals, len(table.names) - len(META_FEATURES), table.has_embeddings)

    def apply(self, posts: DataFrame, embeddings: DataFrame | None) -> DataFrame:
        """Add ``features``, ``has_embedding`` and the meta features to one batch of cleaned posts with unique ids."""
        if embeddings is None:
            if self.needs_embeddings:
                raise FeaturesUnavailableError(
                    "The model was trained on embeddings, but the new posts come without any."
                )
            embeddings = empty_table(posts.sparkSession, TABLES["post_embeddings"])
        elif (
            self.needs_embeddings
            and filter_valid_embeddings(embeddings, self.embedding_size).isEmpty()
        ):
            if (size := most_common_size(embeddings)) not in (0, self.embedding_size):
                raise FeaturesUnavailableError(
                    f"The model needs embeddings of {self.embedding_size} numbers, not {size}."
                )
        enriched_df = with_saved_meta_features(posts, self.totals)
        return with_stacked_features(
            enriched_df,
            embeddings if self.embedding_size else None,
            self.embedding_size,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        for key, totals in self.totals.items():
            totals.write.parquet(f"{folder}/{key}_totals")
        layout = {
            "embedding_size": self.embedding_size,
            "needs_embeddings": self.needs_embeddings,
        }
        files.write_json(
            spark,
            f"{folder}/features.json",
            {**layout, "names": stacked_feature_names(self.embedding_size)},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureSpec:
        if not files.exists(spark, f"{folder}/features.json"):
            raise FeaturesUnavailableError(f"There are no saved features at {folder}.")
        layout = files.read_json(spark, f"{folder}/features.json")
        totals = {key: spark.read.parquet(f"{folder}/{key}_totals") for key in KEYS}
        return cls(totals, layout["embedding_size"], layout["needs_embeddings"])


def stack_features(
    split: TrainTestSplit, embeddings: DataFrame | None, size: int
) -> DataFrame:
    """Add ``features`` to the split. Only test posts keep their ``body``, so most text is never shuffled."""
    enriched_df = with_row_features(split.rows).withColumn(
        "body", F.when(F.col("is_test"), F.col("body"))
    )
    stacked_df = with_stacked_features(with_key_features(enriched_df), embeddings, size)
    return stacked_df.select(
        *POST_COLUMNS, "is_test", "label", "has_embedding", "features"
    )


def feature_table(
    posts: DataFrame,
    split: TrainTestSplit,
    embeddings: DataFrame | None,
    size: int | None,
) -> FeatureTable:
    """Build and checkpoint the features for a split of ``posts``, and check whether any post has an embedding."""
    size = 0 if embeddings is None else size or most_common_size(embeddings)
    df = checkpoint_to_parquet(
        stack_features(split, embeddings if size else None, size), "features"
    )
    # Checking the checkpoint is almost always enough. The join covers unlabelled posts, which it excludes.
    embeddings_missing = not size or (
        df.filter("has_embedding").isEmpty()
        and filter_valid_embeddings(embeddings, size).join(posts, "id").isEmpty()
    )
    if embeddings_missing:
        logger.warning(
            "No post has a usable embedding; only the meta features are available."
        )
    return FeatureTable(
        df, stacked_feature_names(size), has_embeddings=not embeddings_missing
    )


def encode(
    workspace: Workspace,
    posts: DataFrame,
    encoder: SentenceEncoder,
    normalise: bool = False,
) -> DataFrame:
    """Embed cleaned posts and write the vectors to the default location used by ``find_embeddings``."""
    return workspace.output("embeddings").store(
        encode_posts(spread(posts), encoder, normalise)
    )


def find_embeddings(workspace: Workspace, path: str | None = None) -> DataFrame | None:
    """Read ``id`` and ``embedding`` from Parquet at ``path`` (default: latest in the workspace); None if absent."""
    if path is None and (latest_version := workspace.output("embeddings").newest()):
        path = latest_version.path
    if path is None or not files.glob_exists(workspace.spark, path):
        return None
    return workspace.spark.read.parquet(path).select("id", "embedding")


@dataclass(frozen=True)
class EmbeddingSource:
    """Source of training embeddings. Precedence: a stored table, an encoder, then the workspace's embeddings."""

    path: str | None = None
    load_encoder: Callable[[], SentenceEncoder] | None = None
    normalise: bool = False

    def obtain(
        self, workspace: Workspace, posts: DataFrame
    ) -> tuple[DataFrame | None, list[str]]:
        """Return the embeddings, or None, and a warning for each configured source that is unavailable."""
        warnings = []
        if self.path or not self.load_encoder:
            stored_embeddings = find_embeddings(workspace, self.path)
            if stored_embeddings is not None or not self.path:
                return stored_embeddings, warnings
            warnings.append(f"There are no embeddings at {self.path}.")
        if self.load_encoder:
            try:
                return (
                    encode(workspace, posts, self.load_encoder(), self.normalise),
                    warnings,
                )
            except EncoderUnavailableError as error:
                warnings.append(str(error))
        return None, warnings
