"""Batch inference: predict scores for new posts using saved models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.functions.numbers import from_target, to_target
from postsignal.models.boosting import BoostedTrees
from postsignal.models.linear import LinearModel
from postsignal.models.text import TextModel
from postsignal.operators.lines import clean_posts
from postsignal.operators.runs import NoFinishedRunError, latest_run
from postsignal.operators.sizing import deduplicate_by_id
from postsignal.operators.splits import labelled
from postsignal.operators.target_stats import KEYS
from postsignal.plans.model_input import FeatureSpec
from postsignal.plans.training import MEAN
from postsignal.plans.workspace import RunRecord, Workspace
from postsignal.settings import Settings
from postsignal.sources import files
from postsignal.sources.outputs import Output
from postsignal.sources.tables import read_stop_words, read_table, table_path
from postsignal.sources.versions import VersionStore

FEATURE_MODELS = ("gbdt", "embed")


@dataclass
class Scorer:
    """A fitted text baseline with its run ID and a flag for whether the target was log1p-transformed."""

    model: TextModel
    run_id: str
    log1p_target: bool

    @classmethod
    def from_archive(cls, spark: SparkSession, data_dir: str) -> Scorer | None:
        """Load the latest finished baseline from the ``runs`` and ``run_coefficients`` tables, if one exists."""
        run = latest_run(
            read_table(spark, data_dir, "runs").filter(
                F.col("model_type") == "baseline"
            )
        )
        if run is None:
            return None
        coefficients = read_table(spark, data_dir, "run_coefficients").filter(
            F.col("run_id") == run.run_id
        )
        stop_words = read_stop_words(spark, table_path(data_dir, "stop_words"))
        model = TextModel.from_coefficients(
            coefficients, run.intercept or 0.0, stop_words
        )
        return cls(model, run.run_id, run.log1p_target)

    @classmethod
    def from_workspace(cls, workspace: Workspace) -> Scorer:
        """Load the most recently trained text baseline from a workspace."""
        record = workspace.latest_run("baseline", "baseline_fallback").record
        model = TextModel.load(
            workspace.spark, f"{workspace.run_folder(record.run_id)}/model"
        )
        return cls(model, record.run_id, record.log1p_target)

    @classmethod
    def from_refit(cls, model_store: VersionStore) -> Scorer:
        """Load the latest model saved by ``refit``."""
        spark = model_store.spark
        folder = model_store.current_path()
        return cls(
            TextModel.load(spark, folder),
            **files.read_json(spark, f"{folder}/refit.json"),
        )

    def score(self, posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Score raw posts with unique IDs, without refitting. Posts with no in-vocabulary terms get the intercept."""
        return self.model.predict(clean_posts(posts), ["id", *keep]).select(
            "id",
            *keep,
            F.lit(self.run_id).alias("run_id"),
            "n_features",
            F.col("output").alias("prediction_log"),
            from_target(F.col("output"), self.log1p_target).alias("prediction"),
        )


@dataclass
class FeatureScorer:
    """A model trained on embeddings and meta features, with the run artifacts needed for inference."""

    model: BoostedTrees | LinearModel
    recipe: FeatureSpec
    log1p_target: bool

    @classmethod
    def from_run(cls, spark: SparkSession, run_folder: str) -> FeatureScorer:
        record = RunRecord.read(spark, run_folder)
        if record is None or record.model_type not in FEATURE_MODELS:
            raise NoFinishedRunError(
                f"{run_folder} holds no finished {' or '.join(FEATURE_MODELS)} run."
            )
        model_cls = (
            BoostedTrees
            if files.exists(spark, f"{run_folder}/model/trees.json")
            else LinearModel
        )
        model = model_cls.load(spark, f"{run_folder}/model")
        spec = FeatureSpec.load(spark, f"{run_folder}/features")
        return cls(model, spec, record.log1p_target)

    def features(self, posts: DataFrame, embeddings: DataFrame | None) -> DataFrame:
        """Deduplicate raw posts and build their features. Post counts are computed per batch, as in training."""
        return self.recipe.apply(clean_posts(deduplicate_by_id(posts)), embeddings)

    def score(self, posts: DataFrame, embeddings: DataFrame | None) -> DataFrame:
        """Deduplicate and score raw posts, adding one column per quantile model in the run."""
        if isinstance(self.model, BoostedTrees):
            outputs, output_names = self.model.outputs(
                posts.sparkSession, F.col("features")
            ), list(self.model.models)
        else:
            outputs, output_names = F.struct(
                self.model.output(F.col("features")).alias(MEAN)
            ), [MEAN]
        scores = {
            name: from_target(F.col("outputs")[name], self.log1p_target)
            for name in output_names
        }
        return (
            self.features(posts, embeddings)
            .withColumn("outputs", outputs)
            .select(
                "id",
                "has_embedding",
                *(f"{key}_target_mean" for key in KEYS),
                scores.pop(MEAN).alias("prediction"),
                F.col("outputs")[MEAN].alias("prediction_log"),
                *(score.alias(name) for name, score in scores.items()),
            )
        )


def explain(model: BoostedTrees, df: DataFrame) -> DataFrame:
    """Decompose ``prediction_log`` into ``base_value`` plus ``contributions``, whose metadata lists feature names."""
    spark = df.sparkSession
    features = F.col("features")
    return df.select(
        "id",
        model.outputs(spark, features)[MEAN].alias("prediction_log"),
        F.lit(model.models[MEAN].base_value()).alias("base_value"),
        model.contributions(spark, MEAN, features).alias(
            "contributions", metadata={"names": model.feature_names}
        ),
    )


def refit(
    posts: DataFrame,
    stop_words: Sequence[str],
    model_store: VersionStore,
    settings: Settings = Settings(),
) -> None:
    """Fit the text baseline on all labelled, cleaned posts with no holdout set, and save it for scoring."""
    spark = posts.sparkSession
    run_id = RunRecord.begin(spark, "refit", settings).run_id
    train_df = labelled(posts).withColumn(
        "label", to_target(F.col("ups"), settings.log1p_target)
    )
    model = TextModel.fit(train_df, stop_words, settings.vocabulary, settings.baseline)
    with model_store.add() as folder:
        model.save(spark, folder)
        files.write_json(
            spark,
            f"{folder}/refit.json",
            {"run_id": run_id, "log1p_target": settings.log1p_target},
        )


def score_posts(scorer: Scorer, posts: DataFrame, output: Output) -> DataFrame:
    """Deduplicate posts by ID, score them and write the predictions as Parquet."""
    return output.store(scorer.score(deduplicate_by_id(posts.select("id", "body"))))
