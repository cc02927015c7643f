"""The text baseline: a linear model on TF-IDF weights, max-abs scaled using the training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.models.broadcast_fit import fit_by_broadcast
from postsignal.models.chunked_fit import fit_in_chunks
from postsignal.models.searches import RegressionProblem
from postsignal.operators.batches import to_list_array, broadcast_element_at
from postsignal.operators.sizing import MAX_SOLVER_FEATURES
from postsignal.operators.terms import CharTerms, WordTerms, feature_name
from postsignal.operators.tfidf import TfidfBundle, Vocabulary, Weights
from postsignal.session import checkpoint
from postsignal.settings import LinearSettings, VocabularySettings
from postsignal.sources import files


@dataclass
class TextModel:
    """An intercept plus vocabularies whose tables hold each term's ``idf``, ``max_abs`` and ``coefficient``."""

    bundle: TfidfBundle
    intercept: float
    n_steps: int = 0

    @classmethod
    def fit(
        cls,
        posts: DataFrame,
        stop_words: Sequence[str],
        vocab_settings: VocabularySettings,
        linear_settings: LinearSettings,
    ) -> TextModel:
        """Fit ``label`` on the cleaned ``body`` of each post. Post ids must be unique."""
        return fit_text_models(
            posts,
            stop_words,
            vocab_settings,
            [RegressionProblem("label", linear_settings)],
        )[0]

    @classmethod
    def from_coefficients(
        cls, table: DataFrame, intercept: float, stop_words: Sequence[str]
    ) -> TextModel:
        """Build a model from a table with the schema returned by ``coefficients``, using the default n-gram sizes."""
        is_char = F.col("feature").startswith(CharTerms.prefix)
        vocabularies = []
        for terms, predicate in (
            (WordTerms(tuple(stop_words)), ~is_char),
            (CharTerms(), is_char),
        ):
            term = F.substr("feature", F.lit(len(terms.prefix) + 1)).alias("term")
            vocabularies.append(
                Vocabulary(
                    terms,
                    table.filter(predicate).select(
                        term, "idf", "max_abs", "coefficient"
                    ),
                )
            )
        return cls(TfidfBundle(vocabularies), intercept)

    def coefficients(self) -> DataFrame:
        """Return one row per term, with columns ``feature``, ``coefficient``, ``idf`` and ``max_abs``."""
        tables = [
            vocab.table.select(
                feature_name(vocab.terms, F.col("term")).alias("feature"),
                "coefficient",
                "idf",
                "max_abs",
            )
            for vocab in self.bundle
        ]
        return reduce(DataFrame.union, tables)

    def predict(self, posts: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, the in-vocabulary term count ``n_features``, and the prediction ``output``."""
        intercept = self.intercept

        def predict_batch(blocks: list[Weights], n_posts: int) -> list[np.ndarray]:
            n_features = sum(
                np.bincount(block.row, minlength=n_posts) for block in blocks
            )
            output = sum(
                np.bincount(block.row, _compute_contributions(block), n_posts)
                for block in blocks
            )
            return [n_features.astype(np.int32), output + float(intercept)]

        return self.bundle.derive(
            posts, keep, predict_batch, {"n_features": "int", "output": "double"}
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.bundle.save(f"{folder}/vocabularies")
        files.write_json(
            spark,
            f"{folder}/text.json",
            {"intercept": self.intercept, "n_steps": self.n_steps},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TextModel:
        return cls(
            TfidfBundle.load(spark, f"{folder}/vocabularies"),
            **files.read_json(spark, f"{folder}/text.json"),
        )


def fit_text_models(
    posts: DataFrame,
    stop_words: Sequence[str],
    vocab_settings: VocabularySettings,
    problems: Sequence[RegressionProblem],
) -> list[TextModel]:
    """Fit one model per problem, all sharing the same vocabularies.

    If the vocabularies are small and there are at most ``MAX_SOLVER_FEATURES`` coefficients in total, the driver
    broadcasts the coefficients to every task. That moves several copies through the driver in each of hundreds of
    steps, so larger fits keep their coefficients on the executors.
    """
    spark, models = posts.sparkSession, []
    bundle = TfidfBundle.fit(posts, stop_words, vocab_settings).numbered_throughout()
    if bundle.is_small and len(problems) * sum(
        vocab.size.rows for vocab in bundle
    ) <= MAX_SOLVER_FEATURES.of(spark):
        max_weights, solutions = fit_by_broadcast(posts, bundle, problems)
        fitted_columns = {
            "largest": broadcast_element_at(spark, max_weights, "term_index")
        }
        for solution in solutions:
            fitted_columns["coefficient"] = broadcast_element_at(
                spark, solution.coefficients, "term_index"
            )
            tables = [vocab.table.withColumns(fitted_columns) for vocab in bundle]
            models.append(
                TextModel(
                    _build_model_bundle(bundle, tables),
                    solution.intercept,
                    solution.n_steps,
                )
            )
    else:
        for problem in problems:
            coefficients_df, intercept, n_steps = fit_in_chunks(posts, bundle, problem)
            tables = [
                vocab.table.join(coefficients_df, "term_index") for vocab in bundle
            ]
            models.append(
                TextModel(_build_model_bundle(bundle, tables), intercept, n_steps)
            )
    return models


def predict_text_models(
    models: Sequence[TextModel], posts: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and an ``outputs`` array with one prediction per model.

    The models must share the same vocabularies. TF-IDF weights are computed only once per post.
    """
    intercepts = np.array([model.intercept for model in models])
    merged_vocabs = []
    for matching_vocabs in zip(*(model.bundle for model in models)):
        tables = (
            vocab.table.withColumn("model", F.lit(index))
            for index, vocab in enumerate(matching_vocabs)
        )
        ordered_coefficients = F.sort_array(
            F.collect_list(F.struct("model", "coefficient"))
        )["coefficient"].alias("coefficient")
        table = (
            reduce(DataFrame.union, tables)
            .groupBy("term", "idf", "max_abs")
            .agg(ordered_coefficients)
        )
        merged_vocabs.append(Vocabulary(matching_vocabs[0].terms, checkpoint(table)))

    def predict_batch(blocks: list[Weights], n_posts: int) -> list[pa.Array]:
        outputs = np.tile(intercepts, (n_posts, 1))
        for block in blocks:
            coefficients = (
                block.column("coefficient")
                .flatten()
                .to_numpy()
                .reshape(-1, len(intercepts))
            )
            np.add.at(outputs, block.row, coefficients * _scale_weights(block)[:, None])
        return [
            to_list_array(
                outputs.ravel(), np.repeat(np.arange(n_posts), len(intercepts)), n_posts
            )
        ]

    return TfidfBundle(merged_vocabs).derive(
        posts, keep, predict_batch, {"outputs": "array<double>"}
    )


def _build_model_bundle(bundle: TfidfBundle, tables: list[DataFrame]) -> TfidfBundle:
    """Build a model's vocabularies from fitted term tables.

    ``tables`` hold each term's ``coefficient`` and, in ``largest``, its maximum training weight before IDF is applied.
    """
    model_tables = (
        table.selectExpr("term", "idf", "idf * largest as max_abs", "coefficient")
        for table in tables
    )
    return TfidfBundle(
        [vocab.with_table(table) for vocab, table in zip(bundle, model_tables)]
    )


def _scale_weights(block: Weights) -> np.ndarray:
    max_abs = block.column("max_abs").to_numpy()
    return block.weight / np.where(max_abs == 0, 1.0, max_abs)


def _compute_contributions(block: Weights) -> np.ndarray:
    return block.column("coefficient").to_numpy() * _scale_weights(block)
