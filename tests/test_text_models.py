"""Tests comparing TF-IDF linear models with exact reference solutions."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from postsignal.models import broadcast_fit, chunked_fit
from postsignal.models.text import TextModel
from postsignal.operators import terms
from postsignal.operators.sizing import CHUNK_BYTES, MAX_SOLVER_FEATURES
from postsignal.plans.model_input import TrainTestSplit
from postsignal.queries.inputs import WORDS_ONLY_SETTINGS, read_cleaned_posts
from postsignal.session import session_defaults
from postsignal.settings import LinearSettings, VocabularySettings
from tests import brute_force
from tests.compare import assert_same_rows
from tests.odd_tables import STOP_WORDS


@pytest.fixture(scope="module")
def words(data_dir):
    return brute_force.build_tfidf_matrix(data_dir)


@pytest.fixture(scope="module")
def odd_split(spark, odd_dir):
    return TrainTestSplit.of(read_cleaned_posts(spark, odd_dir), WORDS_ONLY_SETTINGS)


def assert_outputs(predictions_df, expected, tolerance, column="prediction_log"):
    actual = predictions_df.select("id", column).toPandas().set_index("id")[column]
    assert sorted(actual.index) == sorted(expected.index)
    assert np.abs(actual - expected).max(skipna=False) < tolerance


@pytest.mark.parametrize(
    "base", [terms.HASH_BASE, np.uint64(1)], ids=["usual", "anagrams collide"]
)
def test_vocabulary_lookup_is_exact_regardless_of_hash_collisions(monkeypatch, base):
    monkeypatch.setattr(terms, "HASH_BASE", base)
    vocabulary = terms.TermTable(pa.table({"term": ["ab", "ba", "kelp", "é "]}))
    assert vocabulary.places(
        pa.array(["x", "ba", "klep", "ab", "é ", "ab\0"])[1:]
    ).tolist() == [1, -1, 0, 3, -1]


def test_ridge_without_intercept_and_with_multistage_aggregation(
    spark, odd_dir, odd_split, monkeypatch
):
    monkeypatch.setattr(broadcast_fit, "MERGE_BYTES", 1)
    tfidf_matrix = brute_force.build_tfidf_matrix(odd_dir)
    linear_settings = LinearSettings(alpha=3.0, fit_intercept=False)
    model = TextModel.fit(
        odd_split.training.repartition(9),
        STOP_WORDS,
        WORDS_ONLY_SETTINGS.vocabulary,
        linear_settings,
    )
    expected = tfidf_matrix.test_outputs(
        *brute_force.ridge(*tfidf_matrix.training(), 3.0, fit_intercept=False)
    )
    assert model.intercept == 0
    assert_outputs(model.predict(odd_split.test, ["id"]), expected, 0.02, "output")


@pytest.mark.parametrize(
    "linear", [LinearSettings("ridge", 10.0), LinearSettings("elasticnet", 0.1, 0.2)]
)
def test_fit_with_distributed_coefficients_matches_reference(
    odd_dir, odd_split, as_if_huge, linear
):
    tfidf_matrix = brute_force.build_tfidf_matrix(odd_dir)
    x, y = tfidf_matrix.training()
    model = TextModel.fit(
        odd_split.training, STOP_WORDS, WORDS_ONLY_SETTINGS.vocabulary, linear
    )
    expected = tfidf_matrix.test_outputs(
        *brute_force.fit_elastic_net(x, y, *linear.penalties(len(y)))
    )
    assert_outputs(model.predict(odd_split.test, ["id"]), expected, 0.01, "output")


def test_chunked_fit_on_word_and_char_ngrams_matches_reference(
    spark, odd_dir, odd_split
):
    tfidf_matrix = brute_force.build_tfidf_matrix(odd_dir, chars=True)
    with session_defaults(
        spark, {MAX_SOLVER_FEATURES.setting: "1", CHUNK_BYTES.setting: "300"}
    ):
        model = TextModel.fit(
            odd_split.training, STOP_WORDS, VocabularySettings(), LinearSettings()
        )
    expected = tfidf_matrix.test_outputs(
        *brute_force.ridge(*tfidf_matrix.training(), 1.0)
    )
    assert_outputs(model.predict(odd_split.test, ["id"]), expected, 0.03, "output")


def test_high_dimensional_fit_does_not_collect_vectors_to_driver(spark, monkeypatch):
    # Use synthetic text of random letters to produce many distinct n-grams.
    rng = np.random.default_rng(5)
    collected_sizes = []
    original_collect = RDD.collect
    rows = [
        (str(i), "".join(map(chr, rng.integers(97, 123, 1500))), rng.normal())
        for i in range(150)
    ]

    def collect_and_record_size(rdd):
        result = original_collect(rdd)
        collected_sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    posts_df = spark.createDataFrame(rows, "id string, body string, label double")
    model = TextModel.fit(posts_df, (), VocabularySettings(), LinearSettings())
    assert model.coefficients().count() > 350_000
    assert sum(collected_sizes) < 100_000


def test_chunked_fit_exchanges_coefficients_in_one_partition_per_core(
    spark, monkeypatch
):
    rows = [(str(i), f"kelp reef {i % 7}", float(i % 7)) for i in range(200)]
    posts_df = spark.createDataFrame(rows, "id string, body string, label double")
    partition_counts = []
    original_release = chunked_fit.DistributedVectorOps.release
    monkeypatch.setattr(
        chunked_fit.DistributedVectorOps,
        "release",
        lambda self: partition_counts.append(len(self.n_blocks))
        or original_release(self),
    )
    with session_defaults(
        spark, {MAX_SOLVER_FEATURES.setting: "1", CHUNK_BYTES.setting: "300"}
    ):
        model = TextModel.fit(
            posts_df, (), VocabularySettings(), LinearSettings(alpha=1e-6)
        )
    assert partition_counts == [spark.sparkContext.defaultParallelism]
    assert (
        max(
            abs(row.output - row.label)
            for row in model.predict(posts_df, ["label"]).collect()
        )
        < 1e-4
    )


def test_model_restored_from_disk_or_coefficients_reproduces_predictions(
    spark, odd_split, tmp_path
):
    model = TextModel.fit(
        odd_split.training, STOP_WORDS, VocabularySettings(), LinearSettings()
    )
    model.save(spark, str(tmp_path))
    expected_rows = model.predict(odd_split.test, ["id"]).collect()
    assert_same_rows(
        TextModel.load(spark, str(tmp_path)).predict(odd_split.test, ["id"]),
        expected_rows,
    )
    rebuilt_model = TextModel.from_coefficients(
        model.coefficients(), model.intercept, STOP_WORDS
    )
    assert_same_rows(rebuilt_model.predict(odd_split.test, ["id"]), expected_rows)


def test_fit_respects_vocabulary_settings(odd_split):
    vocabulary_settings = VocabularySettings(
        (2, 3), max_words=7, char_ngrams=(2, 2), max_chars=5
    )
    linear_settings = LinearSettings(max_iterations=2, allow_unconverged=True)
    model = TextModel.fit(
        odd_split.training, STOP_WORDS, vocabulary_settings, linear_settings
    )
    feature_names = [row.feature for row in model.coefficients().collect()]
    assert [len(name) for name in feature_names if name.startswith("char::")] == [
        len("char::ab")
    ] * 5
    assert [" " in name for name in feature_names if not name.startswith("char::")] == [
        True
    ] * 7


@pytest.mark.parametrize("kind", ["ridge", "lasso"])
@pytest.mark.parametrize(
    "bodies, labels",
    [
        (["", "", ""], [1.0, 2.0, 6.0]),
        (["kelp reef", "kelp", "reef"], [3.0] * 3),
        (["kelp"], [3.0]),
    ],
    ids=["no terms", "equal labels", "one post"],
)
def test_predicts_label_mean_for_degenerate_training_data(spark, kind, bodies, labels):
    posts_df = spark.createDataFrame(
        list(zip("abc", bodies, labels)), "id string, body string, label double"
    )
    model = TextModel.fit(posts_df, (), VocabularySettings(), LinearSettings(kind))
    assert_same_rows(
        model.predict(posts_df, []).select(F.round("output", 6)), [(3.0,)] * len(bodies)
    )


@pytest.mark.parametrize("kind", ["ridge", "lasso"])
def test_fit_raises_on_empty_training_set(odd_split, kind):
    with pytest.raises(ValueError, match="no training rows"):
        TextModel.fit(
            odd_split.training.limit(0), (), VocabularySettings(), LinearSettings(kind)
        )
