"""Tests for held-out accuracy of the models on embeddings, meta features and hashed features."""

from threading import Lock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from postsignal.models import linear
from postsignal.models.boosting_fit import fit_trees
from postsignal.operators.drift import compute_feature_drift
from postsignal.queries import chains
from postsignal.queries.embeddings_sql import MEAN_POOLED_EMBEDDINGS, STACKED_FEATURES
from postsignal.queries.features_sql import HASH_SPLIT
from postsignal.queries.ingestion_sql import FILE_AUDIT, NEWEST_CRAWLS
from postsignal.queries.inputs_sql import CLEANED_POSTS, SPLIT
from postsignal.settings import LinearSettings
from tests import brute_force
from tests.brute_force import rmse
from tests.compare import run_sql

xfail_narrow_intervals = pytest.mark.xfail(
    reason="200 trees on 80 features overfit 2,800 posts: their 80% interval holds 65% of the test posts.",
    raises=AssertionError,
    strict=True,
)


@pytest.fixture(scope="module")
def stacked(data_dir):
    return brute_force.build_stacked_matrix(data_dir)


@pytest.fixture(scope="module")
def exact_net(stacked):
    return stacked.test_outputs(
        *brute_force.fit_elastic_net(*stacked.training(), l1=0.01, l2=0.09)
    )


def held_out(result_df, matrix):
    predictions = result_df.toPandas().set_index("id").sort_index()
    assert predictions.ups.equals(matrix.posts.ups[matrix.is_test].sort_index())
    assert np.isfinite(predictions.filter(like="prediction")).all(axis=None)
    return predictions


def relative_rmse(posts, log_predictions, matrix):
    return rmse(np.log1p(posts.ups) - log_predictions) / rmse(
        np.log1p(posts.ups) - matrix.training()[1].mean()
    )


def rank_correlation(first, second):
    return pd.DataFrame({"first": first, "second": second}).rank().corr().iloc[0, 1]


def pinball_loss(errors, level):
    return np.maximum(level * errors, (level - 1) * errors).mean()


@pytest.mark.parametrize("one_pass_features", [2048, 1])
def test_dense_elastic_net_matches_reference_with_and_without_normal_equations(
    spark, monkeypatch, one_pass_features
):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60, 5)) * [1, 2, 0.5, 3, 1]
    y = x @ [1, -2, 0, 0.5, 0] + rng.normal(size=60)
    monkeypatch.setattr(linear, "MAX_ONE_PASS_FEATURES", one_pass_features)
    df = spark.createDataFrame(pa.table({"label": y, "features": list(x)}))
    model = linear.LinearModel.fit(
        df, 5, LinearSettings("elasticnet", 0.4, 0.5, tolerance=1e-6)
    )
    weights, intercept = brute_force.fit_elastic_net(x, y, 0.2, 0.2)
    assert [*model.coefficients, model.intercept] == pytest.approx(
        [*weights, intercept], abs=1e-4
    )


def test_drift_is_null_without_new_posts(spark):
    df = spark.createDataFrame([([1.0],)], "features array<double>")
    assert compute_feature_drift(df, df.limit(0), ["only"]).collect() == [
        ("only", 0, 1, 0, 1.0, None, None)
    ]


def test_baseline_pipeline_row_counts_and_metrics_match_reference(spark, small_dir):
    (row,) = chains.end_to_end_baseline(spark, small_dir).collect()
    audit, crawls = (
        run_sql(sql, small_dir).to_pandas() for sql in (FILE_AUDIT, NEWEST_CRAWLS)
    )
    matrix = brute_force.build_tfidf_matrix(
        small_dir, chars=True, split=SPLIT.replace(CLEANED_POSTS, f"({NEWEST_CRAWLS})")
    )
    errors = matrix.posts.ups[matrix.is_test] - np.expm1(
        matrix.test_outputs(*brute_force.ridge(*matrix.training(), 1))
    )
    n_lines = audit.n_lines.sum()
    n_train = len(matrix.x) - len(errors)
    assert row[:6] == (
        "baseline",
        n_lines,
        n_lines - audit.n_accepted.sum(),
        len(crawls),
        n_train,
        len(errors),
    )
    assert row[6:9] == pytest.approx(
        (rmse(errors), errors.abs().mean(), errors.abs().median()), rel=0.02
    )


def test_embedding_pipeline_reports_errors_by_subreddit(
    spark, data_dir, stacked, exact_net
):
    actual = (
        chains.end_to_end_embedding(spark, data_dir)
        .toPandas()
        .set_index("subreddit")
        .sort_index()
    )
    test_posts = stacked.posts[stacked.is_test].assign(
        error=lambda posts: abs(posts.ups - np.expm1(exact_net))
    )
    expected = test_posts.groupby("subreddit").agg(
        n=("ups", "size"), mean_ups=("ups", "mean"), mae=("error", "mean")
    )
    assert actual.index.equals(expected.index) and set(actual.model_type) == {"embed"}
    assert actual[expected.columns].to_numpy() == pytest.approx(
        expected.to_numpy(), rel=0.01
    )
