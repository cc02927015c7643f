"""Tests for training, evaluation and report job outputs, and for handling of missing inputs."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from postsignal.models.boosting import BoostedTrees
from postsignal.models.linear import LinearModel, NotConvergedError
from postsignal.operators.hashing import as_sparse_rows
from postsignal.operators.runs import NoFinishedRunError
from postsignal.plans import evaluation, training
from postsignal.plans.chain import run_pipeline
from postsignal.plans.hashed import preprocess_hashed, train_hashed
from postsignal.plans.model_input import (
    FeaturesUnavailableError,
    TrainTestSplit,
    feature_table,
    find_embeddings,
)
from postsignal.plans.scoring import FeatureScorer
from postsignal.plans.workspace import latest_archived_run
from postsignal.queries import runs
from postsignal.queries.embeddings_sql import STACKED_NEW_POST_FEATURES
from postsignal.queries.inputs import (
    read_cleaned_posts,
    read_raw_posts,
    read_stored_embeddings,
)
from postsignal.settings import (
    LinearSettings,
    Settings,
    SplitSettings,
    TreeSettings,
    override_setting,
)
from postsignal.sources.tables import read_table, table_path
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import BASE_TIME, STOP_WORDS, write_edge_case_tables

SMALL_TREE_SETTINGS = TreeSettings(n_trees=4, max_depth=2, min_leaf_rows=3)
FAST_SETTINGS = Settings(
    trees=SMALL_TREE_SETTINGS,
    embedding_trees=SMALL_TREE_SETTINGS,
    hashed_trees=SMALL_TREE_SETTINGS,
    quantile_trees=2,
)


@pytest.fixture(scope="module")
def posts(spark, odd_dir):
    return read_cleaned_posts(spark, odd_dir)


@pytest.fixture(scope="module")
def embeddings(spark, odd_dir):
    return read_stored_embeddings(spark, odd_dir)


def read_json(directory, filename):
    return json.loads(Path(directory, filename).read_text())


def read_csv(directory):
    return pd.concat(
        pd.read_csv(path) for path in sorted(Path(directory).glob("*.csv"))
    )


def test_all_pipeline_stages_record_same_metrics(workspace, odd_dir):
    report = run_pipeline(
        workspace, "baseline", table_path(odd_dir, "post_lines"), STOP_WORDS
    ).report
    run = workspace.latest_run()
    run_id = run.record.run_id
    output_dirs = (
        workspace.run_folder(run_id),
        workspace.run_output(run_id, "evaluation").current_path(),
    )
    assert set(report.metrics) == {"n", "rmse", "mae", "median_ae", "r2"}
    assert all(
        read_json(directory, "metrics.json") == report.metrics
        for directory in (*output_dirs, report.folder)
    )
    assert run.record.metrics == run.record.evaluation_metrics == report.metrics
    assert (
        read_json(report.folder, "run.json")["settings"]["baseline"]["kind"] == "ridge"
    )
    assert (
        run.coefficients.where(
            F.col("feature").isin("null", "char:: re", "char::ef ")
        ).count()
        == 3
    )


def test_failed_run_is_ignored_and_retry_reuses_prepared_table(
    workspace, odd_dir, monkeypatch
):
    def raise_error(*_):
        raise RuntimeError("stopped")

    pipeline_args = workspace, "gbdt", table_path(odd_dir, "posts")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(training, "run_metrics", raise_error)
        run_pipeline(*pipeline_args, settings=FAST_SETTINGS)
    with pytest.raises(NoFinishedRunError, match="Train a model first"):
        workspace.latest_run()
    result = run_pipeline(*pipeline_args, settings=FAST_SETTINGS)
    assert result.prepared.folder.endswith("v000001")
    assert len(list(Path(workspace.root, "runs").iterdir())) == 2
    assert [record.run_id for record in workspace.records()] == [
        result.report.record.run_id
    ]


def test_unconverged_fit_becomes_latest_run_only_if_allowed(workspace, posts):
    low_iteration_settings = Settings(baseline=LinearSettings(max_iterations=2))
    with pytest.raises(NotConvergedError):
        training.train_baseline(workspace, posts, STOP_WORDS, low_iteration_settings)
    with pytest.raises(NoFinishedRunError):
        workspace.latest_run()
    training.train_baseline(
        workspace,
        posts,
        STOP_WORDS,
        override_setting(low_iteration_settings, "baseline.allow_unconverged", True),
    )
    assert workspace.latest_run().record.solver_steps == {"model": 2}


def test_reloaded_trees_reproduce_predictions_and_quantiles_form_nested_intervals(
    spark, workspace, posts, embeddings
):
    settings = replace(
        FAST_SETTINGS, quantiles=(0.9, 0.025, 0.5, 0.1, 0.975), log1p_target=False
    )
    run = training.train_gbdt(workspace, posts, embeddings, settings)
    assert workspace.latest_run().record.intervals == [[0.025, 0.975], [0.1, 0.9]]
    assert run.importances.count() == 80
    model = BoostedTrees.load(spark, f"{workspace.run_folder(run.record.run_id)}/model")
    test_df = feature_table(
        posts, TrainTestSplit.of(posts, settings), embeddings, 64
    ).test
    actual_df = test_df.select(
        "id", model.outputs(spark, F.col("features")).alias("outputs")
    ).select("id", "outputs.*")
    assert_same_rows(
        actual_df,
        run.predictions.withColumnRenamed("prediction", "mean").select(
            actual_df.columns
        ),
    )


def test_scores_new_posts_from_copied_run_directory(
    spark, workspace, odd_dir, posts, embeddings, tmp_path
):
    new_posts_df, new_embeddings_df = (
        read_table(spark, odd_dir, name)
        for name in ("new_posts", "new_post_embeddings")
    )
    run = training.train_gbdt(workspace, posts, embeddings, FAST_SETTINGS)
    scorer = FeatureScorer.from_run(
        spark,
        shutil.copytree(workspace.run_folder(run.record.run_id), f"{tmp_path}/copy"),
    )
    in_memory_fit = training.fit_trees(
        feature_table(posts, TrainTestSplit.of(posts, FAST_SETTINGS), embeddings, 64),
        SMALL_TREE_SETTINGS,
        FAST_SETTINGS,
        [0.9],
    )
    features_df = spark.createDataFrame(run_sql(STACKED_NEW_POST_FEATURES, odd_dir))
    expected_df = features_df.withColumn(
        "out", in_memory_fit.models["model"].outputs(spark, F.col("features"))
    ).selectExpr(
        "id",
        "has_embedding",
        "features[78]",
        "features[79]",
        "out.mean",
        "expm1(out.prediction_alpha_0p90)",
    )
    scored_df = scorer.score(new_posts_df, new_embeddings_df).drop(
        "prediction", "prediction_alpha_0p10", "prediction_alpha_0p50"
    )
    assert_same_rows(scored_df, expected_df)
    for invalid_embeddings_df in (
        None,
        new_embeddings_df.where("size(embedding) = 32"),
    ):
        with pytest.raises(FeaturesUnavailableError):
            scorer.score(new_posts_df, invalid_embeddings_df)


def test_reloaded_elastic_net_reproduces_predictions(
    spark, workspace, posts, embeddings
):
    run = training.train_embedding_model(workspace, posts, embeddings, STOP_WORDS)
    model = LinearModel.load(spark, f"{workspace.run_folder(run.record.run_id)}/model")
    test_df = feature_table(
        posts, TrainTestSplit.of(posts, FAST_SETTINGS), embeddings, 64
    ).test
    assert_same_rows(
        test_df.select("id", model.output(F.col("features"))),
        run.predictions.select("id", "prediction_log"),
    )


def test_holdout_labels_do_not_leak_into_training(workspace, posts, embeddings):
    split_df = TrainTestSplit.of(posts, FAST_SETTINGS).rows
    perturbed_df = split_df.withColumn(
        "ups", F.expr("if(is_test and stratum = 1, ups + 500, ups)")
    ).select(posts.columns)
    settings = replace(FAST_SETTINGS, embedding_regressor="trees")
    original_predictions_df, perturbed_predictions_df = (
        training.train_ensemble(
            workspace, df, embeddings, STOP_WORDS, settings
        ).predictions.drop("run_id", "ups")
        for df in (posts, perturbed_df)
    )
    assert_same_rows(original_predictions_df, perturbed_predictions_df)


def test_training_falls_back_without_valid_embeddings(
    workspace, posts, embeddings, tmp_path
):
    invalid_embeddings_df = embeddings.where(
        "id = 'unknown' or size(embedding) = 0 or isnan(get(embedding, 63))"
    )
    uses_embedding = "feature like 'embed%' and importance > 0"
    assert find_embeddings(workspace, str(tmp_path / "absent.parquet")) is None
    baseline_run = training.train_baseline(workspace, posts, STOP_WORDS)
    fallback_run = training.train_embedding_model(
        workspace, posts, invalid_embeddings_df, STOP_WORDS
    )
    assert workspace.latest_run().record.model_type == "baseline_fallback"
    assert_same_rows(
        fallback_run.predictions.drop("run_id"), baseline_run.predictions.drop("run_id")
    )
    assert (
        not training.train_gbdt(workspace, posts, invalid_embeddings_df, FAST_SETTINGS)
        .importances.where(uses_embedding)
        .take(1)
    )
    gbdt_run = training.train_gbdt(workspace, posts, None, FAST_SETTINGS)
    assert [row.feature[:5] for row in gbdt_run.importances.collect()] == ["meta_"] * 16
    assert workspace.latest_run("baseline").record.run_id == baseline_run.record.run_id


def test_hashed_jobs_read_json_lines_and_overwrite_outputs(spark, odd_dir, tmp_path):
    source_path, features_path, output_path, sample_path = (
        str(tmp_path / name) for name in ("dump", "features", "model", "sample")
    )
    read_raw_posts(spark, odd_dir).write.json(source_path)
    settings = replace(FAST_SETTINGS, hash_slots=64, split=SplitSettings(0.5, seed=1))
    rows_from_parquet = preprocess_hashed(
        spark, table_path(odd_dir, "posts"), features_path, settings
    ).collect()
    preprocess_hashed(spark, source_path, features_path, settings)
    assert_same_rows(spark.read.parquet(features_path), rows_from_parquet)
    first_run = train_hashed(spark, features_path, output_path, settings=FAST_SETTINGS)
    second_run = train_hashed(spark, features_path, output_path, sample_path, settings)
    sample_pdf = read_csv(sample_path)
    residuals = sample_pdf.label - sample_pdf.prediction
    assert second_run.metrics["test_count"] > first_run.metrics["test_count"]
    expected_metrics = {
        "rmse": (residuals**2).mean() ** 0.5,
        "mae": residuals.abs().mean(),
        "test_count": len(sample_pdf),
    }
    assert read_json(second_run.folder, "metrics.json") == pytest.approx(
        expected_metrics
    )
    prediction_col = BoostedTrees.load(spark, f"{second_run.folder}/model").outputs(
        spark, F.col("features")
    )["mean"]
    test_df = as_sparse_rows(spark.read.parquet(features_path), 64).join(
        second_run.predictions, "id", "left_semi"
    )
    assert_same_rows(
        test_df.select("id", "label", prediction_col), second_run.predictions
    )


def test_evaluation_writes_tables_and_report_reuses_them(
    spark, workspace, odd_dir, monkeypatch
):
    run = latest_archived_run(spark, odd_dir)
    initial_report = evaluation.build_report(workspace, run)
    expected_tables = {
        name: initial_report.table(name).collect()
        for name in ("sample", "by_subreddit", "by_month")
    }
    eval_result = evaluation.evaluate(workspace, run)
    figure_tables = {
        "scatter",
        "histogram",
        "density",
        "qq_points",
        "qq_fit",
        "by_length",
        "interval_coverage",
    }
    assert (
        set(eval_result.tables)
        == {"by_subreddit", "by_month", "top_features"} | figure_tables
    )
    assert all(len(read_csv(table["path"])) for table in eval_result.tables.values())
    assert read_csv(
        eval_result.tables["by_subreddit"]["path"]
    ).rmse.is_monotonic_increasing
    assert workspace.record("gbdt_b").tables == eval_result.tables

    for func_name in ("run_metrics", "errors_by_subreddit", "errors_by_month"):
        monkeypatch.setattr(evaluation, func_name, None)
    rebuilt_report = evaluation.build_report(workspace, run)
    assert rebuilt_report.folder == initial_report.folder == f"{workspace.root}/report"
    assert rebuilt_report.metrics == initial_report.metrics
    for name, expected_rows in expected_tables.items():
        assert_same_rows(rebuilt_report.table(name), expected_rows)


@pytest.fixture(scope="module")
def unfinished_dir(tmp_path_factory):
    unfinished_run = ("baseline_b", "baseline", BASE_TIME, None, None, 0.2, True, None)
    return write_edge_case_tables(
        tmp_path_factory.mktemp("unfinished"), runs=[unfinished_run]
    )


@pytest.mark.parametrize(
    "query", [runs.evaluate_latest_run, runs.build_run_report, runs.ensemble_average]
)
def test_query_raises_without_finished_run(spark, unfinished_dir, query):
    with pytest.raises(NoFinishedRunError):
        query(spark, unfinished_dir)
