"""Tests for column pruning and shuffles in physical plans, with the large-input code paths forced."""

import re

import pytest

from postsignal.operators import sizing
from postsignal.queries import embeddings, errors, features, ingestion, runs, terms


@pytest.fixture
def plan_of(spark, odd_dir, as_if_huge, capsys, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_TASK_BYTES", 1)

    def explain(query):
        query(spark, odd_dir).explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
        )
        return plan

    return explain


@pytest.mark.parametrize(
    "query",
    [
        ingestion.prepare_posts,
        features.clean_text,
        features.readability_scores,
        features.stratified_split,
        terms.word_ngram_counts,
        errors.prediction_residuals,
    ],
)
def test_row_level_queries_do_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


@pytest.mark.parametrize(
    "query",
    [
        features.post_counts,
        features.target_encode,
        errors.regression_metrics,
        errors.residual_histogram,
        errors.scatter_sample,
        errors.conformal_intervals,
        errors.group_mean_baseline,
        runs.compare_runs,
    ],
)
def test_body_column_is_pruned_when_unused(plan_of, query):
    assert "body" not in plan_of(query)


@pytest.mark.parametrize("query", [features.meta_features, embeddings.stack_features])
def test_text_features_are_computed_before_shuffle(plan_of, query):
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(query))
    assert exchange_inputs and not any("body" in columns for columns in exchange_inputs)
