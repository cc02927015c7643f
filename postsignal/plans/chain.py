"""End-to-end pipeline from raw posts to a report: prepare, train, evaluate, report."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from postsignal.plans import training
from postsignal.plans.evaluation import EvaluationResult, build_report, evaluate
from postsignal.plans.model_input import EmbeddingSource
from postsignal.plans.prepare import Prepared, prepare
from postsignal.plans.workspace import Run, Workspace
from postsignal.settings import Settings

logger = logging.getLogger(__name__)

MODELS = ("baseline", "embed", "gbdt", "ensemble")


class PipelineResult(NamedTuple):
    prepared: Prepared
    posts: DataFrame
    report: EvaluationResult


def train(
    workspace: Workspace,
    model: str,
    posts: DataFrame,
    stop_words: Sequence[str] = (),
    embedding_source: EmbeddingSource = EmbeddingSource(),
    settings: Settings = Settings(),
) -> Run:
    """Train one of ``MODELS``. If embeddings are unavailable, the reason is saved in the run record."""
    _check_model(model)
    if model == "baseline":
        return training.train_baseline(workspace, posts, stop_words, settings)
    embeddings, warnings = embedding_source.obtain(workspace, posts)
    for warning in warnings:
        logger.warning(warning)
    if model == "gbdt":
        run = training.train_gbdt(workspace, posts, embeddings, settings)
    else:
        train_fn = (
            training.train_embedding_model
            if model == "embed"
            else training.train_ensemble
        )
        run = train_fn(workspace, posts, embeddings, stop_words, settings)
    if warnings:
        run.record.warnings = warnings
        workspace.save_record(run.record)
    return run


def run_pipeline(
    workspace: Workspace,
    model: str,
    source_path: str,
    stop_words: Sequence[str] = (),
    embedding_source: EmbeddingSource = EmbeddingSource(),
    settings: Settings = Settings(),
) -> PipelineResult:
    """Run the four stages in order, each reading the previous stage's output files.

    Safe to rerun after an interruption: a complete prepared table is reused, and an unfinished run is ignored.
    """
    _check_model(model)
    prepared = prepare(
        workspace, source_path, settings.columns, crawl_time=settings.crawl_time
    )
    posts = prepared.posts()
    run = train(workspace, model, posts, stop_words, embedding_source, settings)
    evaluate(workspace, run)
    return PipelineResult(prepared, posts, build_report(workspace, run))


def _check_model(model: str) -> None:
    if model not in MODELS:
        raise ValueError(f"Unknown model {model!r}; use one of {MODELS}")
