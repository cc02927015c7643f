"""End-to-end pipelines from raw input to report, one per model type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.operators.metrics import METRICS
from postsignal.operators.splits import labelled
from postsignal.plans.chain import PipelineResult, run_pipeline
from postsignal.plans.model_input import EmbeddingSource
from postsignal.plans.workspace import Workspace
from postsignal.queries.inputs import DEFAULT_SETTINGS, stop_words
from postsignal.session import run_concurrently
from postsignal.sources.tables import table_path


def _run_pipeline_on_posts(
    spark: SparkSession, data_dir: str, model: str, stop_list: tuple[str, ...] = ()
) -> PipelineResult:
    posts_path = table_path(data_dir, "posts")
    embeddings = EmbeddingSource(table_path(data_dir, "post_embeddings"))
    return run_pipeline(
        Workspace.scratch(spark),
        model,
        posts_path,
        stop_list,
        embeddings,
        DEFAULT_SETTINGS,
    )


def end_to_end_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the text baseline pipeline on raw dump lines and return per-stage row counts and model metrics."""
    source_path = table_path(data_dir, "post_lines")
    stop_list = stop_words(spark, data_dir)
    prepared, posts, report = run_pipeline(
        Workspace.scratch(spark), "baseline", source_path, stop_list
    )
    stages = prepared.rows, prepared.rejected(), posts, labelled(posts)
    n_lines, n_rejected, n_posts, n_labelled = run_concurrently(
        spark, *(df.count for df in stages)
    )
    n_test = report.metrics["n"]
    counts = dict(
        n_lines=n_lines,
        n_rejected=n_rejected,
        n_posts=n_posts,
        n_train=n_labelled - n_test,
        n_test=n_test,
    )
    return spark.range(1, numPartitions=1).select(
        F.lit(report.record.model_type).alias("model_type"),
        *(F.lit(count).cast("long").alias(name) for name, count in counts.items()),
        *(F.lit(report.metrics[name]).cast("double").alias(name) for name in METRICS),
    )


def end_to_end_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the embedding model pipeline on posts and return error metrics by subreddit."""
    report = _run_pipeline_on_posts(
        spark, data_dir, "embed", stop_words(spark, data_dir)
    ).report
    model_type = F.lit(report.record.model_type).alias("model_type")
    return report.table("by_subreddit").select(
        "subreddit", model_type, "n", "mean_ups", "rmse", "mae"
    )


def end_to_end_gbdt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the GBDT pipeline on posts and return error metrics and interval coverage by month."""
    report = _run_pipeline_on_posts(spark, data_dir, "gbdt").report
    return report.table("by_month").select(
        "month", "n", "mean_ups", "rmse", "mae", "coverage"
    )
